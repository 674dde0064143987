"""Test that column profiling stores and shuffles a value shared by many runs only once."""

from lauter.plans.quality.profiles import column_profile
from tests.builders import make_archive_rows, run, write_exports
from tests.volume.support import URL_BYTES, make_large_listings, shuffling_under


def test_counts_distinct_values_across_more_than_64_runs(spark, tmp_path):
    run_sizes = {run(1 + n // 24, n % 24): n + 1 for n in range(70)}
    records = make_archive_rows(
        *(
            (ingestion_run, make_large_listings(n))
            for ingestion_run, n in run_sizes.items()
        )
    )
    export_dir = write_exports(tmp_path, listing_records=records)
    with shuffling_under(spark, len(records) * URL_BYTES / 10):
        profile = column_profile(spark, export_dir).collect()
    distinct_counts = {(row.run_id, row.field): row.n_distinct for row in profile}
    for ingestion_run, n in run_sizes.items():
        counts = [
            distinct_counts[ingestion_run.run_id, field]
            for field in ("website_url", "city", "street")
        ]
        assert counts == [n, 1, 0]
