"""Test that curation shuffles only changed records, regardless of how many changed."""

from lauter.operators import joins
from lauter.plans.cleaning.records import current_listings
from lauter.plans.rehearsals.curation import curate_job, prepare_curation
from tests.builders import (
    make_archive_rows,
    body,
    commit,
    make_export_df,
    page,
    run,
    write_exports,
)
from tests.volume.support import (
    BULK_BYTES,
    make_large_listings,
    make_listings_with_one_renamed,
    shuffling_under,
    require_unbuffered_write,
)


def test_only_initial_dimension_load_shuffles_all_listings(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    export_dir = write_exports(
        tmp_path,
        listing_records=make_archive_rows((run(1), make_large_listings())),
        raw_pages=[page(run(2), 1, body(*make_listings_with_one_renamed()))],
        run_markers=[commit(run(2))],
    )
    with shuffling_under(spark, 2.5 * BULK_BYTES):
        assert curate_job(spark, export_dir).filter("name = 'Renamed'").count() == 1


def test_pages_are_imported_without_a_sort(spark, warehouse):
    pages = [
        page(run(1 + n % 2), n, body(record))
        for n, record in enumerate(make_large_listings())
    ]
    raw = warehouse.raw
    raw.import_pages(
        require_unbuffered_write(
            make_export_df(spark, "raw_pages", pages), raw.pages.location
        )
    )
    stored_pages = raw.pages.read(spark).select("page", "run_id", "body").collect()
    assert sorted(stored_pages) == [
        (row["page"], row["run_id"], row["body"]) for row in pages
    ]


def test_dimension_load_shuffles_each_listing_once(spark, snapshots_dir):
    with shuffling_under(spark, 1.5 * BULK_BYTES):
        _, dimension = prepare_curation(spark, snapshots_dir)
    expected = current_listings(spark, snapshots_dir).collect()
    assert sorted(dimension.read(spark).collect()) == sorted(expected)
