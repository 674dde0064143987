"""Test that importing an exported archive does not shuffle it."""

from lauter.plans.rehearsals.ingestion import archive_runs_job
from tests.builders import (
    make_archive_rows,
    body,
    commit,
    listing,
    page,
    run,
    write_exports,
)
from tests.volume.support import BULK_BYTES, make_large_listings, shuffling_under


def test_existing_records_are_imported_without_a_shuffle(spark, tmp_path):
    export_dir = write_exports(
        tmp_path,
        listing_records=make_archive_rows((run(1), make_large_listings())),
        raw_pages=[page(run(2), 1, body(listing("new")))],
        run_markers=[commit(run(2))],
    )
    with shuffling_under(spark, BULK_BYTES / 4):
        assert [row.id for row in archive_runs_job(spark, export_dir).collect()] == [
            "new"
        ]
