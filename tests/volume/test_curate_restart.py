"""Test that restarting or rerunning curation does not shuffle the run's records."""

import pytest
from lauter.plans.cleaning.records import current_listings
from lauter.plans.rehearsals.curation import prepare_curation
from lauter.plans.rehearsals.recovery import curate_restart
from tests.builders import (
    make_archive_rows,
    body,
    commit,
    listing,
    page,
    run,
    write_exports,
)
from tests.volume.support import (
    BULK_BYTES,
    make_large_listings,
    make_listings_with_one_renamed,
    shuffling_under,
)


def test_only_initial_dimension_load_shuffles_all_listings(spark, tmp_path):
    export_dir = write_exports(
        tmp_path,
        listing_records=make_archive_rows((run(1), make_large_listings())),
        raw_pages=[page(run(2), 1, body(*make_listings_with_one_renamed()))],
        run_markers=[commit(run(2))],
    )
    with shuffling_under(spark, 2.5 * BULK_BYTES):
        names = [row.name for row in curate_restart(spark, export_dir).collect()]
    assert sorted(names) == sorted(
        record["name"] for record in make_listings_with_one_renamed()
    )


def test_initial_dimension_load_does_not_shuffle_row_hashes(spark, tmp_path):
    records = [listing(str(n), name=str(n)) for n in range(5000)]
    records.append(listing("placeless", country="", state_province=""))
    export_dir = write_exports(
        tmp_path, listing_records=make_archive_rows((run(1), records))
    )
    with shuffling_under(spark, 75 * len(records)):
        _, dimension = prepare_curation(spark, export_dir)
    expected = current_listings(spark, export_dir).collect()
    assert sorted(dimension.read(spark).collect()) == sorted(expected)


def test_superseded_records_are_not_shuffled(spark, snapshots_dir):
    with shuffling_under(spark, 2.5 * BULK_BYTES):
        _, dimension = prepare_curation(spark, snapshots_dir)
    expected = current_listings(spark, snapshots_dir).collect()
    assert sorted(dimension.read(spark).collect()) == sorted(expected)
