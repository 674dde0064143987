"""Test that a daily load shuffles only records changed since the previous day."""

from lauter.jobs.daily import daily_load
from lauter.sources.paged_service import RecordedSource
from tests.builders import body, make_export_df, response, run
from tests.volume.support import (
    BULK_BYTES,
    make_large_listings,
    make_listings_with_one_renamed,
    shuffling_under,
)


def test_incremental_load_does_not_shuffle_all_listings(spark, warehouse):
    records_by_run = {
        run(1): make_large_listings(),
        run(2): make_listings_with_one_renamed(),
    }
    responses = [
        response(daily_run, 1, body(*records))
        for daily_run, records in records_by_run.items()
    ]
    source = RecordedSource(make_export_df(spark, "api_responses", responses))
    assert daily_load(spark, source, warehouse, run(1), min_records=1) is None
    with shuffling_under(spark, BULK_BYTES / 4):
        assert daily_load(spark, source, warehouse, run(2), min_records=1) is None
    assert warehouse.dimension.read(spark).filter("name = 'Renamed'").count() == 1
