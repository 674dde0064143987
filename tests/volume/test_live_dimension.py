"""Test that the live dimension appends a record only if it is the latest for its key."""

from functools import partial

from lauter.plans.rehearsals.sandbox import create_sandbox_tables
from lauter.streaming import listings
from tests.builders import make_archive_rows, listing, run
from tests.test_streaming import StreamingJobRunner, values


def test_stale_record_is_not_appended(spark, tmp_path):
    (dimension,) = create_sandbox_tables(spark, listings.live_dimension_table)
    job = partial(listings.start_dimension_upsert, dimension=dimension)
    runner = StreamingJobRunner(spark, tmp_path, job, "listing_records")
    old_a, old_b, new_a = make_archive_rows(
        (run(1), map(listing, "ab")), (run(2), [listing("a")])
    )
    runner.deliver([new_a])
    runner.deliver([old_a, old_b])
    assert values(spark, dimension, "id", "record_no") == [("a", 2), ("b", 1)]
