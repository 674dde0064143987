"""Test that deduplicating a run shuffles only records with duplicate IDs."""

from lauter.operators.snapshots import deduplicate_merge_batch
from tests.builders import archive, listing, run
from tests.volume.support import (
    BULK_BYTES,
    N_LISTINGS,
    make_large_listings,
    shuffling_under,
)


def test_keeps_last_duplicate_without_shuffling_other_records(spark):
    records = [
        *make_large_listings(),
        listing("0", name="Last"),
        listing(None),
        listing(None),
    ]
    with shuffling_under(spark, BULK_BYTES / 4):
        rows = deduplicate_merge_batch(archive(spark, (run(1), records))).collect()
    assert len(rows) == N_LISTINGS + 2
    assert [row.name for row in rows if row.id == "0"] == ["Last"]
