"""A micro-batch is read in splits that a task can sort in memory."""

from functools import partial

from lauter.plans.rehearsals.sandbox import create_sandbox_tables
from lauter.streaming import listings
from lauter.streaming.replay import replay
from tests.builders import archive, listing, run
from tests.volume.support import (
    BULK_BYTES,
    N_LISTINGS,
    make_incompressible_text,
    shuffling_under,
)


def test_live_counts_read_small_splits(plain, bulky_inbox):
    members, counts = create_sandbox_tables(
        plain, listings.membership_table, listings.live_counts_table
    )
    replay(
        partial(listings.start_location_counts, members=members, counts=counts),
        bulky_inbox,
    )
    assert counts.read(plain).select("brewery_count").collect() == [(5000,)]
    assert plain.conf.get("spark.sql.files.maxPartitionBytes") == "128MB"


def test_live_counts_shuffle_a_batch_once(plain):
    plain.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    members, counts = create_sandbox_tables(
        plain, listings.membership_table, listings.live_counts_table
    )
    records = [listing(make_incompressible_text(n)) for n in range(N_LISTINGS)]
    listings.update_counts(archive(plain, (run(1), records[:1])), 0, members, counts)
    with shuffling_under(plain, 1.5 * BULK_BYTES):
        listings.update_counts(archive(plain, (run(2), records)), 1, members, counts)
    assert counts.read(plain).select("brewery_count").collect() == [(N_LISTINGS,)]
