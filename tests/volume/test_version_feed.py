"""The version feed sorts its input records in small splits."""

from functools import partial

from lauter.operators.cleaning import dimension_rows
from lauter.plans.rehearsals.sandbox import create_sandbox_tables
from lauter.sources.exports import read_archive
from lauter.streaming import listings
from lauter.streaming.replay import Inbox, replay
from tests.builders import archive, listing, run
from tests.volume.support import shuffling_under, require_unbuffered_write


def test_versions_are_deduplicated_across_splits(plain, bulky_inbox):
    (feed,) = create_sandbox_tables(plain, listings.version_feed_table)
    replay(partial(listings.start_version_feed, feed=feed), bulky_inbox)
    assert feed.read(plain).count() == 5000


def test_archive_is_replayed_to_feed_without_sorting(
    plain, bulky_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "lauter.streaming.replay.scratch_folder", lambda _, name: f"{tmp_path}/{name}"
    )
    inbox = Inbox(
        require_unbuffered_write(read_archive(plain, bulky_dir), str(tmp_path)),
        "record_no",
    )
    (feed,) = create_sandbox_tables(plain, listings.version_feed_table)
    replay(partial(listings.start_version_feed, feed=feed), inbox)
    assert feed.read(plain).count() == 5000


def test_hashes_are_shuffled_as_binary_and_emitted_as_strings(spark):
    records = archive(
        spark, (run(1), [listing(str(n), name=str(n)) for n in range(20_000)])
    )
    inbox = Inbox(records, "record_no")
    (feed,) = create_sandbox_tables(spark, listings.version_feed_table)
    with shuffling_under(spark, 70 * 20_000):
        replay(partial(listings.start_version_feed, feed=feed), inbox)
    columns = ("id", "hash_merge", "record_no", "run_id")
    expected = dimension_rows(records).select(*columns).collect()
    assert sorted(feed.read(spark).select(*columns).collect()) == sorted(expected)
