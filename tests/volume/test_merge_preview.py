"""Test that the merge preview uses partitions small enough for a task to sort in memory."""

from lauter.operators.snapshots import latest_listings
from lauter.plans.history import changes
from tests.volume.support import (
    BULK_BYTES,
    N_LISTINGS,
    require_small_splits,
    shuffling_under,
)


def test_target_is_read_in_small_splits(plain, bulky_dir, monkeypatch):
    monkeypatch.setattr(
        changes,
        "latest_listings",
        lambda records_df: latest_listings(require_small_splits(records_df)),
    )
    action_counts_df = (
        changes.classify_changes(plain, bulky_dir).groupBy("action").count()
    )
    assert sorted(action_counts_df.collect()) == [("retained", 4999), ("unchanged", 1)]


def test_anti_join_does_not_build_hash_table_of_source_ids(plain, bulky_dir, capsys):
    plain.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    changes.classify_changes(plain, bulky_dir).explain()
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "HashAggregate" not in plan and "HashJoin" not in plan


def test_building_target_does_not_shuffle_superseded_records(spark, snapshots_dir):
    with shuffling_under(spark, 1.5 * BULK_BYTES):
        action_counts_df = (
            changes.classify_changes(spark, snapshots_dir).groupBy("action").count()
        )
        assert action_counts_df.collect() == [("unchanged", N_LISTINGS)]
