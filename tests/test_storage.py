"""Tests for tables, upserts, recovery and compaction."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lauter.control import create_small_df, collect_bounded
from lauter.plans.rehearsals.recovery import Stopped, InterruptedWriteTable
from lauter.scratch import get_shared_root
from lauter.session import scoped_setting
from lauter.storage.compaction import compact, get_partition_file_stats
from lauter.storage.staging import (
    recover_interrupted_publishes,
    overwrite_table,
    staged,
)
from lauter.storage.tables import Table
from lauter.storage.warehouse import Warehouse

COLUMNS = "id string, state string, hash_merge string, note string"


def create_table(spark, *records) -> Table:
    table = Table(
        Warehouse.sandbox(spark).namespace("curated"),
        "things",
        StructType.fromDDL(COLUMNS),
        "It's a table",
        partition_by=("state",),
        properties={"load_type": "incremental"},
    )
    table.ensure(spark)
    if records:
        overwrite_table(table, rows(spark, *records))
    return table


def rows(spark, *records):
    return create_small_df(spark, records, COLUMNS)


def read_sorted_rows(spark, table) -> list[tuple]:
    return sorted(map(tuple, table.read(spark).collect()), key=repr)


def reregister_table(spark, table) -> Table:
    table.unregister(spark)
    table.ensure(spark)
    return table


batches = st.dictionaries(
    st.sampled_from("abcde"),
    st.tuples(
        st.sampled_from(["N", "S", None]), st.sampled_from(["h1", "h2"]), st.text("xy")
    ),
    min_size=2,
)


class FailsBeforeCatalogUpdate(InterruptedWriteTable):
    move_in = Table.move_in

    def update_catalog(self, spark, added, dropped):
        raise Stopped


class FailsDuringFileMove(InterruptedWriteTable):
    def move_in(self, spark, root, path):
        raise Stopped


def list_data_files(directory: str) -> list[str]:
    return sorted(
        path.name for path in Path(directory.removeprefix("file:")).rglob("*.parquet")
    )


def test_publish_moves_staged_files_into_table_and_backs_up_old_files(spark):
    table = create_table(spark, ("a", "N", "h1", ""), ("b", "S", "h1", ""))
    original_files = list_data_files(table.location)
    with staged(table, rows(spark, ("c", "N", "h1", ""))) as stage:
        staged_files = list_data_files(stage.folder)
        stage.publish(vacated=table.partition_keys(spark))
    assert list_data_files(table.location) == staged_files
    assert list_data_files(f"{table.location}.previous") == original_files
    assert read_sorted_rows(spark, table) == [("c", "N", "h1", "")]


def test_unpublished_staged_rows_leave_table_unchanged(spark):
    table = create_table(spark, ("a", "N", "h1", ""))
    with pytest.raises(Stopped), staged(table, rows(spark, ("b", "N", "h1", ""))):
        assert recover_interrupted_publishes(spark, table) == []
        raise Stopped
    assert read_sorted_rows(spark, table) == [("a", "N", "h1", "")]


def test_ensure_completes_partial_catalog_registration(spark):
    table = create_table(spark, ("a", "N", "h1", ""))
    table.unregister(spark)
    spark.sql(table.ddl())
    table.ensure(spark)
    assert table.read(spark).count() == 1
    assert spark.catalog.getTable(table.name).description == "It's a table"


def test_skewed_partition_is_written_by_multiple_tasks(spark):
    table = create_table(spark)
    state = F.when(F.col("id") % 100 == 0, "cold").otherwise("hot").alias("state")
    digest = F.sha2(F.col("id").cast("string"), 256)
    skewed_df = spark.range(0, 20_000, 1, 8).select(
        state, *(digest.alias(name) for name in ("id", "hash_merge", "note"))
    )
    with scoped_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k"
    ):
        overwrite_table(table, skewed_df)
    n_files = {
        row.state: row.n_files
        for row in get_partition_file_stats(spark, table).collect()
    }
    assert n_files["cold"] == 1 < n_files["hot"]


def test_compaction_preserves_rows_and_skips_already_compact_partitions(spark):
    table = create_table(spark, ("s", "Sound", "h", ""))
    (original_file,) = table.read(spark).inputFiles()
    for _ in range(3):
        table.append(rows(spark, (None, "N", "h", ""), ("a", None, "h", "")))
    rows_before = read_sorted_rows(spark, table)

    assert compact(spark, table) == 2
    assert read_sorted_rows(spark, table) == rows_before
    assert len(table.read(spark).inputFiles()) == 3
    assert original_file in table.read(spark).inputFiles()
    assert compact(spark, table) == 0


def test_compacts_unpartitioned_table(spark):
    table = replace(create_table(spark), short_name="flat", partition_by=())
    table.ensure(spark)
    assert compact(spark, table) == 0
    for key in "ab":
        table.append(rows(spark, (key, "N", "h", "")))
    assert compact(spark, table) == 1
    assert (table.read(spark).count(), len(table.read(spark).inputFiles())) == (2, 1)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), limit=3)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
