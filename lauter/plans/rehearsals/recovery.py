"""Recovery scenarios: inject faults at critical points in a sandbox and let the jobs recover."""

import logging
from contextlib import suppress
from dataclasses import replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.control import create_small_df
from lauter.errors import WriteFailed
from lauter.jobs.backfill import backfill
from lauter.jobs.ingest import ingest
from lauter.jobs.rollback import roll_back
from lauter.jobs.setup import set_up
from lauter.jobs.summarize import recount
from lauter.operators.merge import FINGERPRINT, fingerprint_differs
from lauter.operators.runs import RUN_KEYS, committed_runs
from lauter.operators.snapshots import (
    deduplicate_merge_batch,
    list_run_ids,
    split_latest_run,
)
from lauter.operators.summary import build_summary
from lauter.plans.cleaning.records import current_listings
from lauter.plans.rehearsals.curation import curate_on_run_day, prepare_curation
from lauter.plans.rehearsals.ingestion import load_recorded_source, get_page_digests
from lauter.plans.rehearsals.sandbox import import_raw_layer, load_sandbox_tables
from lauter.scratch import materialize
from lauter.sources.exports import read_archive, read_export
from lauter.storage import undo_log
from lauter.storage.compaction import compact
from lauter.storage.raw_layer import IMPORTED_COMMIT_NO
from lauter.storage.staging import overwrite_table
from lauter.storage.tables import Table
from lauter.storage.upsert import latest_merges, upsert
from lauter.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Listing columns included in the recovery reports.
_REPORT_COLUMNS = ("name", "state", "country", "ingestion_timestamp", "hash_merge")


class Stopped(Exception):
    """Raised to simulate an application crash."""


class FaultyTable(Table):
    """Base class for injecting write failures into an existing table."""

    @classmethod
    def like(cls, table: Table) -> Self:
        """Create an instance backed by the same storage as `table`."""
        return cls(**vars(table))

    def _first_partition(self, df: DataFrame) -> DataFrame:
        return df.filter(
            self.partition_key() == min(self.partitions_of(df), default=None)
        )


class FullDiskTable(FaultyTable):
    """A table that simulates running out of disk space after writing one partition."""

    def write_files(self, arranged_df: DataFrame, output_dir: str) -> None:
        """Write one partition, then raise `OSError`."""
        super().write_files(self._first_partition(arranged_df), output_dir)
        raise OSError("No space left on device (a drill)")


class InterruptedWriteTable(FaultyTable):
    """A table that simulates a crash after the first partition of a write."""

    def overwrite_partitions(self, arranged_df: DataFrame) -> None:
        """Write one partition, then raise `Stopped`."""
        super().overwrite_partitions(self._first_partition(arranged_df))
        raise Stopped(f"Stopped while writing {self.name}")

    def move_in(self, spark: SparkSession, root: str, path: str) -> None:
        """Publish one staged partition, then raise `Stopped`."""
        super().move_in(spark, root, path)
        raise Stopped(f"Stopped while publishing {self.name}")


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt ingestion between its first write and the commit, restart, and list the pages."""
    raw = import_raw_layer(spark, data_dir, Warehouse.sandbox(spark).raw, pages=False)
    source = load_recorded_source(spark, data_dir)
    runs = source.runs()
    with suppress(Stopped):
        ingest(
            spark,
            source,
            replace(raw, pages=InterruptedWriteTable.like(raw.pages)),
            runs,
        )
    ingest(spark, source, raw, runs)

    commits = committed_runs(
        raw.marker_log(spark).filter(F.col("commit_no") != IMPORTED_COMMIT_NO)
    )
    commit_flags = commits.withColumn("committed", F.lit(True))
    return (
        get_page_digests(spark, raw)
        .join(commit_flags, list(RUN_KEYS), "left")
        .fillna(False)
    )


def curate_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a dimension merge mid-write, restart it, and curate again a day later.

    Rows with an id end up the same as after a single successful merge. Records with a null id never
    match, so both completed merges insert them.
    """
    raw, dimension = prepare_curation(spark, data_dir)
    with suppress(Stopped):
        curate_on_run_day(spark, raw, InterruptedWriteTable.like(dimension))
    curate_on_run_day(spark, raw, dimension)
    curate_on_run_day(spark, raw, dimension, days_later=1)
    return dimension.read(spark).select("id", *_REPORT_COLUMNS)


def safe_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail each kind of write partway through and report both tables' totals after every step.

    The steps are a merge of the latest run, a backfill, a merge retry, a recount, a compaction and
    a recount retry. All but the retries hit a simulated full disk. No repair runs between steps.
    """
    records = read_archive(spark, data_dir)
    markers = read_export(spark, data_dir, "run_markers")
    earlier_records, latest_records, _ = split_latest_run(records)
    dimension, summary = load_sandbox_tables(earlier_records)
    batch = materialize(deduplicate_merge_batch(latest_records))
    with_full_disk = FullDiskTable.like

    def merge_into(table: Table) -> None:
        upsert(table, batch, ["id"], fingerprint_differs(), compared=FINGERPRINT)

    writes = [
        lambda: merge_into(with_full_disk(dimension)),
        lambda: backfill(records, markers, with_full_disk(dimension)),
        lambda: merge_into(dimension),
        lambda: recount(spark, dimension, with_full_disk(summary)),
        lambda: compact(spark, with_full_disk(dimension), full=True),
        lambda: recount(spark, dimension, summary),
    ]
    rows = []
    for step, write in enumerate(writes, 1):
        succeeded = True
        try:
            write()
        except WriteFailed as exc:
            log.error("Step %d: %s", step, exc)
            succeeded = False
        rows.append(
            (step, succeeded, *_compute_table_totals(spark, dimension, summary))
        )
    return create_small_df(
        spark,
        rows,
        "step long, succeeded boolean, dimension_rows long, dimension_checksum long, "
        "summary_groups long, summary_total long",
    )


def _compute_table_totals(
    spark: SparkSession, dimension: Table, summary: Table
) -> list[int]:
    """Return the dimension's row count and checksum, then the summary's row count and total."""
    hash_prefix = F.conv(F.substring("hash_merge", 1, 8), 16, 10).cast("long")
    dimension_totals = (
        dimension.read(spark).agg(F.count("*"), F.sum(hash_prefix)).first()
    )
    summary_totals = (
        summary.read(spark).agg(F.count("*"), F.sum("brewery_count")).first()
    )
    return [total or 0 for total in (*dimension_totals, *summary_totals)]


def rollback_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the three latest runs, roll back the last two, and report the effect on each row.

    A row is 'removed' if a rolled-back merge inserted it, else 'restored' if one updated it, else
    'kept'. `previous_hash` is the pre-rollback hash; all other values are post-rollback.
    """
    n_merged, n_rolled_back = 3, 2
    records = read_archive(spark, data_dir)
    merged_run_ids = list_run_ids(records)[-n_merged:]
    dimension, summary = load_sandbox_tables(
        records.filter(~F.col("run_id").isin(merged_run_ids))
    )
    for run_id in merged_run_ids:
        batch = deduplicate_merge_batch(records.filter(F.col("run_id") == run_id))
        upsert(dimension, batch, ["id"], fingerprint_differs(), compared=FINGERPRINT)

    previous_hash = F.col("hash_merge").alias("previous_hash")
    before_df = materialize(dimension.read(spark).select("id", previous_hash))
    undo_entries = undo_log.read(
        spark, dimension, latest_merges(spark, dimension, n_rolled_back)
    )
    written_ids = materialize(
        undo_entries.select("id", F.lit(True).alias("was_written")).distinct()
    )
    roll_back(spark, dimension, summary, n_rolled_back)
    after_df = dimension.read(spark).select(
        "id", *_REPORT_COLUMNS, F.lit(True).alias("stays")
    )

    has_id = F.col("id").isNotNull()
    keyed_df = (
        before_df.filter(has_id)
        .join(after_df, "id", "left")
        .join(written_ids, "id", "left")
    )
    null_id_df = after_df.filter(~has_id).select("*", previous_hash)
    removed_null_id_df = before_df.filter(~has_id).exceptAll(
        null_id_df.select(*before_df.columns)
    )
    report_df = keyed_df.unionByName(null_id_df, True).unionByName(
        removed_null_id_df, allowMissingColumns=True
    )
    action = F.when(F.isnull("stays"), "removed").when(F.col("was_written"), "restored")
    return report_df.select(
        "id",
        action.otherwise("kept").alias("action"),
        "previous_hash",
        *_REPORT_COLUMNS,
    )


def _simulate_catalog_recovery(spark: SparkSession, data_dir: str) -> dict[str, Table]:
    """Populate both tables, rerun setup, drop the tables and namespaces, then run setup again."""
    warehouse = Warehouse.sandbox(spark)
    tables = {"dimension": warehouse.dimension, "summary": warehouse.summary}
    set_up(spark, warehouse)
    overwrite_table(warehouse.dimension, current_listings(spark, data_dir))
    overwrite_table(warehouse.summary, build_summary(warehouse.dimension.read(spark)))
    set_up(spark, warehouse)
    for table in tables.values():
        table.unregister(spark)
        spark.sql(f"DROP NAMESPACE {table.namespace.name}")
    set_up(spark, warehouse)
    return tables


def setup_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's column metadata and row count after catalog recovery."""
    rows = []
    for role, table in _simulate_catalog_recovery(spark, data_dir).items():
        n_rows = table.read(spark).count()
        rows += [
            (
                role,
                column.name,
                column.dataType,
                column.isPartition,
                bool(column.description),
                n_rows,
            )
            for column in spark.catalog.listColumns(table.name)
        ]
    return create_small_df(
        spark,
        rows,
        "table_role string, column_name string, data_type string, is_partition boolean, "
        "has_comment boolean, table_rows long",
    )


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's type, load properties, partition and row counts after catalog recovery."""
    rows = []
    for role, table in _simulate_catalog_recovery(spark, data_dir).items():
        properties = table.stored_properties(spark)
        df = table.read(spark)
        load_properties = (properties["load_type"], properties["update_frequency"])
        counts = (len(table.partitions_of(df)), df.count())
        rows.append(
            (
                role,
                spark.catalog.getTable(table.name).tableType,
                *load_properties,
                *counts,
            )
        )
    return create_small_df(
        spark,
        rows,
        "table_role string, table_type string, load_type string, update_frequency string, "
        "n_partitions long, table_rows long",
    )


def ensure_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each namespace's tables and their row counts after catalog recovery."""
    rows = []
    for table in _simulate_catalog_recovery(spark, data_dir).values():
        namespace = table.namespace.name
        layer = namespace.rpartition("_")[2]
        rows += [
            (
                layer,
                table_info.name,
                spark.table(f"{namespace}.{table_info.name}").count(),
            )
            for table_info in spark.catalog.listTables(namespace)
            if not table_info.isTemporary
        ]
    return create_small_df(
        spark, rows, "layer string, table_name string, table_rows long"
    )
