"""Sandbox runs of the jobs that write the curated layer."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.jobs import history, quarantine
from lauter.jobs.backfill import backfill
from lauter.jobs.curate import curate
from lauter.operators.cleaning import with_fingerprint
from lauter.operators.merge import FINGERPRINT, as_active, fingerprint_differs
from lauter.operators.snapshots import (
    latest_listings,
    deduplicate_merge_batch,
    split_latest_run,
    prune_outdated_records,
)
from lauter.plans.rehearsals.sandbox import (
    create_populated_table,
    import_raw_layer,
    reporting_failure,
    create_sandbox_tables,
)
from lauter.sources.exports import read_archive, read_export, read_listings
from lauter.storage.raw_layer import RawLayer
from lauter.storage.tables import Table
from lauter.storage.upsert import upsert
from lauter.storage.warehouse import Warehouse


def prepare_curation(spark: SparkSession, data_dir: str) -> tuple[RawLayer, Table]:
    """Import the raw layer and seed a dimension with the archive's current listings."""
    warehouse = Warehouse.sandbox(spark)
    raw = import_raw_layer(spark, data_dir, warehouse.raw)
    # Fingerprints do not compress, so compute them after the shuffle.
    listings = warehouse.dimension.balanced(
        read_listings(spark, data_dir).drop(*FINGERPRINT)
    )
    return raw, create_populated_table(
        warehouse.dimension, with_fingerprint(listings), arranged=True
    )


def curate_on_run_day(
    spark: SparkSession, raw: RawLayer, dimension: Table, days_later: int = 0
) -> None:
    """Curate with the clock fixed at midnight of the run date plus `days_later`, for determinism."""
    with reporting_failure("curate"):
        curate(
            spark, raw, dimension, lambda run: run.midnight() + timedelta(days_later)
        )


def curate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest valid raw run into the archive's listings and return the dimension."""
    raw, dimension = prepare_curation(spark, data_dir)
    curate_on_run_day(spark, raw, dimension)
    return dimension.read(spark)


def backfill_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dimension from each day's selected run, skipping runs that fail validation."""
    dimension = Warehouse.sandbox(spark).dimension
    dimension.ensure(spark)
    backfill(
        read_archive(spark, data_dir),
        read_export(spark, data_dir, "run_markers"),
        dimension,
    )
    return dimension.read(spark)


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest archived run, without validation, into a dimension of the earlier runs.

    Unchanged rows keep their timestamp, and listings missing from the run are retained. Duplicate
    ids resolve to the last record, and every record with a null id is inserted.
    """
    earlier_records, latest_records, _ = split_latest_run(read_archive(spark, data_dir))
    listings = latest_listings(prune_outdated_records(earlier_records))
    dimension = create_populated_table(Warehouse.sandbox(spark).dimension, listings)
    upsert(
        dimension,
        deduplicate_merge_batch(latest_records),
        ["id"],
        fingerprint_differs(),
        compared=FINGERPRINT,
    )
    return dimension.read(spark)


def merge_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert like `merge_upsert`, but mark listings missing from the latest run as inactive."""
    earlier_records, latest_records, run_id = split_latest_run(
        read_archive(spark, data_dir)
    )
    table = history.active_listings_table(Warehouse.sandbox(spark))
    create_populated_table(
        table, as_active(latest_listings(prune_outdated_records(earlier_records)))
    )
    history.merge_snapshot(latest_listings(latest_records), run_id, table)
    return table.read(spark)


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history table and return every listing version with the runs it was valid for."""
    (table,) = create_sandbox_tables(spark, history.history_table)
    history.rebuild_history(read_archive(spark, data_dir), table)
    return table.read(spark)


def curate_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into accepted and quarantined records and return their dispositions."""
    table_factories = (quarantine.accepted_table, quarantine.quarantine_table)
    accepted, rejected = create_sandbox_tables(spark, *table_factories)
    quarantine.write_accepted_and_quarantined(
        read_archive(spark, data_dir), accepted, rejected
    )
    keys = ("record_no", "run_id", "id")
    accepted_df = accepted.read(spark).select(
        *keys, F.lit("accepted").alias("disposition")
    )
    return accepted_df.union(rejected.read(spark).select(*keys, "reason"))
