"""Tables that track what the base dimension does not: SCD Type 2 history and soft deletes."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from lauter.operators.merge import fingerprint_differs, stored, with_departures
from lauter.operators.snapshots import build_observations, build_scd2_history
from lauter.schemas import DIMENSION, column
from lauter.scratch import materialize
from lauter.storage.staging import recover_interrupted_publishes, overwrite_table
from lauter.storage.tables import Table
from lauter.storage.upsert import MergeCounts, upsert
from lauter.storage.warehouse import Warehouse

VERSIONED_COLUMNS = (
    "name",
    "brewery_type",
    "address",
    "city",
    "state",
    "country",
    "hash_merge",
)


def history_table(warehouse: Warehouse) -> Table:
    """Define the SCD Type 2 history table, with one row per listing version."""
    columns = [
        DIMENSION["id"],
        column("version", LongType(), "Counts the listing's versions from 1"),
        column("valid_from_run", StringType(), "Run that started the version"),
        column(
            "valid_to_run", StringType(), "Run that started the next; null for the last"
        ),
        column("is_current", BooleanType(), "This is the listing's last version"),
        *(DIMENSION[name] for name in VERSIONED_COLUMNS),
    ]
    return Table(
        warehouse.namespace("curated"),
        "listing_history",
        StructType(columns),
        "Every version of every listing",
    )


def rebuild_history(records: DataFrame, table: Table) -> None:
    """Rebuild the history table from `records`. Absence from a run does not close a version."""
    # The versions are already evenly partitioned by id, so the write needs no further shuffle.
    overwrite_table(
        table, build_scd2_history(build_observations(records)), arranged=True
    )


def active_listings_table(warehouse: Warehouse) -> Table:
    """Define a variant of the dimension table with soft deletes."""
    columns = [
        *DIMENSION,
        column("is_active", BooleanType(), "The last merged snapshot held the listing"),
        column(
            "removed_in_run",
            StringType(),
            "First run that lacked it; null while active",
        ),
    ]
    return replace(
        warehouse.dimension,
        short_name="listings_with_status",
        schema=StructType(columns),
        comment="Latest values of every listing, and whether the directory still holds it",
    )


def merge_snapshot(
    snapshot_df: DataFrame, run_id: str | None, table: Table
) -> MergeCounts:
    """Upsert a full snapshot (one row per id) and soft-delete listings that are missing from it.

    A listing that reappears is updated and reactivated. The merge is idempotent.
    """
    spark = snapshot_df.sparkSession
    recover_interrupted_publishes(spark, table)
    source_df = with_departures(table.read(spark), materialize(snapshot_df), run_id)
    status_differs = F.col("is_active") != stored("is_active")
    compare_cols = ("hash_merge", "is_active")
    return upsert(
        table,
        source_df,
        ["id"],
        fingerprint_differs() | status_differs,
        compared=compare_cols,
    )
