"""Lenient curation: quarantine invalid records with a reason instead of failing the whole run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lauter.operators.cleaning import dimension_rows, resolve_fields
from lauter.operators.joins import broadcast_if_small, look_up
from lauter.operators.key_filter import repeated_keys, split_by
from lauter.schemas import (
    DIMENSION,
    INGESTION_DATE,
    PAGE,
    RECORD_NO,
    RUN_ID,
    SOURCE_RECORD,
    column,
)
from lauter.storage.tables import Table
from lauter.storage.warehouse import Warehouse


def accepted_table(warehouse: Warehouse) -> Table:
    """Return the table of cleaned records, whose ids are unique and non-null within each run."""
    return Table(
        warehouse.namespace("curated"),
        "accepted_records",
        StructType([RECORD_NO, RUN_ID, *DIMENSION]),
        "Cleaned records that may be merged",
        partition_by=("run_id",),
    )


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of rejected records, which keep their original source values."""
    reason = column("reason", StringType(), "null_id, superseded or bad_encoding")
    return Table(
        warehouse.namespace("curated"),
        "quarantined_records",
        StructType([RECORD_NO, INGESTION_DATE, RUN_ID, PAGE, *SOURCE_RECORD, reason]),
        "Records that were set aside, uncleaned",
        partition_by=("run_id",),
    )


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add a `reason` column with the first check each record fails, or null if it is valid.

    When an id is duplicated within a run, all but the last record are superseded. Only duplicate
    ids are joined back, so the full set of records is not shuffled as long as there are few.
    """
    records_with_id = records.filter(F.col("id").isNotNull())
    keys = ["run_id", "id"]
    duplicate_candidates, _ = split_by(
        records_with_id, repeated_keys(records_with_id, keys), keys
    )
    duplicates = broadcast_if_small(
        duplicate_candidates.groupBy(keys)
        .agg(F.count("*").alias("copies"), F.max("record_no").alias("last_record_no"))
        .filter(F.col("copies") > 1)
    )
    reason = (
        F.when(F.col("id").isNull(), "null_id")
        .when(F.col("record_no") < F.col("last_record_no"), "superseded")
        .when(~F.col("has_proper_encoding"), "bad_encoding")
    )
    joined = look_up(records, duplicates, keys)
    flagged = resolve_fields(joined.withColumn("as_sent", F.struct(*records.columns)))
    return flagged.select("as_sent.*", reason.alias("reason"))


def write_accepted_and_quarantined(
    records: DataFrame, accepted: Table, quarantine: Table
) -> None:
    """Write each record to the accepted or quarantine table. Expects whole runs and is idempotent.

    Accepted records are written without repartitioning; the few rejected ones are rebalanced first.
    """
    validated = with_rejection_reason(records)
    is_rejected = F.col("reason").isNotNull()
    accepted.overwrite_partitions(dimension_rows(validated.filter(~is_rejected)))
    quarantine.overwrite_partitions(quarantine.balanced(validated.filter(is_rejected)))
