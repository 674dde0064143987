"""Read exported tables from a directory with one `<name>.parquet` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lauter.operators.snapshots import deduplicate_merge_batch, prune_outdated_records
from lauter.schemas import SOURCE_FIELDS
from lauter.sources.stored import is_warehouse, read_warehouse_export
from lauter.storage.warehouse import Warehouse

# Explicit schemas avoid a schema inference job on every read.
EXPORT_SCHEMAS = {
    "listing_records": (
        "record_no long, ingestion_date date, run_id string, page long, loaded_at timestamp, "
        + ", ".join(f"{name} string" for name in SOURCE_FIELDS)
    ),
    "raw_pages": (
        "file_path string, ingestion_date date, run_id string, page long, landed_at timestamp, "
        "body binary"
    ),
    "api_responses": (
        "run_id string, ingestion_date date, page long, attempt long, requested_at timestamp, "
        "http_status int, elapsed_ms long, body binary"
    ),
    "run_markers": (
        "file_path string, ingestion_date date, run_id string, marker string, "
        "marker_text string, written_at timestamp"
    ),
    "load_requests": "request_no long, requested_at timestamp, origin string",
    "match_labels": "pair_no long, left_id string, right_id string, same_place boolean",
}


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `EXPORT_SCHEMAS` from an export or warehouse directory."""
    if is_warehouse(spark, data_dir):
        columns = StructType.fromDDL(EXPORT_SCHEMAS[name]).names
        return read_warehouse_export(spark, Warehouse(data_dir), name).select(*columns)
    return spark.read.schema(EXPORT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed, uncleaned records of all previous runs."""
    return read_export(spark, data_dir, "listing_records")


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current listings. Intended for jobs that need most of the columns.

    Full records are shuffled only for ids that may still have duplicates after pruning.
    """
    if is_warehouse(spark, data_dir):
        return Warehouse(data_dir).dimension.read_files(spark)
    return deduplicate_merge_batch(
        prune_outdated_records(read_archive(spark, data_dir))
    )
