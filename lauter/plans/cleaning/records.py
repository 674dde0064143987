"""Record-level and listing-level queries over the cleaned archive."""

from pyspark.sql import DataFrame, SparkSession

from lauter.operators.cleaning import (
    FLAG_COLUMNS,
    VALUE_COLUMNS,
    dimension_rows,
    normalize,
    resolve_fields,
)
from lauter.operators.snapshots import latest_listings
from lauter.schemas import DIMENSION
from lauter.sources.exports import read_archive
from lauter.sources.stored import is_warehouse
from lauter.storage.warehouse import Warehouse


def standardize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the name, location, address, phone and coordinates of every record."""
    normalized = normalize(resolve_fields(read_archive(spark, data_dir)))
    return normalized.select("record_no", "id", *VALUE_COLUMNS)


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each record for valid encoding and the presence of coordinates, address and website."""
    flagged = resolve_fields(read_archive(spark, data_dir))
    return flagged.select("record_no", "run_id", "id", *FLAG_COLUMNS)


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's `hash_merge`, which merges use for change detection."""
    return dimension_rows(read_archive(spark, data_dir)).select(
        "record_no", "id", "hash_merge"
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every record to the dimension's columns in schema order, dropping all others."""
    return dimension_rows(read_archive(spark, data_dir)).select(*DIMENSION.names)


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned row of each listing, stamped with its run's ingestion date.

    Uncommitted runs are included, and a listing deleted from the source keeps its last row.
    For a warehouse, returns the stored dimension, which holds only rows that passed the checks.
    """
    if is_warehouse(spark, data_dir):
        return Warehouse(data_dir).dimension.read_files(spark)
    return latest_listings(read_archive(spark, data_dir))
