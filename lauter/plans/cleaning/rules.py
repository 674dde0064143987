"""Preview individual cleaning rules, showing each record's input next to its output.

Use these queries to debug a cleaned value or to see the effect of changing a rule.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.dates import processing_time
from lauter.operators.cleaning import dimension_rows, normalize, resolve_fields
from lauter.schemas import SOURCE_FIELDS
from lauter.sources.exports import read_archive


def _raw_columns(*fields: str) -> list[Column]:
    return [F.col("sent")[field].alias(f"raw_{field}") for field in fields]


def _preview_normalized(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    records = read_archive(spark, data_dir).withColumn("sent", F.struct(*SOURCE_FIELDS))
    return normalize(resolve_fields(records)).select("record_no", *columns)


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from names, preserving case."""
    return _preview_normalized(spark, data_dir, *_raw_columns("name"), "name")


def title_case_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim place names and convert them to title case."""
    return _preview_normalized(
        spark, data_dir, *_raw_columns("country", "city"), "country", "city"
    )


def coalesce_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fall back to the legacy `state` and `street` fields when the newer fields are null."""
    inputs = _raw_columns("state_province", "state", "address_1", "street")
    return _preview_normalized(spark, data_dir, *inputs, "state", "address")


def compose_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the available address lines into a single address."""
    inputs = _raw_columns("address_1", "street", "address_2", "address_3")
    return _preview_normalized(spark, data_dir, *inputs, "address")


def normalize_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip everything except digits and plus signs from phone numbers."""
    return _preview_normalized(spark, data_dir, *_raw_columns("phone"), "phone")


def normalize_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse coordinates to six decimal places, returning null for non-numeric values."""
    return _preview_normalized(
        spark, data_dir, *_raw_columns("latitude", "longitude"), "latitude", "longitude"
    )


def flag_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records with U+FFFD in the name, address or location as incorrectly encoded."""
    checked_columns = ("name", "address", "city", "state", "country")
    return _preview_normalized(spark, data_dir, *checked_columns, "has_proper_encoding")


def flag_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the website and address as present when they are non-null."""
    return _preview_normalized(
        spark, data_dir, "website_url", "address", "has_website", "has_address"
    )


def flag_all_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a record as geolocated only if both coordinates parse as numbers."""
    return _preview_normalized(
        spark, data_dir, *_raw_columns("latitude", "longitude"), "has_geolocation"
    )


def stamp_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamp every row with the same processing time: the start of the query."""
    stamped = dimension_rows(read_archive(spark, data_dir), processing_time())
    return stamped.select("record_no", "ingestion_date", "ingestion_timestamp")
