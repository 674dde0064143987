"""The location summary and its intermediate steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.operators.cleaning import dimension_rows
from lauter.operators.snapshots import get_latest_dimension_rows
from lauter.operators.summary import count_listings, is_countable, build_summary
from lauter.plans.cleaning.records import current_listings
from lauter.schemas import SUMMARY_KEYS
from lauter.sources.exports import read_archive


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, well-encoded current listings per country, state, city and type."""
    return build_summary(current_listings(spark, data_dir))


def filter_by_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current listings included in the summary, for drilling down into its counts."""
    return current_listings(spark, data_dir).filter(is_countable())


def distinct_count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact all-time distinct listing counts by location and type, ignoring quality flags."""
    return count_listings(dimension_rows(read_archive(spark, data_dir)), SUMMARY_KEYS)


def strict_address_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary treating empty addresses as missing, and count the excluded listings."""
    listings = get_latest_dimension_rows(
        read_archive(spark, data_dir), strict_address=True
    )
    return (
        listings.filter("has_proper_encoding")
        .groupBy(*SUMMARY_KEYS)
        .agg(
            F.count_if("has_address").alias("brewery_count"),
            F.count_if(~F.col("has_address")).alias("excluded_count"),
        )
    )
