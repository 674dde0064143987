"""Count listings by location and type, either in full or incrementally."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.functions.dates import processing_time
from lauter.functions.flags import all_of
from lauter.schemas import SUMMARY_KEYS

# A listing is counted only if all of these flags are true.
REQUIRED_FLAGS = ("has_proper_encoding", "has_address")


def is_countable() -> Column:
    """Return whether a dimension row belongs in the summary. A null flag filters the row out."""
    return all_of(REQUIRED_FLAGS)


def count_listings(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the exact count of distinct non-null ids per group, as `brewery_count`.

    Spark first shuffles by group and id and then sums the partial counts, so a large city is
    distributed across all tasks.
    """
    return listings.groupBy(*keys).agg(F.count_distinct("id").alias("brewery_count"))


def location_counts(listings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count eligible listings per country, state, city and type. Nulls form their own group."""
    return count_listings(listings.filter(is_countable()), [*by, *SUMMARY_KEYS])


def build_summary(
    listings: DataFrame, processed_at: datetime | None = None
) -> DataFrame:
    """Build the summary table rows from the given dimension rows."""
    return location_counts(listings).withColumn(
        "last_update", processing_time(processed_at)
    )


def apply_count_deltas(
    counts: DataFrame, leaving: DataFrame, joining: DataFrame
) -> DataFrame:
    """Update group counts incrementally, without recounting unchanged listings.

    `leaving` holds the old rows of updated listings, and `joining` holds the new rows of updated
    and inserted listings, one per id. Groups whose count falls to zero are dropped.
    """

    def to_deltas(listings: DataFrame, delta: int) -> DataFrame:
        return listings.filter(is_countable()).select(*SUMMARY_KEYS, F.lit(delta))

    return (
        counts.select(*SUMMARY_KEYS, "brewery_count")
        .union(to_deltas(leaving, -1))
        .union(to_deltas(joining, 1))
        .groupBy(*SUMMARY_KEYS)
        .agg(F.sum("brewery_count").alias("brewery_count"))
        .filter(F.col("brewery_count") > 0)
    )
