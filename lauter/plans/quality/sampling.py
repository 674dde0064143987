"""Stratified sampling of listings for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.operators.joins import look_up
from lauter.operators.ranking import top_k_per_group
from lauter.plans.cleaning.records import current_listings
from lauter.scratch import materialize

STRATUM_KEYS = ("country", "brewery_type")
LISTINGS_PER_STRATUM = 20


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 listings per country and type, each with its sampling `weight`.

    Listings with the smallest SHA-256 of their id are selected, so the sample is deterministic
    on any cluster and changes little from day to day.
    """
    listings = materialize(
        current_listings(spark, data_dir).select("id", "name", *STRATUM_KEYS)
    )
    stratum_sizes = listings.groupBy(*STRATUM_KEYS).agg(
        F.count("*").alias("stratum_size")
    )
    sample = top_k_per_group(
        listings, STRATUM_KEYS, [F.sha2("id", 256)], LISTINGS_PER_STRATUM
    )
    weight = F.col("stratum_size") / F.least(
        "stratum_size", F.lit(LISTINGS_PER_STRATUM)
    )
    return look_up(sample.drop("rank"), stratum_sizes, STRATUM_KEYS).withColumn(
        "weight", weight
    )
