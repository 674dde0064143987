"""Name-based detection of duplicate listings that the id uniqueness check misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.flags import all_non_empty
from lauter.functions.text import fold
from lauter.operators.joins import with_group_totals
from lauter.operators.similarity import find_similar_groups, find_similar_pairs
from lauter.plans.cleaning.records import current_listings
from lauter.schemas import STATE_KEYS
from lauter.scratch import materialize

MIN_NAME_SIMILARITY = 0.7

# Blocking keys: names are only compared within the same postal area.
_POSTAL_AREA_KEYS = ("country", "postal_code")


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings with the same name and city, ignoring case, accents and punctuation.

    `keep_id` is the smallest id in each group.
    """
    normalized_keys = {"name_key": fold("name"), "city_key": fold("city")}
    listings = current_listings(spark, data_dir).withColumns(normalized_keys)
    keyed_listings = materialize(
        listings.select("id", "name", *STATE_KEYS, *normalized_keys)
    )
    return with_group_totals(
        keyed_listings.filter(all_non_empty(*normalized_keys)),
        [*STATE_KEYS, *normalized_keys],
        [F.min("id").alias("keep_id"), F.count("*").alias("group_size")],
        spread_by="id",
        having=F.col("group_size") > 1,
    ).select("id", "name", "keep_id", "group_size")


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs within a country and postal code whose normalized names share 70% of trigrams."""
    return find_similar_pairs(
        _read_normalized_names(spark, data_dir), _POSTAL_AREA_KEYS, MIN_NAME_SIMILARITY
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listing in `near_duplicate_names`, with its group and cluster.

    A group shares a normalized name, and a cluster is a connected component of similar groups.
    Both are identified by their smallest id. A chain of 1,000 branches yields 1,000 rows rather
    than half a million pairs.
    """
    grouped = find_similar_groups(
        _read_normalized_names(spark, data_dir), _POSTAL_AREA_KEYS, MIN_NAME_SIMILARITY
    )
    return grouped.select(
        "id", "name", "group_id", "group_size", "cluster_id", "cluster_size"
    )


def _read_normalized_names(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = current_listings(spark, data_dir).filter(
        all_non_empty(*_POSTAL_AREA_KEYS)
    )
    return listings.select("id", "name", *_POSTAL_AREA_KEYS, fold("name").alias("text"))
