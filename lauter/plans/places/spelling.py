"""Encoding errors and spelling variants that remain in city names after standard cleaning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.flags import REPLACEMENT_CHARACTER, has_valid_encoding
from lauter.functions.text import fold
from lauter.operators.joins import look_up, with_group_totals
from lauter.plans.cleaning.records import current_listings
from lauter.schemas import CITY_KEYS, STATE_KEYS
from lauter.scratch import materialize


def _count_spellings(listings: DataFrame) -> DataFrame:
    with_city = listings.filter(F.col("city").isNotNull())
    return with_city.groupBy(*CITY_KEYS).agg(F.count("*").alias("n_listings"))


def _most_frequent_spelling(spelling_column: str) -> Column:
    """Return the spelling with the most listings. Ties go to the one that sorts first."""
    return F.min(F.struct(-F.col("n_listings"), spelling_column))[spelling_column]


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city to the most frequent spelling in its state with the same normalized name."""
    spellings = _count_spellings(current_listings(spark, data_dir)).withColumn(
        "folded", fold("city")
    )
    aggregates = [
        F.count("*").alias("n_variants"),
        _most_frequent_spelling("city").alias("canonical_city"),
    ]
    non_empty_spellings = materialize(spellings).filter(F.col("folded") != "")
    return with_group_totals(
        non_empty_spellings, [*STATE_KEYS, "folded"], aggregates, "city"
    ).drop("folded")


def repair_city_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listing with U+FFFD in its city, find the most frequent matching city in its state.

    To avoid pairwise comparison, each valid name is masked with every corruption pattern seen
    for the same state and name length, and the results are matched with an equi-join.
    """
    listings = materialize(current_listings(spark, data_dir).select("id", *CITY_KEYS))
    corrupted = listings.filter(~has_valid_encoding("city"))
    characters = F.regexp_extract_all("city", F.lit("(?s)."), 0)
    length = F.length("city").alias("length")

    corruption_mask = F.transform(
        characters, lambda char: char == REPLACEMENT_CHARACTER
    )
    patterns = corrupted.select(
        *STATE_KEYS, length, corruption_mask.alias("lost")
    ).distinct()
    masked_characters = F.zip_with(
        characters,
        "lost",
        lambda char, is_masked: F.when(is_masked, REPLACEMENT_CHARACTER).otherwise(
            char
        ),
    )
    valid_spellings = _count_spellings(
        listings.filter(has_valid_encoding("city"))
    ).select("*", length)
    repairs = (
        look_up(valid_spellings, patterns, [*STATE_KEYS, "length"], "inner")
        .withColumns(
            {"candidate": F.col("city"), "city": F.array_join(masked_characters, "")}
        )
        .groupBy(*CITY_KEYS)
        .agg(
            _most_frequent_spelling("candidate").alias("repaired_city"),
            F.count("*").alias("n_candidates"),
        )
    )
    repaired = look_up(corrupted, repairs, CITY_KEYS).fillna({"n_candidates": 0})
    return repaired.select("id", "city", "repaired_city", "n_candidates")
