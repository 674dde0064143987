"""Reports that re-aggregate the location summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.flags import all_non_empty
from lauter.operators.joins import look_up
from lauter.operators.ranking import top_k_per_group
from lauter.plans.summary.counts import location_summary
from lauter.schemas import CITY_KEYS, STATE_KEYS
from lauter.scratch import materialize

ROLLUP_LEVELS = ("total", *CITY_KEYS)
MAIN_TYPES = ("micro", "brewpub", "large")
TOP_CITIES = 5


def _sum_brewery_count() -> Column:
    return F.sum("brewery_count").alias("brewery_count")


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city, state, country and grand totals, each with its share of the parent total.

    `level` distinguishes rollup subtotal nulls from nulls in the data.
    """
    depth = sum(1 - F.grouping(key) for key in CITY_KEYS).alias("depth")
    totals = materialize(
        location_summary(spark, data_dir)
        .rollup(*CITY_KEYS)
        .agg(
            depth,
            _sum_brewery_count(),
            F.count_distinct("brewery_type").alias("n_types"),
        )
        .filter(F.col("brewery_count").isNotNull())
    )

    def build_join_key(n_levels: Column) -> Column:
        return F.when(n_levels >= 0, F.slice(F.array(*CITY_KEYS), 1, n_levels)).alias(
            "parent"
        )

    parent_totals = totals.select(
        build_join_key(F.col("depth")), F.col("brewery_count").alias("parent_count")
    )
    return look_up(
        totals.select("*", build_join_key(F.col("depth") - 1)),
        parent_totals,
        ["parent"],
    ).select(
        F.get(F.lit(list(ROLLUP_LEVELS)), "depth").alias("level"),
        *CITY_KEYS,
        "brewery_count",
        "n_types",
        (F.col("brewery_count") / F.col("parent_count")).alias("share_of_parent"),
    )


def type_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's listing counts by main type, plus the most common type and its share."""
    brewery_type = F.col("brewery_type")
    count = F.col("brewery_count")
    has_type = all_non_empty("brewery_type")
    type_conditions = {
        **{f"n_{name}": brewery_type == name for name in MAIN_TYPES},
        "n_other": has_type & ~brewery_type.isin(*MAIN_TYPES),
        "n_unknown": ~has_type,
    }
    type_counts = (
        F.sum(F.when(condition, count).otherwise(0)).alias(name)
        for name, condition in type_conditions.items()
    )
    top_type = F.min(F.when(has_type, F.struct(-count, brewery_type, count))).alias(
        "leader"
    )
    return (
        location_summary(spark, data_dir)
        .groupBy(*STATE_KEYS, "brewery_type")
        .agg(_sum_brewery_count())
        .groupBy(*STATE_KEYS)
        .agg(F.sum(count).alias("total"), *type_counts, top_type)
        .withColumn("top_type", F.col("leader.brewery_type"))
        .withColumn("top_share", F.col("leader.brewery_count") / F.col("total"))
        .drop("leader")
    )


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top five named cities by listing count, with their share of its total."""
    city_counts = materialize(
        location_summary(spark, data_dir).groupBy(*CITY_KEYS).agg(_sum_brewery_count())
    )
    state_counts = city_counts.groupBy(*STATE_KEYS).agg(
        F.sum("brewery_count").alias("state_count")
    )
    named_cities = city_counts.filter(all_non_empty("city"))
    order_by = [F.desc("brewery_count"), "city"]
    top_cities = top_k_per_group(
        named_cities, STATE_KEYS, order_by, TOP_CITIES, rank="city_rank"
    )
    share = (F.col("brewery_count") / F.col("state_count")).alias("share_of_state")
    return look_up(top_cities, state_counts, STATE_KEYS).select(
        *STATE_KEYS, "city_rank", "city", "brewery_count", share
    )
