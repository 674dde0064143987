"""Change detection for listings across consecutive runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lauter.functions.fingerprint import field_text
from lauter.functions.flags import all_non_empty, all_of
from lauter.operators import merge
from lauter.operators.cleaning import VALUE_COLUMNS, dimension_rows
from lauter.operators.snapshots import (
    latest_listings,
    get_latest_records,
    build_observations,
    previous,
    split_latest_run,
    prune_outdated_records,
)
from lauter.schemas import DIMENSION, STATE_KEYS
from lauter.scratch import materialize
from lauter.session import limit_shuffle_partition_size
from lauter.sources.exports import read_archive


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge of the latest run into the listings from all earlier runs.

    Each record is classified as 'insert', 'update' or 'unchanged'; listings missing from the run
    are 'retained'. An update with `changes_partition` set makes the merge rewrite two partitions.
    """
    earlier_runs, latest_run, _ = split_latest_run(read_archive(spark, data_dir))
    listings = latest_listings(prune_outdated_records(earlier_runs))
    with limit_shuffle_partition_size(spark):
        target = materialize(listings.select("id", "hash_merge", *STATE_KEYS))
    same_partition = all_of(
        F.col(key).eqNullSafe(merge.stored(key)) for key in STATE_KEYS
    )
    changes_partition = (F.col("action") == merge.UPDATE) & ~same_partition
    classified = merge.match_rows(
        target, dimension_rows(latest_run), ["id"], merge.fingerprint_differs()
    )
    # Deduplication reuses the sort order the join needs, so no table of all ids is built.
    retained = merge.unmatched_rows(target, get_latest_records(latest_run), ["id"])
    return classified.select(
        "id", "record_no", "action", changes_partition.alias("changes_partition")
    ).union(retained.select("id", F.lit(None), F.lit(merge.RETAINED), F.lit(False)))


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per changed value, as text. A merge misses it if `hash_changed` is false."""
    string_values = F.array(*(field_text(DIMENSION[name]) for name in VALUE_COLUMNS))
    changed_rows = (
        build_observations(read_archive(spark, data_dir))
        .withColumn("new_value", string_values)
        .select(
            "id",
            "run_id",
            "new_value",
            previous("new_value").alias("old_value"),
            previous("run_id").alias("previous_run_id"),
            (F.col("hash_merge") != previous("hash_merge")).alias("hash_changed"),
        )
        .filter(F.col("old_value") != F.col("new_value"))
        .withColumn("column_name", F.lit(list(VALUE_COLUMNS)))
    )
    diff_columns = ("old_value", "new_value")
    exploded_columns = F.inline(F.arrays_zip("column_name", *diff_columns))
    return (
        changed_rows.select(
            "id", "run_id", "previous_run_id", "hash_changed", exploded_columns
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            "id",
            "run_id",
            "column_name",
            "previous_run_id",
            *diff_columns,
            "hash_changed",
        )
    )


def partition_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often listings moved between (country, state) partitions."""
    transitions = build_observations(read_archive(spark, data_dir)).select(
        "id",
        "run_id",
        previous("run_id").alias("previous_run_id"),
        *(previous(key).alias(f"from_{key}") for key in STATE_KEYS),
        *(F.col(key).alias(f"to_{key}") for key in STATE_KEYS),
    )
    same_partition = all_of(
        F.col(f"from_{key}").eqNullSafe(F.col(f"to_{key}")) for key in STATE_KEYS
    )
    return (
        transitions.filter(F.col("previous_run_id").isNotNull() & ~same_partition)
        .groupBy("from_country", "from_state", "to_country", "to_state")
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("id").alias("n_listings"),
            F.max("run_id").alias("last_run_id"),
        )
    )


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between brewery types, with the mean days spent in the previous type.

    Runs in which a listing has no type are ignored, so they neither start nor end a period.
    """
    type_periods = (
        build_observations(read_archive(spark, data_dir))
        .filter(all_non_empty("brewery_type"))
        .withColumns(
            {"from_type": previous("brewery_type"), "to_type": F.col("brewery_type")}
        )
        .filter(~F.col("to_type").eqNullSafe(F.col("from_type")))
    )
    total_outgoing = F.sum("n_transitions").over(Window.partitionBy("from_type"))
    return (
        type_periods.withColumn(
            "days", F.datediff("ingestion_date", previous("ingestion_date"))
        )
        .filter(F.col("from_type").isNotNull())
        .groupBy("from_type", "to_type")
        .agg(F.count("*").alias("n_transitions"), F.avg("days").alias("mean_days"))
        .withColumn("share", F.col("n_transitions") / total_outgoing)
    )
