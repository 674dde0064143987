"""Listing presence in the directory over time, by run and by day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lauter.control import create_small_df, collect_bounded
from lauter.functions.dates import to_utc_date
from lauter.operators.runs import RUN_KEYS, committed_runs
from lauter.operators.snapshots import build_observations, previous, list_run_ids
from lauter.operators.summary import is_countable
from lauter.sources.exports import read_archive, read_export


def _read_committed_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Column]:
    """Return committed records, their runs with a zero-based `position`, and the run id array."""
    records = read_archive(spark, data_dir)
    committed = committed_runs(read_export(spark, data_dir, "run_markers"))
    run_ids = list_run_ids(
        records.select(*RUN_KEYS).distinct().join(committed, list(RUN_KEYS))
    )
    runs = create_small_df(spark, enumerate(run_ids), "position int, run_id string")
    run_id_array = F.lit(run_ids).cast("array<string>")
    return records.filter(F.col("run_id").isin(run_ids)), runs, run_id_array


def run_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings added, removed, changed and unchanged between consecutive committed runs."""
    records, runs, run_ids = _read_committed_history(spark, data_dir)
    position = F.col("position")
    in_previous_run = previous("position") == position - 1
    changed = F.when(in_previous_run, F.col("hash_merge") != previous("hash_merge"))
    counts = (
        build_observations(records)
        .join(F.broadcast(runs), "run_id")
        .withColumn("changed", changed)
        .groupBy("position")
        .agg(
            F.count_if(F.col("changed").isNull()).alias("n_added"),
            F.count_if(F.col("changed")).alias("n_changed"),
            F.count_if(~F.col("changed")).alias("n_unchanged"),
        )
    )
    # There is only one row per run from here on, so an unpartitioned window is safe.
    overlap_count = F.col("n_changed") + F.col("n_unchanged")
    previous_size = F.lag(F.col("n_added") + overlap_count, default=0).over(
        Window.orderBy("position")
    )
    return (
        runs.join(counts, "position", "left")
        .fillna(0)
        .select(
            "run_id",
            F.get(run_ids, position - 1).alias("previous_run_id"),
            "n_added",
            (previous_size - overlap_count).alias("n_removed"),
            "n_changed",
            "n_unchanged",
        )
    )


def presence_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each span of consecutive committed runs containing a listing, with its outcome.

    The dimension never deletes rows, so use this to find 'vanished' and 'returned' listings.
    """
    records, runs, run_ids = _read_committed_history(spark, data_dir)
    # The size of each collected set is bounded by the number of runs.
    listing_positions = (
        records.filter(F.col("id").isNotNull())
        .join(F.broadcast(runs), "run_id")
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("position")).alias("seen"))
    )

    def find_boundaries(offset: int) -> Column:
        return F.filter(
            "seen", lambda pos, i: ~F.get("seen", i + offset).eqNullSafe(pos + offset)
        )

    span_bounds = F.arrays_zip(
        find_boundaries(-1).alias("first"), find_boundaries(1).alias("last")
    )
    spans = listing_positions.withColumn("last_seen", F.array_max("seen")).select(
        "id", "last_seen", F.posexplode(span_bounds).alias("index", "stretch")
    )
    first = F.col("stretch.first")
    last = F.col("stretch.last")
    missing_from_run = F.get(run_ids, last + 1)
    outcome = F.when(missing_from_run.isNull(), "present").when(
        last < F.col("last_seen"), "returned"
    )
    return spans.select(
        "id",
        (F.col("index") + 1).cast("long").alias("span"),
        F.get(run_ids, first).alias("first_run_id"),
        F.get(run_ids, last).alias("last_run_id"),
        (last - first + 1).cast("long").alias("n_runs"),
        missing_from_run.alias("missing_from_run"),
        outcome.otherwise("vanished").alias("outcome"),
    )


def daily_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by country and type as of each requested day.

    A listing contributes +1 on the day it enters a group and -1 on the day it leaves. A running
    sum of these deltas gives every day's count in a single pass over the archive.
    """
    requests = read_export(spark, data_dir, "load_requests")
    days = [
        day
        for (day,) in collect_bounded(
            requests.select(to_utc_date("requested_at")).distinct()
        )
    ]
    group_keys = ("country", "brewery_type")

    listing_window = Window.partitionBy("id").orderBy("ingestion_date")
    validity_intervals = (
        build_observations(read_archive(spark, data_dir), per="ingestion_date")
        .withColumn("newest_run_id", F.max("run_id").over(listing_window))
        .filter(F.col("run_id") == F.col("newest_run_id"))
        .withColumn("left_on", F.lead("ingestion_date").over(listing_window))
        .filter(is_countable())
    )
    deltas = (
        validity_intervals.select(
            *group_keys,
            F.expr("stack(2, ingestion_date, 1, left_on, -1) AS (day, step)")
        )
        .filter(F.col("day").isNotNull())
        .groupBy(*group_keys, "day")
        .agg(F.sum("step").alias("step"))
    )

    group_window = Window.partitionBy(*group_keys).orderBy("day")
    running_counts = deltas.withColumns(
        {
            "brewery_count": F.sum("step").over(group_window),
            "until": F.lead("day").over(group_window),
        }
    ).filter(F.col("brewery_count") > 0)
    days_in_interval = F.filter(
        F.lit(days).cast("array<date>"),
        lambda day: (day >= F.col("day"))
        & F.coalesce(day < F.col("until"), F.lit(True)),
    )
    return running_counts.select(
        F.explode(days_in_interval).alias("as_of_date"), *group_keys, "brewery_count"
    )
