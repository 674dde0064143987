"""Reports on the raw layer's ingestion days and runs, and which are valid to read."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lauter.functions.dates import to_utc_date
from lauter.operators.runs import (
    RUN_KEYS,
    select_daily_runs,
    is_day_success_marker,
    get_run_states,
    filter_incomplete_days,
)
from lauter.sources.exports import read_export


def pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested days with no success marker, which would be ingested if requested again."""
    requested_days = (
        read_export(spark, data_dir, "load_requests")
        .groupBy(to_utc_date("requested_at").alias("ingestion_date"))
        .agg(
            F.count("*").alias("n_requests"),
            F.min("requested_at").alias("first_requested_at"),
        )
    )
    return filter_incomplete_days(
        requested_days, read_export(spark, data_dir, "run_markers")
    )


def run_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every run that has pages, records or a marker, with its size and status."""

    def read_run_keys(export_name: str) -> DataFrame:
        return read_export(spark, data_dir, export_name).select(
            *RUN_KEYS, F.lit(export_name).alias("seen_in")
        )

    runs = (
        read_run_keys("raw_pages")
        .union(read_run_keys("listing_records"))
        .union(read_run_keys("run_markers").filter(F.col("run_id").isNotNull()))
        .groupBy(*RUN_KEYS)
        .agg(
            F.count_if(F.col("seen_in") == "raw_pages").alias("landed_pages"),
            F.count_if(F.col("seen_in") == "listing_records").alias("archived_records"),
        )
    )
    run_states = get_run_states(read_export(spark, data_dir, "run_markers"))
    day_window = Window.partitionBy("ingestion_date").orderBy("run_id")
    return runs.join(run_states, list(RUN_KEYS), "left").select(
        *RUN_KEYS,
        F.row_number().over(day_window).cast("long").alias("run_number"),
        *(
            F.coalesce(flag, F.lit(False)).alias(flag)
            for flag in ("committed", "pointed")
        ),
        "landed_pages",
        "archived_records",
    )


def latest_run_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's valid run. A pointer to a committed run overrides any newer commit."""
    return select_daily_runs(read_export(spark, data_dir, "run_markers"))


def marker_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per inconsistency in a day's markers, e.g. after an interrupted run.

    The most severe is 'stuck_day': ingestion skips the day, but it has no committed run to read.
    """
    markers = read_export(spark, data_dir, "run_markers")
    is_committed = F.col("committed")
    has_pointer = F.col("pointed")
    run_id = F.col("run_id")
    completed_days = markers.filter(is_day_success_marker()).select(
        "ingestion_date", F.lit(True).alias("done")
    )
    has_commit = F.count_if(is_committed) > 0
    is_complete = F.count("done") > 0
    issue_conditions = {
        "stuck_day": is_complete & ~has_commit,
        "unmarked_day": has_commit & ~is_complete,
        "no_pointer": has_commit & (F.count_if(has_pointer) == 0),
        "dangling_pointer": F.count_if(has_pointer & ~is_committed) > 0,
        "stale_pointer": (
            F.min(F.when(is_committed & has_pointer, run_id))
            < F.max(F.when(is_committed, run_id))
        ),
    }
    detected_issues = F.array(
        *(F.when(condition, issue) for issue, condition in issue_conditions.items())
    )
    daily_issues = (
        get_run_states(markers)
        .unionByName(completed_days, allowMissingColumns=True)
        .groupBy("ingestion_date")
        .agg(
            detected_issues.alias("issue"),
            F.count_if(is_committed).alias("committed_runs"),
        )
    )
    return daily_issues.withColumn("issue", F.explode(F.array_compact("issue")))
