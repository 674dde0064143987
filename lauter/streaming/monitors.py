"""Streaming jobs that monitor data quality and source availability."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructType, TimestampType

from lauter.functions.flags import all_of
from lauter.operators.checks import FLAG_TOLERANCES
from lauter.operators.cleaning import resolve_fields
from lauter.operators.merge import stored
from lauter.operators.request_log import ATTEMPT_KEYS, is_failed_attempt
from lauter.operators.snapshots import list_run_ids
from lauter.schemas import BATCH_NO, RUN_ID, column
from lauter.scratch import materialize
from lauter.storage.tables import Table
from lauter.storage.upsert import upsert
from lauter.storage.warehouse import Warehouse
from lauter.streaming.schedule import Schedule, append_once

log = logging.getLogger(__name__)

QUALITY_WINDOW = "10 minutes"

# Maps each report column to the quality flag whose false values it counts.
MONITORED_FLAGS = {
    "no_geolocation": "has_geolocation",
    "no_website": "has_website",
    "bad_encoding": "has_proper_encoding",
}

# Maximum gap between the start times of consecutive failures in the same outage.
OUTAGE_GAP_SECONDS = 60


def quality_window_table(warehouse: Warehouse) -> Table:
    """Define the data quality report table, with one row per time window and run."""
    columns = [
        column(
            "window_start", TimestampType(), "Start of the window, by time of loading"
        ),
        RUN_ID,
        column("total", LongType(), "Records in the window"),
        *(
            column(n, LongType(), f"Records without {flag}")
            for n, flag in MONITORED_FLAGS.items()
        ),
        column("alert", BooleanType(), "A tolerance is broken"),
    ]
    return Table(
        warehouse.namespace("summary"),
        "quality_windows",
        StructType(columns),
        "Quality flags of arriving records",
    )


def start_quality_monitor(
    records: DataFrame, report: Table, schedule: Schedule
) -> StreamingQuery:
    """Count false quality flags per `loaded_at` window and run, and log tolerance violations."""
    counts = (
        F.count_if(~F.col(flag)).alias(name) for name, flag in MONITORED_FLAGS.items()
    )
    within_tolerance = all_of(
        F.col(name) / F.col("total") <= FLAG_TOLERANCES[flag]
        for name, flag in MONITORED_FLAGS.items()
    )
    metrics_df = (
        resolve_fields(records)
        .groupBy(F.window("loaded_at", QUALITY_WINDOW), "run_id")
        .agg(F.count("*").alias("total"), *counts)
        .withColumns(
            {"window_start": F.col("window.start"), "alert": ~within_tolerance}
        )
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        updated_df = materialize(batch_df)
        upsert(
            report,
            updated_df,
            ["window_start", "run_id"],
            F.col("total") > stored("total"),
        )
        if n_alerts := updated_df.filter("alert").count():
            log.warning("Batch %d: %d windows break a tolerance", batch_no, n_alerts)

    return schedule.start(metrics_df, write_batch, mode="update")


def outage_table(warehouse: Warehouse) -> Table:
    """Define the outage table, with one row per source outage."""
    columns = [
        RUN_ID,
        column("started_at", TimestampType(), "Start of the first failed request"),
        column("ended_at", TimestampType(), "Start of the last failed request"),
        column("n_failures", LongType(), "Failed requests"),
        column("n_timeouts", LongType(), "Those that got no answer at all"),
    ]
    return Table(
        warehouse.namespace("summary"),
        "source_outages",
        StructType(columns),
        "Stretches of failed requests",
        partition_by=("run_id",),
    )


def failure_table(warehouse: Warehouse) -> Table:
    """Define the failed request table, used to recompute a run's outages as failures arrive."""
    columns = [
        RUN_ID,
        column("page", LongType(), "Page that was asked for"),
        column("attempt", LongType(), "Counts the requests for that page from 1"),
        column("requested_at", TimestampType(), "Start of the request"),
        column("timed_out", BooleanType(), "There was no answer at all"),
        BATCH_NO,
    ]
    return Table(
        warehouse.namespace("raw"),
        "failed_requests",
        StructType(columns),
        "Failed requests, batch by batch",
        partition_by=("run_id", "batch_no"),
    )


def start_outage_monitor(
    requests: DataFrame, failures: Table, outages: Table, schedule: Schedule
) -> StreamingQuery:
    """Recompute and publish outages for only the runs that have failures in each batch.

    A late-arriving failure can merge two outages. Duplicate failures are counted once.
    """

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        if run_ids := list_run_ids(batch_df):
            append_once(failures, batch_df, batch_no)
            history_df = failures.read(batch_df.sparkSession).filter(
                F.col("run_id").isin(run_ids)
            )
            outages.overwrite_partitions(
                _sessionize_failures(history_df.drop("batch_no").distinct())
            )

    failed_df = requests.filter(is_failed_attempt()).select(
        *ATTEMPT_KEYS, "requested_at", F.col("http_status").isNull().alias("timed_out")
    )
    return schedule.start(failed_df, write_batch)


def _sessionize_failures(failures: DataFrame) -> DataFrame:
    """Group each run's failures into outages separated by more than `OUTAGE_GAP_SECONDS`.

    A session window would shuffle all of a run's failures to one task. Instead, they are
    pre-aggregated into tumbling windows of the gap duration. Failures in the same window always
    belong to the same outage, so only the windows need to be merged.
    """
    time_bucket = F.window("requested_at", f"{OUTAGE_GAP_SECONDS} seconds")
    buckets_df = failures.groupBy("run_id", time_bucket).agg(
        F.min("requested_at").alias("started_at"),
        F.max("requested_at").alias("ended_at"),
        F.count("*").alias("n_failures"),
        F.count_if("timed_out").alias("n_timeouts"),
    )
    run_window = Window.partitionBy("run_id").orderBy("started_at")
    gap_micros = F.unix_micros("started_at") - F.unix_micros(
        F.lag("ended_at").over(run_window)
    )
    return (
        buckets_df.withColumn("breaks", gap_micros > OUTAGE_GAP_SECONDS * 1_000_000)
        .withColumn("outage_no", F.count_if("breaks").over(run_window))
        .groupBy("run_id", "outage_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_failures").alias("n_failures"),
            F.sum("n_timeouts").alias("n_timeouts"),
        )
    )
