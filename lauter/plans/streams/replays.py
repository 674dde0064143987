"""Replay a full exported table through each streaming job in a sandbox warehouse.

Rows arrive out of order across several micro-batches, and the query is restarted mid-stream.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.plans.rehearsals.sandbox import create_sandbox_tables
from lauter.sources.exports import read_archive, read_export
from lauter.streaming import keyed_log, listings, monitors, pages
from lauter.streaming.replay import Inbox, replay


def _create_file_inbox(spark: SparkSession, data_dir: str, export_name: str) -> Inbox:
    return Inbox(read_export(spark, data_dir, export_name), shuffle_by="file_path")


def _create_record_inbox(spark: SparkSession, data_dir: str) -> Inbox:
    return Inbox(read_archive(spark, data_dir), shuffle_by="record_no")


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pages as they land and return each page's record counts and quarantine status."""
    records, bad_pages = create_sandbox_tables(
        spark, pages.record_table, pages.bad_page_table
    )
    job = partial(pages.start_page_parser, records=records, bad_pages=bad_pages)
    replay(job, _create_file_inbox(spark, data_dir, "raw_pages"))
    parsed_df = (
        records.read(spark)
        .groupBy("run_id", "page")
        .agg(F.count("*").alias("n_records"), F.count_distinct("id").alias("n_ids"))
        .withColumn("quarantined", F.lit(False))
    )
    quarantined_df = bad_pages.read(spark).select(
        "run_id", "page", F.lit(0), F.lit(0), F.lit(True)
    )
    return parsed_df.union(quarantined_df)


def stream_committed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages emitted once their run's commit marker has also arrived."""
    (released_pages,) = create_sandbox_tables(spark, pages.released_page_table)
    inboxes = (
        _create_file_inbox(spark, data_dir, name)
        for name in ("raw_pages", "run_markers")
    )
    replay(partial(pages.start_page_release, released=released_pages), *inboxes)
    return released_pages.read(spark).drop("batch_no")


def stream_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every micro-batch and return the dimension, which matches the current listings."""
    (dimension,) = create_sandbox_tables(spark, listings.live_dimension_table)
    job = partial(listings.start_dimension_upsert, dimension=dimension)
    replay(job, _create_record_inbox(spark, data_dir))
    return keyed_log.read_latest_rows(spark, dimension)


def stream_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts by location and type published after the final micro-batch."""
    members, counts = create_sandbox_tables(
        spark, listings.membership_table, listings.live_counts_table
    )
    job = partial(listings.start_location_counts, members=members, counts=counts)
    replay(job, _create_record_inbox(spark, data_dir))
    return counts.read(spark).drop("batch_no")


def stream_new_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed of listing versions, deduplicated across snapshots."""
    (feed,) = create_sandbox_tables(spark, listings.version_feed_table)
    replay(
        partial(listings.start_version_feed, feed=feed),
        _create_record_inbox(spark, data_dir),
    )
    return feed.read(spark).drop("batch_no")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality failures per ten-minute window and run; `alert` flags threshold breaches."""
    (report,) = create_sandbox_tables(spark, monitors.quality_window_table)
    replay(
        partial(monitors.start_quality_monitor, report=report),
        _create_record_inbox(spark, data_dir),
    )
    return report.read(spark)


def stream_fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect source outages by sessionizing each run's failed requests with a one-minute gap."""
    failures, outages = create_sandbox_tables(
        spark, monitors.failure_table, monitors.outage_table
    )
    requests = read_export(spark, data_dir, "api_responses").drop("body")
    job = partial(monitors.start_outage_monitor, failures=failures, outages=outages)
    replay(job, Inbox(requests, shuffle_by="requested_at"))
    return outages.read(spark)
