"""Streaming jobs over archived records, where runs can arrive out of order."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lauter.operators.cleaning import dimension_rows
from lauter.operators.joins import prefilter_by_keys, exceeds_broadcast_row_limit
from lauter.operators.merge import changed_rows, replaced_rows, stored
from lauter.operators.snapshots import get_latest_records, get_latest_dimension_rows
from lauter.operators.summary import REQUIRED_FLAGS, apply_count_deltas
from lauter.schemas import BATCH_NO, DIMENSION, RECORD_NO, RUN_ID, SUMMARY, SUMMARY_KEYS
from lauter.scratch import materialize
from lauter.storage.staging import recover_interrupted_publishes, overwrite_table
from lauter.storage.tables import Table
from lauter.storage.warehouse import Warehouse
from lauter.streaming import keyed_log
from lauter.streaming.schedule import Schedule, append_once

_MEMBERSHIP_COLUMNS = (*SUMMARY_KEYS, *REQUIRED_FLAGS)


def _is_newer() -> Column:
    run_id = F.col("run_id")
    later_in_run = (run_id == stored("run_id")) & (
        F.col("record_no") > stored("record_no")
    )
    return (run_id > stored("run_id")) | later_in_run


def live_dimension_table(warehouse: Warehouse) -> Table:
    """Define the dimension as a keyed log that tracks each row's source record.

    Read it with `keyed_log.read_latest_rows`.
    """
    return replace(
        warehouse.dimension,
        short_name="live_listings",
        schema=StructType([*DIMENSION, RUN_ID, RECORD_NO, BATCH_NO]),
        comment="Records of every listing, unchecked; the newest holds",
        partition_by=("batch_no",),
        properties={"update_frequency": "continuous", "load_type": "incremental"},
        # Readers sort each split in their own session, so a split must not hold too many rows.
        options={"compression": "snappy"},
    )


def start_dimension_upsert(
    records: DataFrame, dimension: Table, schedule: Schedule
) -> StreamingQuery:
    """Upsert the latest record per listing. Late or duplicate records never replace a newer row.

    Stale records are dropped before the write, so readers do not have to filter them out.
    """

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        prior_df = keyed_log.prepare_log_for_batch(
            batch_df.sparkSession, dimension, batch_no
        )
        existing_df = get_latest_records(prior_df.select("id", "run_id", "record_no"))
        changes_df = changed_rows(
            existing_df, get_latest_dimension_rows(batch_df), ["id"], _is_newer()
        )
        append_once(dimension, changes_df, batch_no)

    return schedule.start(records, write_batch)


def membership_table(warehouse: Warehouse) -> Table:
    """Define the keyed log of each listing's summary group. The latest entry is current."""
    columns = [DIMENSION[name] for name in ("id", *_MEMBERSHIP_COLUMNS)]
    return Table(
        warehouse.namespace("summary"),
        "group_members",
        StructType([*columns, RUN_ID, RECORD_NO, BATCH_NO]),
        "Summary group of each listing, batch by batch",
        partition_by=("batch_no",),
    )


def live_counts_table(warehouse: Warehouse) -> Table:
    """Define the table of summary counts as of the latest micro-batch."""
    columns = [SUMMARY[name] for name in (*SUMMARY_KEYS, "brewery_count")]
    return Table(
        warehouse.namespace("summary"),
        "live_location_counts",
        StructType([*columns, BATCH_NO]),
        "Listings per country, state, city and type, unchecked",
    )


def update_counts(
    batch_df: DataFrame, batch_no: int, members: Table, counts: Table
) -> None:
    """Update group memberships from newer records in `batch_df` and publish the new counts.

    The counts include the batch number and are written last, so a retried batch is either skipped
    as already committed or recomputed from the same memberships.
    """
    spark = batch_df.sparkSession
    recover_interrupted_publishes(spark, counts)
    published_df = counts.read(spark)
    if not published_df.filter(F.col("batch_no") >= batch_no).isEmpty():
        return
    columns = ("id", *_MEMBERSHIP_COLUMNS, "run_id", "record_no")
    prior_df = keyed_log.prepare_log_for_batch(spark, members, batch_no)
    if not exceeds_broadcast_row_limit(batch_df):
        prior_df = prefilter_by_keys(prior_df, batch_df, ["id"])
    # Both sides stay partitioned by id from deduplication through the join.
    existing_df = get_latest_records(prior_df)
    incoming_df = get_latest_dimension_rows(batch_df).select(*columns)
    changes_df = materialize(
        changed_rows(existing_df, incoming_df, ["id"], _is_newer())
    )

    append_once(members, changes_df, batch_no)
    updated_df = apply_count_deltas(
        published_df, replaced_rows(changes_df, _MEMBERSHIP_COLUMNS), joining=changes_df
    )
    overwrite_table(
        counts, updated_df.withColumn("batch_no", F.lit(batch_no)), arranged=True
    )


def start_location_counts(
    records: DataFrame, members: Table, counts: Table, schedule: Schedule
) -> StreamingQuery:
    """Publish the counts by location and type after every batch."""
    return schedule.start(
        records, lambda df, batch_no: update_counts(df, batch_no, members, counts)
    )


def version_feed_table(warehouse: Warehouse) -> Table:
    """Define the version feed table, with one row per distinct version of a listing."""
    return Table(
        warehouse.namespace("curated"),
        "version_feed",
        StructType(
            [DIMENSION["id"], DIMENSION["hash_merge"], RECORD_NO, RUN_ID, BATCH_NO]
        ),
        "First sighting of every version of a listing",
        partition_by=("batch_no",),
    )


def start_version_feed(
    records: DataFrame, feed: Table, schedule: Schedule
) -> StreamingQuery:
    """Deduplicate records by id and content hash, and append each new version to the feed.

    Uses an aggregation to avoid skew: `dropDuplicates` would shuffle every duplicate of a hot key
    to one task. A version is new as long as all its occurrences share one batch timestamp.
    Hashes are shuffled and stored in state as binary, which is half the size of a hex string.
    """
    versions_df = (
        dimension_rows(records.filter(F.col("id").isNotNull()))
        .withColumn("seen_at", F.current_timestamp())
        .groupBy("id", F.unhex("hash_merge").alias("digest"))
        .agg(
            F.min(F.struct("record_no", "run_id")).alias("first"),
            (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        hash_merge = F.lower(F.hex("digest")).alias("hash_merge")
        append_once(
            feed,
            batch_df.filter("is_new").select("id", hash_merge, "first.*"),
            batch_no,
        )

    return schedule.start(versions_df, write_batch, mode="update")
