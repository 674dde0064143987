"""Streaming jobs that parse landed pages and release them downstream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructType, TimestampType

from lauter.operators.pages import (
    PAGE_KEYS,
    parse_records_and_bad_pages,
    cast_coordinates,
)
from lauter.operators.runs import RUN_KEYS, is_commit_marker
from lauter.schemas import (
    BATCH_NO,
    BODY,
    INGESTION_DATE,
    PAGE,
    RUN_ID,
    TYPED_RECORD,
    column,
)
from lauter.scratch import materialize
from lauter.storage.tables import Table
from lauter.storage.warehouse import Warehouse
from lauter.streaming.schedule import Schedule, append_once

# One run can account for most in-flight pages, so the join key is salted to avoid skew.
RELEASE_SALT_BUCKETS = 64


def record_table(warehouse: Warehouse) -> Table:
    """Define the table of uncleaned records from all parseable pages."""
    return Table(
        warehouse.namespace("raw"),
        "records",
        StructType([INGESTION_DATE, RUN_ID, BATCH_NO, PAGE, *TYPED_RECORD]),
        "Records of the pages that have landed",
        partition_by=(*RUN_KEYS, "batch_no"),
    )


def bad_page_table(warehouse: Warehouse) -> Table:
    """Define the quarantine table for pages that could not be parsed."""
    return Table(
        warehouse.namespace("raw"),
        "bad_pages",
        StructType([INGESTION_DATE, RUN_ID, PAGE, BODY, BATCH_NO]),
        "Pages that are not a UTF-8 JSON array",
        partition_by=("batch_no",),
    )


def start_page_parser(
    pages: DataFrame, records: Table, bad_pages: Table, schedule: Schedule
) -> StreamingQuery:
    """Append parsed records to `records` and quarantine malformed pages in `bad_pages`."""

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        parsed_df = materialize(
            parse_records_and_bad_pages(batch_df)
        ).withColumnRenamed("bad_body", "body")
        is_malformed = F.col("body").isNotNull()
        append_once(
            records, cast_coordinates(parsed_df.filter(~is_malformed)), batch_no
        )
        append_once(bad_pages, parsed_df.filter(is_malformed), batch_no)

    return schedule.start(pages, write_batch)


def released_page_table(warehouse: Warehouse) -> Table:
    """Define the table of pages that downstream stages may read."""
    columns = [
        INGESTION_DATE,
        RUN_ID,
        PAGE,
        column("released_at", TimestampType(), "When both page and commit were there"),
        column("is_late", BooleanType(), "The page landed after its run's commit"),
        BATCH_NO,
    ]
    return Table(
        warehouse.namespace("raw"),
        "released_pages",
        StructType(columns),
        "Pages whose run is committed",
        partition_by=("batch_no",),
    )


def start_page_release(
    pages: DataFrame, markers: DataFrame, released: Table, schedule: Schedule
) -> StreamingQuery:
    """Release each page once both it and its run's commit marker have arrived, in either order.

    The stream-stream join stores page keys and timestamps in state, never page bodies.
    """
    salted_pages_df = pages.select(
        *PAGE_KEYS,
        "landed_at",
        F.pmod(F.hash("page"), F.lit(RELEASE_SALT_BUCKETS)).alias("lane")
    )
    salted_commits_df = (
        markers.filter(is_commit_marker())
        .select(*RUN_KEYS, "written_at")
        .dropDuplicates(list(RUN_KEYS))
        .withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(RELEASE_SALT_BUCKETS - 1)))
        )
    )
    releases_df = salted_pages_df.join(
        salted_commits_df, [*RUN_KEYS, "lane"]
    ).withColumns(
        {
            "released_at": F.greatest("landed_at", "written_at"),
            "is_late": F.col("landed_at") > F.col("written_at"),
        }
    )
    return schedule.start(releases_df, partial(append_once, released))
