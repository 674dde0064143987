"""Profile and parse raw pages, stored as one row per page with a binary `body`."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lauter.errors import JobFailed
from lauter.functions.json_pages import element_count, parse_elements
from lauter.functions.numbers import parse_number
from lauter.operators.checks import Check, enforce_checks, run_checks
from lauter.operators.runs import RUN_KEYS, get_latest_valid_run
from lauter.schemas import COORDINATES, SOURCE_FIELDS, SOURCE_RECORD
from lauter.scratch import materialize

log = logging.getLogger(__name__)

PAGE_KEYS = (*RUN_KEYS, "page")

# Minimum record count expected in a full snapshot of the directory.
MIN_RECORDS = 5000


def profile_pages(pages: DataFrame) -> DataFrame:
    """Add `n_bytes`, `n_records` and a `status` of 'ok', 'empty' or 'bad'."""
    n_records = F.col("n_records")
    status = F.when(n_records > 0, "ok").when(n_records == 0, "empty").otherwise("bad")
    sizes = {
        "n_bytes": F.octet_length("body").cast("long"),
        "n_records": element_count("body"),
    }
    return pages.withColumns(sizes).withColumn("status", status)


def volume_failure_reason(
    total_records: Column, min_records: int = MIN_RECORDS
) -> Column:
    """Return 'empty' or 'low_volume' if a run has too few records, otherwise null."""
    return F.when(total_records == 0, "empty").when(
        total_records < min_records, "low_volume"
    )


def parse_page_records(pages: DataFrame) -> DataFrame:
    """Parse pages into one row of string fields per element, skipping unparseable pages."""
    return pages.select(*PAGE_KEYS, F.inline(parse_elements("body", SOURCE_RECORD)))


def parse_records_and_bad_pages(
    pages: DataFrame, schema: StructType = SOURCE_RECORD
) -> DataFrame:
    """Return parsed records plus one row per unparseable page, with its bytes in `bad_body`.

    Use instead of `parse_page_records` to get both from a single parse. Fields that are not in
    `schema` are skipped.
    """
    parsed = pages.withColumn("elements", parse_elements("body", schema))
    tagged = parsed.withColumn(
        "bad_body", F.when(F.col("elements").isNull(), F.col("body"))
    )
    placeholder = F.array(F.lit(None).cast(schema))
    return tagged.select(
        *PAGE_KEYS, "bad_body", F.inline(F.coalesce("elements", placeholder))
    )


def readable_pages() -> Check:
    """Build a check that the output of `parse_records_and_bad_pages` has no unparseable pages."""
    return Check("readable_pages", F.col("bad_body").isNotNull())


def get_valid_snapshot(
    pages: DataFrame,
    markers: DataFrame,
    columns: Sequence[str] = (*PAGE_KEYS, *SOURCE_FIELDS),
) -> DataFrame:
    """Return the records of the latest valid run.

    The result is empty if there is no valid run or the run contains an unparseable page.
    """
    required_fields = [
        field for field in SOURCE_RECORD if field.name in ("id", *columns)
    ]
    try:
        run = get_latest_valid_run(markers)
        parsed = parse_records_and_bad_pages(
            run.rows_of(pages), StructType(required_fields)
        )
        records = materialize(parsed.select(*columns, "bad_body"))
        enforce_checks(run_checks(records, [readable_pages()]), f"Run {run.run_id}")
    except JobFailed as error:
        log.error("There is no valid snapshot: %s", error)
        records = parse_page_records(pages.filter(F.lit(False)))
    return records.select(*columns)


def cast_coordinates(records: DataFrame) -> DataFrame:
    """Cast latitude and longitude to unrounded doubles, leaving other fields unchanged."""
    return records.withColumns({axis: parse_number(axis) for axis in COORDINATES})
