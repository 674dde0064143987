"""Parsing and profiling of the pages landed in the raw layer."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.control import collect_bounded
from lauter.functions.json_pages import field_types, page_objects
from lauter.operators.pages import (
    profile_pages,
    parse_records_and_bad_pages,
    get_valid_snapshot,
    volume_failure_reason,
    cast_coordinates,
)
from lauter.operators.runs import RUN_KEYS
from lauter.schemas import SOURCE_FIELDS
from lauter.scratch import materialize, scratch_folder
from lauter.sources.exports import read_export
from lauter.sources.page_files import read_page_files, write_page_files

log = logging.getLogger(__name__)


def page_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's size, record count and status: 'ok', 'empty', or 'bad' if malformed."""
    profile = profile_pages(read_export(spark, data_dir, "raw_pages"))
    return profile.select("run_id", "page", "n_bytes", "status", "n_records")


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages and records per landed run, and report whether the run could be committed."""
    profile = profile_pages(read_export(spark, data_dir, "raw_pages"))
    totals = profile.groupBy(*RUN_KEYS).agg(
        F.count_if(F.col("status") == "ok").alias("total_pages"),
        F.coalesce(F.sum("n_records"), F.lit(0)).alias("total_records"),
        F.count_if(F.col("status") == "bad").alias("bad_pages"),
    )
    parse_failure_reason = F.when(F.col("bad_pages") > 0, "bad_page")
    verdict = F.coalesce(
        parse_failure_reason, volume_failure_reason(F.col("total_records")), F.lit("ok")
    )
    return totals.withColumn("verdict", verdict)


def json_pages_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as JSON files partitioned by day and run, then read all records back.

    Malformed files produce no rows; their count is logged per run.
    """
    folder = scratch_folder(spark, "page-files")
    write_page_files(read_export(spark, data_dir, "raw_pages"), folder)
    parsed = materialize(parse_records_and_bad_pages(read_page_files(spark, folder)))
    is_malformed = F.col("bad_body").isNotNull()
    malformed_stats = (
        parsed.filter(is_malformed).groupBy("run_id").agg(F.count("*"), F.min("page"))
    )
    for run_id, n_files, first_page in sorted(collect_bounded(malformed_stats)):
        log.warning(
            "Run %s has %d unreadable files, from page %s", run_id, n_files, first_page
        )
    return cast_coordinates(parsed.filter(~is_malformed)).select(
        "run_id", "page", *SOURCE_FIELDS
    )


def latest_valid_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of the latest valid run, without parsing other runs' pages.

    If no run is committed or the run has a malformed page, log the failure and return no rows:
    a partial or stale snapshot could be mistaken for the current state.
    """
    pages = read_export(spark, data_dir, "raw_pages")
    markers = read_export(spark, data_dir, "run_markers")
    return cast_coordinates(get_valid_snapshot(pages, markers))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by run, field and JSON type, including records missing an expected field.

    Records are first aggregated by schema. A run has few distinct schemas, so fields are exploded
    once per schema rather than once per record.
    """
    schema_counts = (
        read_export(spark, data_dir, "raw_pages")
        .select("run_id", F.explode(page_objects("body")).alias("object"))
        .groupBy("run_id", field_types("object").alias("layout"))
        .count()
    )
    field_names = F.col("layout.names")
    expected_names = F.lit(list(SOURCE_FIELDS))

    def build_field(name: Column, json_type: Column) -> Column:
        return F.struct(name.alias("field"), json_type.alias("json_type"))

    def get_last_type(name: Column) -> Column:
        return F.element_at(
            "layout.types", -F.array_position(F.reverse(field_names), name).cast("int")
        )

    present = F.transform(
        F.array_distinct(field_names),
        lambda name: build_field(name, get_last_type(name)),
    )
    absent = F.transform(
        F.array_except(expected_names, field_names),
        lambda name: build_field(name, F.lit("absent")),
    )
    return (
        schema_counts.select("run_id", "count", F.inline(F.concat(present, absent)))
        .withColumn("expected", F.col("field").isin(*SOURCE_FIELDS))
        .groupBy("run_id", "field", "json_type", "expected")
        .agg(F.sum("count").alias("n_records"))
    )
