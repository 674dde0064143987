"""Results of the dimension and summary quality gates for every archived run.

Unlike the jobs, these reports do not stop on a failed check: they include all runs, pass or fail.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.operators import checks
from lauter.operators.cleaning import dimension_rows, resolve_fields
from lauter.operators.joins import broadcast_if_small, look_up
from lauter.operators.pages import volume_failure_reason
from lauter.operators.runs import committed_runs
from lauter.operators.summary import location_counts
from lauter.sources.exports import read_archive, read_export

_COUNT_COLUMNS = ("run_id", "check_name", "total", "violations", "passed")
_RATIO_COLUMNS = (
    "run_id",
    "check_name",
    "total",
    "violations",
    "ratio",
    "threshold",
    "passed",
)


def check_batch_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all six checks per run: non-empty, unique id and the four flag tolerances."""
    batches = resolve_fields(read_archive(spark, data_dir))
    return checks.run_batch_checks(batches, by=["run_id"]).select(*_RATIO_COLUMNS)


def check_flag_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check only the flag tolerances per run, in a single pass without shuffling records."""
    batches = resolve_fields(read_archive(spark, data_dir))
    return checks.run_checks(batches, checks.flag_ratio_checks(), by=["run_id"]).select(
        *_RATIO_COLUMNS
    )


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate ids per run, reading only two columns."""
    report = checks.check_uniqueness(read_archive(spark, data_dir), "id", by=["run_id"])
    return report.select(*_COUNT_COLUMNS)


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each archived or committed run has records in the archive.

    A committed run that fails this check cannot be used for a backfill.
    """
    committed = committed_runs(read_export(spark, data_dir, "run_markers"))
    records = read_archive(spark, data_dir)
    report = checks.run_checks(
        records, [checks.non_empty()], by=["run_id"], expected=committed
    )
    return report.select(*_COUNT_COLUMNS)


def check_min_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each archived run has enough records to be a full snapshot of the directory."""
    total = F.count("*")
    verdict = F.coalesce(volume_failure_reason(total), F.lit("ok"))
    runs = read_archive(spark, data_dir).groupBy("run_id")
    return runs.agg(total.alias("total_records"), verdict.alias("verdict"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ids per run, including null. `n_versions` above 1 means the records conflict.

    Duplicates are detected from the key columns alone, so only those records are cleaned and hashed.
    """
    records = read_archive(spark, data_dir)
    keys = ["run_id", "id"]
    duplicates = broadcast_if_small(
        records.groupBy(*keys).count().filter(F.col("count") > 1)
    )
    return (
        dimension_rows(look_up(records, duplicates, keys, "left_semi"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("hash_merge").alias("n_versions"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
        )
    )


def _validate_summaries(
    spark: SparkSession, data_dir: str, *selected_checks: checks.Check
) -> DataFrame:
    records = read_archive(spark, data_dir)
    summaries = location_counts(dimension_rows(records), by=["run_id"])
    report = checks.run_checks(
        summaries, selected_checks, by=["run_id"], expected=records
    )
    blocks_publish = checks.blocks_publish().alias("blocks_publish")
    return report.select(
        "run_id", "check_name", "severity", "total", "violations", blocks_publish
    )


def check_summary_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all three summary checks on a summary built from each run separately."""
    return _validate_summaries(spark, data_dir, *checks.summary_checks())


def check_positive_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run for summary groups with a zero count because all their ids are null."""
    return _validate_summaries(spark, data_dir, checks.positive_count())


def warn_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run for summary groups with a null country, state or type (non-blocking)."""
    return _validate_summaries(spark, data_dir, checks.null_keys())
