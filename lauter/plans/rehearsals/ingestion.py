"""Sandbox runs of the jobs that write the raw layer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lauter.control import create_small_df
from lauter.jobs.archive import archive_runs
from lauter.jobs.ingest import RunOutcome, ingest
from lauter.jobs.retention import expire, is_expired
from lauter.operators.pages import PAGE_KEYS, profile_pages
from lauter.operators.runs import RUN_KEYS, get_run_states
from lauter.plans.rehearsals.sandbox import create_populated_table, import_raw_layer
from lauter.schemas import SOURCE_FIELDS
from lauter.sources.exports import read_archive, read_export
from lauter.sources.paged_service import LiveSource, RecordedSource
from lauter.sources.playback import make_playback_connector
from lauter.storage.raw_layer import RawLayer
from lauter.storage.warehouse import Warehouse

_OUTCOME_SCHEMA = "ingestion_date date, run_id string, status string, total_pages long, total_records long"


def load_recorded_source(spark: SparkSession, data_dir: str) -> RecordedSource:
    """Load the exported directory API responses as a source."""
    return RecordedSource(read_export(spark, data_dir, "api_responses"))


def get_page_digests(spark: SparkSession, raw: RawLayer) -> DataFrame:
    """Return the byte length and SHA-256 digest of every stored page."""
    return raw.pages.read(spark).select(
        *PAGE_KEYS,
        F.octet_length("body").cast("long").alias("n_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
    )


def _create_empty_raw_layer(spark: SparkSession) -> RawLayer:
    raw = Warehouse.sandbox(spark).raw
    raw.ensure(spark)
    return raw


def _outcomes_to_df(spark: SparkSession, outcomes: Sequence[RunOutcome]) -> DataFrame:
    rows = [
        (*outcome.run, outcome.status, outcome.total_pages, outcome.total_records)
        for outcome in outcomes
    ]
    return create_small_df(spark, rows, _OUTCOME_SCHEMA)


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the recorded runs, committing at most one per day, and return each run's outcome."""
    raw = import_raw_layer(spark, data_dir, Warehouse.sandbox(spark).raw, pages=False)
    source = load_recorded_source(spark, data_dir)
    return _outcomes_to_df(spark, ingest(spark, source, raw, source.runs()))


def ingest_multi_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every recorded run. `is_latest` flags runs referenced by the final stored pointers."""
    raw = _create_empty_raw_layer(spark)
    source = load_recorded_source(spark, data_dir)
    outcomes = ingest(spark, source, raw, source.runs(), several_per_day=True)
    run_states = get_run_states(raw.current_markers(spark))
    latest_flags = run_states.select(*RUN_KEYS, F.col("pointed").alias("is_latest"))
    return (
        _outcomes_to_df(spark, outcomes)
        .join(latest_flags, list(RUN_KEYS), "left")
        .fillna(False)
    )


def raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the exported pages unchanged, including corrupt ones, and return the stored digests."""
    raw = _create_empty_raw_layer(spark)
    raw.land(read_export(spark, data_dir, "raw_pages"))
    return get_page_digests(spark, raw)


def _ingest_from_playback(
    spark: SparkSession, data_dir: str
) -> tuple[RawLayer, list[RunOutcome]]:
    recorded_source = load_recorded_source(spark, data_dir)
    raw = _create_empty_raw_layer(spark)
    n_connections = spark.sparkContext.defaultParallelism
    source = LiveSource(
        "playback",
        retry_pause_seconds=0,
        connections=n_connections,
        connect=make_playback_connector(recorded_source.responses, n_connections),
    )
    return raw, ingest(spark, source, raw, recorded_source.runs(), several_per_day=True)


def live_source_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the directory's pages on the executors, with retries, then land and commit them.

    Runs once per recorded run, replaying its responses and failures to simulate the API. Returns
    each run's outcome.
    """
    _, outcomes = _ingest_from_playback(spark, data_dir)
    return _outcomes_to_df(spark, outcomes)


def paged_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch pages as in `live_source_ingest` and return their sizes and record counts."""
    raw, _ = _ingest_from_playback(spark, data_dir)
    return profile_pages(raw.pages.read(spark)).select(
        *PAGE_KEYS, "n_bytes", "n_records"
    )


def raw_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to a raw layer copy as of its latest date and report space freed per day."""

    def build_inventory(phase: str, pages: DataFrame, markers: DataFrame) -> DataFrame:
        page_entries = pages.select(
            "ingestion_date", F.lit(f"pages_{phase}"), F.octet_length("body")
        )
        marker_entries = markers.select(
            "ingestion_date", F.lit(f"markers_{phase}"), F.lit(0)
        )
        return page_entries.union(marker_entries).toDF(
            "ingestion_date", "kind", "n_bytes"
        )

    raw = import_raw_layer(spark, data_dir, Warehouse.sandbox(spark).raw)
    exports = (
        read_export(spark, data_dir, name) for name in ("raw_pages", "run_markers")
    )
    before_df = build_inventory("before", *exports)
    as_of_date = before_df.agg(F.max("ingestion_date")).first()[0] or date.today()
    expire(spark, raw, as_of_date)
    after_df = build_inventory("after", raw.pages.read(spark), raw.marker_log(spark))

    kinds = ("pages_before", "markers_before", "pages_after", "markers_after")
    return (
        before_df.union(after_df.withColumn("n_bytes", -F.col("n_bytes")))
        .groupBy("ingestion_date", is_expired(as_of_date).alias("expired"))
        .agg(
            *(F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds),
            F.sum("n_bytes").alias("bytes_freed"),
        )
    )


def archive_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the committed raw runs and return the added records with their page `position`.

    The job runs twice to demonstrate that it is idempotent.
    """
    warehouse = Warehouse.sandbox(spark)
    existing_records = read_archive(spark, data_dir)
    raw = import_raw_layer(spark, data_dir, warehouse.raw)
    archive = create_populated_table(warehouse.archive, existing_records, arranged=True)
    added_run_ids = [
        run_id for _ in range(2) for run_id in archive_runs(spark, raw, archive).added
    ]
    page_window = Window.partitionBy("run_id", "page").orderBy("record_no")
    position = F.row_number().over(page_window).cast("long").alias("position")
    records = archive.read(spark).filter(F.col("run_id").isin(added_run_ids))
    return records.select(*PAGE_KEYS, position, "record_no", *SOURCE_FIELDS)
