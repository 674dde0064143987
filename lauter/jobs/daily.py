"""Daily load: run setup, ingest, curate and summarize in order, stopping at the first failure."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from lauter.errors import JobFailed
from lauter.jobs.curate import curate
from lauter.jobs.ingest import ingest
from lauter.jobs.setup import set_up
from lauter.jobs.summarize import summarize
from lauter.operators.checks import FLAG_TOLERANCES
from lauter.operators.pages import MIN_RECORDS
from lauter.operators.runs import Run
from lauter.sources.paged_service import PageSource
from lauter.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadFailure:
    """The run, stage and exception of a failed load."""

    run: Run
    stage: str
    error: Exception

    def __str__(self) -> str:
        return f"Load {self.run.run_id} failed in stage {self.stage}: {self.error}"


def daily_load(
    spark: SparkSession,
    source: PageSource,
    warehouse: Warehouse,
    run: Run,
    clock: datetime | None = None,
    min_records: int = MIN_RECORDS,
    several_per_day: bool = False,
    alert: Callable[[LoadFailure], None] = log.error,
    tolerances: Mapping[str, float] = FLAG_TOLERANCES,
    strict_address: bool = False,
    merge_clock: Callable[[Run], datetime] | None = None,
) -> LoadFailure | None:
    """Process one run end to end, from the source to the summary table.

    A day that is already ingested is still curated and summarized. Every failure is passed to
    `alert`. Data failures are then returned, leaving the tables as of the last successful stage;
    other exceptions are re-raised so the scheduler can retry.

    `merge_clock` overrides `clock` for merged rows, deriving their timestamp from their source run.
    """
    stage = "set-up"
    try:
        set_up(spark, warehouse)
        stage = "ingest"
        (outcome,) = ingest(
            spark, source, warehouse.raw, [run], min_records, several_per_day
        )
        outcome.raise_on_failure()
        stage = "curate"
        curate_clock = merge_clock or clock
        curate(
            spark,
            warehouse.raw,
            warehouse.dimension,
            curate_clock,
            tolerances,
            strict_address,
        )
        stage = "summarize"
        summarize(spark, warehouse.dimension, warehouse.summary, clock)
    except Exception as error:
        failure = LoadFailure(run, stage, error)
        alert(failure)
        if isinstance(error, JobFailed):
            return failure
        raise
    return None
