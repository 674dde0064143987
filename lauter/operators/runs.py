"""Derive the state of ingestion days and runs from the raw layer's markers.

A run is *committed* once it has a success marker. Each day has its own success marker, which
makes ingestion skip it, and a `_LATEST` *pointer* that identifies the run to read.
"""

from datetime import UTC, date, datetime, time
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.errors import NoCommittedRun

# Marker names and the run id format.
SUCCESS_MARKER = "_SUCCESS"
LATEST_MARKER = "_LATEST"
RUN_ID_FORMAT = "%Y%m%d_%H%M%S"

RUN_KEYS = ("ingestion_date", "run_id")


class Run(NamedTuple):
    """A single attempt to ingest a full snapshot of the directory."""

    ingestion_date: date
    run_id: str

    @classmethod
    def starting_at(cls, start_time: datetime) -> Self:
        """Create a run. Its date and id come from one timestamp, so they agree around midnight."""
        start_utc = start_time.astimezone(UTC)
        return cls(start_utc.date(), start_utc.strftime(RUN_ID_FORMAT))

    def midnight(self) -> datetime:
        """Return 00:00 UTC on the run's date, a processing time that makes reloads reproducible."""
        return datetime.combine(self.ingestion_date, time(), UTC)

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter `df` to this run, using literal predicates to enable partition pruning."""
        same_day = F.col("ingestion_date") == self.ingestion_date
        return df.filter(same_day & (F.col("run_id") == self.run_id))


def is_commit_marker() -> Column:
    """Return whether a marker commits a run."""
    return (F.col("marker") == SUCCESS_MARKER) & F.col("run_id").isNotNull()


def is_day_success_marker() -> Column:
    """Return whether a marker is a day-level success marker."""
    return (F.col("marker") == SUCCESS_MARKER) & F.col("run_id").isNull()


def is_latest_marker() -> Column:
    """Return whether a marker is a day-level `_LATEST` pointer."""
    return (F.col("marker") == LATEST_MARKER) & F.col("run_id").isNull()


def committed_runs(markers: DataFrame) -> DataFrame:
    """Return the ingestion date and id of every committed run."""
    return markers.filter(is_commit_marker()).select(*RUN_KEYS).distinct()


def get_run_states(markers: DataFrame) -> DataFrame:
    """Return every run that is `committed` or referenced by a pointer (`pointed`).

    A pointer may reference a run that does not exist.
    """
    run_id = F.coalesce("run_id", F.btrim("marker_text", F.lit(" \t\n\r\f\v")))
    return (
        markers.filter(is_commit_marker() | is_latest_marker())
        .select(
            "ingestion_date",
            run_id.alias("run_id"),
            is_commit_marker().alias("commits"),
        )
        .groupBy(*RUN_KEYS)
        .agg(
            F.bool_or("commits").alias("committed"),
            F.bool_or(~F.col("commits")).alias("pointed"),
        )
    )


def _preferred_run() -> Column:
    return F.max(F.struct("ingestion_date", "pointed", "run_id")).alias("choice")


def select_daily_runs(markers: DataFrame) -> DataFrame:
    """Select each day's valid run: the pointer's target if committed, else the latest committed."""
    days = (
        get_run_states(markers)
        .filter("committed")
        .groupBy("ingestion_date")
        .agg(_preferred_run())
    )
    chosen_by = F.when(F.col("choice.pointed"), "pointer").otherwise("fallback")
    return days.select("ingestion_date", "choice.run_id", chosen_by.alias("chosen_by"))


def get_latest_valid_run(markers: DataFrame) -> Run:
    """Return the valid run of the most recent day that has one, regardless of its age."""
    selected = (
        get_run_states(markers).filter("committed").agg(_preferred_run()).first().choice
    )
    if selected is None:
        raise NoCommittedRun("No day of the raw layer has a committed run")
    return Run(selected.ingestion_date, selected.run_id)


def filter_incomplete_days(days: DataFrame, markers: DataFrame) -> DataFrame:
    """Return the rows of `days` whose `ingestion_date` has no day-level success marker."""
    return days.join(
        markers.filter(is_day_success_marker()), "ingestion_date", "left_anti"
    )
