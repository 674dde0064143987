"""Ingestion: copy the paginated source into the raw layer and commit the complete runs."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lauter.control import create_small_df, collect_bounded
from lauter.errors import IngestFailed
from lauter.operators.pages import MIN_RECORDS
from lauter.operators.request_log import (
    ATTEMPT_KEYS,
    get_successful_responses,
    validate_runs,
)
from lauter.operators.runs import RUN_KEYS, SUCCESS_MARKER, Run
from lauter.session import limit_split_size
from lauter.sources.paged_service import PageSource
from lauter.storage.raw_layer import RawLayer

log = logging.getLogger(__name__)

COMMITTED = "committed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class RunOutcome:
    """The final status of a run, with the number of pages and records written.

    `status` is 'committed', 'skipped', 'fetch_failed', 'bad_page', 'empty' or 'low_volume'.
    `reason` identifies the page that could not be fetched or parsed.
    """

    run: Run
    status: str
    total_pages: int = 0
    total_records: int = 0
    last_page: int | None = None
    reason: str = ""

    @property
    def succeeded(self) -> bool:
        """Whether downstream stages can proceed. A skipped run's date is already ingested."""
        return self.status in (COMMITTED, SKIPPED)

    def raise_on_failure(self) -> None:
        """Raise `IngestFailed` unless the run succeeded."""
        if not self.succeeded:
            raise IngestFailed(str(self))

    def __str__(self) -> str:
        totals = f"{self.total_records} records on {self.total_pages} pages"
        return f"Run {self.run.run_id} ended as {self.status} with {totals}. {self.reason}".strip()


def ingest(
    spark: SparkSession,
    source: PageSource,
    raw: RawLayer,
    runs: Sequence[Run],
    min_records: int = MIN_RECORDS,
    several_per_day: bool = False,
) -> list[RunOutcome]:
    """Write `runs` to the raw layer and commit those that complete with at least `min_records`.

    A backlog of runs is processed in one batch, with the same result as processing them in order.
    Unless `several_per_day` is set, further runs for an already committed date are skipped. A
    failed run keeps the pages before its failure, uncommitted. Markers are written last, so an
    interrupted job is safe to rerun.
    """
    runs = sorted(runs, key=lambda run: run.run_id)
    outcomes = {run: RunOutcome(run, SKIPPED) for run in runs}
    pending = _get_pending_runs(raw.marker_log(spark), runs, several_per_day)
    if pending:
        # A run is a small part of the log, so large splits would leave its parsing to a few tasks.
        with source.request_log(spark, pending) as request_log, limit_split_size(spark):
            evaluated = _evaluate_runs(
                request_log, pending, min_records, source.max_attempts
            )
            selected = (
                evaluated if several_per_day else _take_until_first_commit(evaluated)
            )
            _write_raw_pages(raw, request_log, selected, source.max_attempts)
        _commit_runs(spark, raw, source, selected)
        outcomes.update((outcome.run, outcome) for outcome in selected)
    for outcome in outcomes.values():
        log.log(logging.INFO if outcome.succeeded else logging.ERROR, "%s", outcome)
    return list(outcomes.values())


def _get_pending_runs(
    markers: DataFrame, runs: Sequence[Run], several_per_day: bool
) -> list[Run]:
    dates = list({run.ingestion_date for run in runs})
    success_markers = markers.filter(
        (F.col("marker") == SUCCESS_MARKER) & F.col("ingestion_date").isin(dates)
    )
    committed = {
        tuple(row) for row in collect_bounded(success_markers.select(*RUN_KEYS))
    }
    if several_per_day:
        return [run for run in runs if run not in committed]
    return [run for run in runs if (run.ingestion_date, None) not in committed]


def _evaluate_runs(
    request_log: DataFrame, runs: Sequence[Run], min_records: int, max_attempts: int
) -> list[RunOutcome]:
    run_results = collect_bounded(validate_runs(request_log, min_records, max_attempts))
    reasons = _get_failure_reasons(
        request_log.filter(F.col("attempt") <= max_attempts), run_results
    )
    fields_by_run = {
        row.run_id: (
            row.problem or COMMITTED,
            row.total_pages,
            row.total_records,
            row.last_page,
        )
        for row in run_results
    }
    return [
        RunOutcome(
            run,
            *fields_by_run.get(run.run_id, ["empty"]),
            reason=reasons.get(run.run_id, ""),
        )
        for run in runs
    ]


def _get_failure_reasons(
    attempts: DataFrame, run_results: Sequence[Row]
) -> dict[str, str]:
    """Map each run that failed on a page to the error from that page's last attempt."""
    reasons = {
        row.run_id: f"Page {row.end_page}: not a JSON array in UTF-8"
        for row in run_results
        if row.problem == "bad_page"
    }
    if failed_pages := {
        row.run_id: row.end_page for row in run_results if row.problem == "fetch_failed"
    }:
        error = F.coalesce(
            F.concat(F.lit("HTTP status "), "http_status"),
            F.make_valid_utf8(F.substring("body", 1, 500).cast("string")),
            F.lit("no answer"),
        )
        candidates = attempts.filter(
            F.col("run_id").isin(*failed_pages)
            & F.col("page").isin(*failed_pages.values())
        )
        for row in sorted(
            collect_bounded(candidates.select(*ATTEMPT_KEYS, error.alias("why")))
        ):
            if row.page == failed_pages[row.run_id]:
                reasons[row.run_id] = (
                    f"Page {row.page}, attempt {row.attempt}: {row.why}"
                )
    return reasons


def _take_until_first_commit(outcomes: Sequence[RunOutcome]) -> list[RunOutcome]:
    selected, committed_dates = [], set()
    for outcome in outcomes:
        if outcome.run.ingestion_date not in committed_dates:
            selected.append(outcome)
            if outcome.status == COMMITTED:
                committed_dates.add(outcome.run.ingestion_date)
    return selected


def _write_raw_pages(
    raw: RawLayer,
    request_log: DataFrame,
    outcomes: Sequence[RunOutcome],
    max_attempts: int,
) -> None:
    last_pages = [
        (outcome.run.run_id, outcome.last_page)
        for outcome in outcomes
        if outcome.total_pages
    ]
    if last_pages:
        limits = create_small_df(
            request_log.sparkSession, last_pages, "run_id string, last_page long"
        )
        attempts = request_log.join(F.broadcast(limits), "run_id").filter(
            "page <= last_page"
        )
        raw.land(get_successful_responses(attempts, max_attempts))


def _commit_runs(
    spark: SparkSession,
    raw: RawLayer,
    source: PageSource,
    outcomes: Sequence[RunOutcome],
) -> None:
    now = datetime.now(UTC)
    manifests = {
        outcome.run: {
            "ingestion_date": outcome.run.ingestion_date.isoformat(),
            "run_id": outcome.run.run_id,
            "total_pages": outcome.total_pages,
            "total_records": outcome.total_records,
            "per_page": source.page_size,
            "api_url": source.url,
            "finished_at_utc": now.isoformat(),
        }
        for outcome in outcomes
        if outcome.status == COMMITTED
    }
    if manifests:
        raw.commit(spark, manifests, now)
