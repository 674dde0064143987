"""Ingestion sources. Each produces a request log with one row per page request attempt."""

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lauter.control import collect_bounded
from lauter.errors import IngestFailed
from lauter.functions.json_pages import element_count
from lauter.operators.request_log import (
    MIN_ERROR_STATUS,
    MAX_ATTEMPTS,
    is_failed_attempt,
)
from lauter.operators.runs import RUN_KEYS, Run
from lauter.scratch import get_shared_root
from lauter.sources.exports import EXPORT_SCHEMAS
from lauter.storage import files

# Default request settings for the directory API.
PAGE_SIZE = 200
TIMEOUT_SECONDS = 30
RETRY_DELAY_SECONDS = 2

# Limits how many pages a task must refetch after an executor is lost.
MAX_PAGES_PER_TASK = 4096

# Requests one page and returns (HTTP status, body), or None if the page number is unused.
# Raises OSError if no response is received.
RequestFn = Callable[[int], tuple[int, bytes | None] | None]

# Opens a per-task connection for the given run id. Pickled and sent to the executors.
ConnectionFactory = Callable[[str], AbstractContextManager[RequestFn]]


class PageSource(Protocol):
    """Source interface required by the ingest job."""

    url: str
    page_size: int
    max_attempts: int

    def request_log(
        self, spark: SparkSession, runs: Sequence[Run]
    ) -> AbstractContextManager[DataFrame]:
        """Provide the request log for `runs`, valid within the context. Reads do not refetch."""


@dataclass(frozen=True)
class RecordedSource:
    """Source backed by previously logged responses that have not been landed yet."""

    responses: DataFrame
    url: str = "recorded"
    page_size: int = PAGE_SIZE
    max_attempts: int = MAX_ATTEMPTS

    def runs(self) -> list[Run]:
        """Return the logged runs, oldest first."""
        run_rows = collect_bounded(self.responses.select(*RUN_KEYS).distinct())
        return sorted((Run(*row) for row in run_rows), key=lambda run: run.run_id)

    @contextmanager
    def request_log(
        self, spark: SparkSession, runs: Sequence[Run]
    ) -> Iterator[DataFrame]:
        """Yield the logged attempts for `runs`."""
        yield self.responses.where(F.col("run_id").isin([run.run_id for run in runs]))


def make_http_connector(
    url: str, page_size: int, timeout_seconds: float
) -> ConnectionFactory:
    """Create a factory for HTTP keep-alive connections. Requires `requests` on the executors."""

    @contextmanager
    def connect(_run_id: str) -> Iterator[RequestFn]:
        import requests

        with requests.Session() as session:

            def request(page: int) -> tuple[int, bytes]:
                query = {"page": page, "per_page": page_size}
                response = session.get(url, params=query, timeout=timeout_seconds)
                return response.status_code, response.content

            yield request

    return connect


@dataclass(frozen=True)
class LiveSource:
    """Source that fetches from the paginated API using `connections` parallel tasks.

    The page count is unknown until an empty page is returned, so pages are fetched in batches
    that double in size, starting at `first_wave_pages`. Each batch is written to storage before
    it is inspected, so losing an executor only refetches its part of the current batch. The run
    fails if pagination does not end within `max_pages`.
    """

    url: str
    page_size: int = PAGE_SIZE
    max_attempts: int = MAX_ATTEMPTS
    timeout_seconds: float = TIMEOUT_SECONDS
    retry_pause_seconds: float = RETRY_DELAY_SECONDS
    connections: int = 8
    first_wave_pages: int = 512
    max_pages: int = 10**10
    connect: ConnectionFactory | None = None

    @contextmanager
    def request_log(
        self, spark: SparkSession, runs: Sequence[Run]
    ) -> Iterator[DataFrame]:
        """Fetch all pages once per run into a temporary directory that is deleted on exit.

        Attempts that received no response store the error in `body`.
        """
        with files.working_folder(spark, get_shared_root(spark)) as temp_dir:
            log_dfs = [
                self._fetch_run(spark, run, f"{temp_dir}/{i}")
                for i, run in enumerate(runs)
            ]
            yield reduce(DataFrame.union, log_dfs)

    def _fetch_run(self, spark: SparkSession, run: Run, output_dir: str) -> DataFrame:
        schema = StructType.fromDDL(EXPORT_SCHEMAS["api_responses"])
        batch_paths = []
        start, batch_size = 1, self.first_wave_pages
        while start <= self.max_pages:
            end = min(start + batch_size, self.max_pages + 1)
            start_pages_df = spark.range(
                start, start + self.connections, numPartitions=self.connections
            )
            batch_paths.append(f"{output_dir}/from-{start}")
            start_pages_df.mapInArrow(
                self._lane_fetcher(run, end, schema), schema
            ).write.parquet(batch_paths[-1])
            if self._reaches_end(spark.read.schema(schema).parquet(batch_paths[-1])):
                return spark.read.schema(schema).parquet(*batch_paths)
            start = end
            batch_size = min(2 * batch_size, self.connections * MAX_PAGES_PER_TASK)
        raise IngestFailed(f"{self.url} has more than {self.max_pages} pages")

    def _reaches_end(self, batch_df: DataFrame) -> bool:
        is_last_attempt = F.col("attempt") == self.max_attempts
        has_no_records = F.coalesce(element_count("body"), F.lit(0)) == 0
        is_terminal = F.when(is_failed_attempt(), is_last_attempt).otherwise(
            has_no_records
        )
        return batch_df.agg(F.count_if(is_terminal)).first()[0] > 0

    def _lane_fetcher(self, run: Run, end: int, schema: StructType) -> Callable:
        """Build a task that fetches pages from its start page to `end` in steps of `connections`.

        The closure captures only plain values, so executors do not need this package installed.
        """
        connect = self.connect or make_http_connector(
            self.url, self.page_size, self.timeout_seconds
        )
        stride = self.connections
        max_attempts = self.max_attempts
        retry_delay = self.retry_pause_seconds
        run_columns = run._asdict()
        arrow_schema = to_arrow_schema(schema)

        def fetch_with_retries(
            request: RequestFn, page: int
        ) -> tuple[list[dict], bool]:
            """Fetch one page and return its log rows and whether to continue paginating."""
            rows = []
            for attempt in range(1, max_attempts + 1):
                time.sleep(retry_delay if rows else 0)
                row = {
                    "page": page,
                    "attempt": attempt,
                    "requested_at": datetime.now(UTC),
                }
                start_time = time.monotonic()
                try:
                    response = request(page)
                except OSError as error:
                    response = (None, ascii(error).encode())
                if response is None:
                    return rows, True
                status, body = response
                row["elapsed_ms"] = int(1000 * (time.monotonic() - start_time))
                rows.append({**run_columns, **row, "http_status": status, "body": body})
                if status is not None and status < MIN_ERROR_STATUS:
                    payload = (body or b"").lstrip()
                    return (
                        rows,
                        payload[:1] == b"[" and payload[1:].lstrip()[:1] != b"]",
                    )
            return rows, False

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with connect(run_columns["run_id"]) as request:
                for start in (
                    page for batch in batches for page in batch["id"].to_pylist()
                ):
                    for page in range(start, end, stride):
                        rows, should_continue = fetch_with_retries(request, page)
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        if not should_continue:
                            break

        return fetch_partition
