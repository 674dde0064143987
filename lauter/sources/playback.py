"""Replay responses from a request log to test the fetcher without the live API."""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from urllib.parse import quote

import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.control import collect_bounded
from lauter.scratch import scratch_folder
from lauter.sources.paged_service import ConnectionFactory, RequestFn
from lauter.storage import files

PAGES_PER_SHARD = 256


def make_playback_connector(
    request_log_df: DataFrame, connections: int
) -> ConnectionFactory:
    """Create a connector that replays the n-th logged attempt for a run's n-th request for a page.

    The log is sharded to match the page-to-task assignment of a `LiveSource` with the same number
    of `connections`, so each shard is read by one task. Unrecorded attempts time out, and pages
    after a run's last recorded page are empty.
    """
    spark = request_log_df.sparkSession
    playback_dir = files.qualify_path(spark, scratch_folder(spark, "playback"))
    playback_uri = quote(playback_dir, safe="/:@")
    block_size = connections * PAGES_PER_SHARD
    shard = F.expr(
        f"concat_ws('-', hex(run_id), page div {block_size}, page % {connections}) AS shard"
    )
    sharded_df = request_log_df.select("page", "attempt", "http_status", "body", shard)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        playback_dir
    )
    last_page_by_run = dict(
        collect_bounded(request_log_df.groupBy("run_id").agg(F.max("page")))
    )

    @contextmanager
    def connect(run_id: str) -> Iterator[RequestFn]:
        file_system, root = FileSystem.from_uri(playback_uri)
        request_counts = defaultdict(int)

        @lru_cache(maxsize=1)
        def load_shard(block: int, bucket: int) -> dict[int, dict[int, dict]]:
            attempts_by_page = defaultdict(dict)
            path = f"{root}/shard={run_id.encode().hex().upper()}-{block}-{bucket}"
            for entry in file_system.get_file_info(
                FileSelector(path, allow_not_found=True)
            ):
                if entry.extension == "parquet":
                    with pq.ParquetFile(
                        entry.path, filesystem=file_system
                    ) as parquet_file:
                        for batch in parquet_file.iter_batches(PAGES_PER_SHARD):
                            for row in batch.to_pylist():
                                attempts_by_page[row["page"]][row["attempt"]] = row
            return attempts_by_page

        def request(page: int) -> tuple[int, bytes | None] | None:
            if page > last_page_by_run.get(run_id, 0):
                return 200, b"[]"
            attempts = load_shard(page // block_size, page % connections).get(page)
            if attempts is None:
                return None
            request_counts[page] += 1
            response = attempts.get(request_counts[page])
            if response is None or response["http_status"] is None:
                raise TimeoutError(f"No answer for page {page}")
            return response["http_status"], response["body"]

        yield request

    return connect
