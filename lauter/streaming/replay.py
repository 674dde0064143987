"""Replay a stored table through a streaming job, for backfills or testing."""

import math
from collections.abc import Callable
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lauter.scratch import scratch_folder
from lauter.session import limit_split_size, unsorted_writes
from lauter.storage import files
from lauter.streaming.schedule import Schedule

# Number of micro-batches to process on each successive start of the query.
BATCHES_PER_START = (2, 1)

# Each state partition keeps its own state store open, so use one per several small files.
FILES_PER_STATE_PARTITION = 4


class Inbox:
    """A file stream source directory that receives a table in chunks.

    Rows are hash-partitioned into chunks by `shuffle_by`, so they arrive out of order.
    """

    def __init__(
        self, rows: DataFrame, shuffle_by: str, n_parts: int = sum(BATCHES_PER_START)
    ):
        self.spark = rows.sparkSession
        self.schema = rows.schema
        self._folder = scratch_folder(self.spark, "replay")
        chunked_df = rows.withColumn(
            "part", F.pmod(F.xxhash64(shuffle_by), F.lit(n_parts))
        )
        writer = chunked_df.write.partitionBy("part")
        with limit_split_size(self.spark), unsorted_writes(self.spark):
            writer.parquet(f"{self._folder}/waiting", compression="zstd")
        files.make_folder(self.spark, f"{self._folder}/inbox")
        self.files_per_part = [
            len(files.list_child_names(self.spark, self._waiting(part)))
            for part in range(n_parts)
        ]
        self._undelivered = iter(range(n_parts))

    def _waiting(self, part: int) -> str:
        return f"{self._folder}/waiting/part={part}"

    def deliver(self, n_parts: int) -> DataFrame:
        """Move the next `n_parts` chunks into the source directory.

        Return a stream that reads them in up to `n_parts` micro-batches.
        """
        parts = [
            part
            for part in islice(self._undelivered, n_parts)
            if self.files_per_part[part]
        ]
        for part in parts:
            files.rename(
                self.spark, self._waiting(part), f"{self._folder}/inbox/delivery-{part}"
            )
        files_per_batch = math.ceil(
            sum(self.files_per_part[part] for part in parts) / n_parts
        )
        return (
            self.spark.readStream.schema(self.schema)
            .options(
                recursiveFileLookup=True, maxFilesPerTrigger=max(files_per_batch, 1)
            )
            .parquet(f"{self._folder}/inbox")
        )


def replay(start: Callable[..., StreamingQuery], *inboxes: Inbox) -> None:
    """Run `start(*streams, schedule=...)` over the inboxes, restarting from the checkpoint midway.

    The input size is known up front, so the number of state partitions is scaled to match.
    """
    spark = inboxes[0].spark
    max_files_per_part = max(max(inbox.files_per_part) for inbox in inboxes)
    min_partitions = math.ceil(max_files_per_part / FILES_PER_STATE_PARTITION)
    n_partitions = max(spark.sparkContext.defaultParallelism, min_partitions)
    schedule = Schedule(
        scratch_folder(spark, "progress"), state_partitions=n_partitions
    )
    # A file stream plans each batch's splits using the session settings in effect at the time.
    with limit_split_size(spark):
        for n_batches in BATCHES_PER_START:
            streams = (inbox.deliver(n_batches) for inbox in inboxes)
            start(*streams, schedule=schedule).awaitTermination()
