"""Configure and start streaming queries."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lauter.session import scoped_setting
from lauter.storage.tables import Table

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Without a watermark, state is never evicted. RocksDB keeps it on disk instead of on the heap.
# Values already set on the session take precedence over these defaults.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location (on shared storage) and trigger for a streaming query.

    With an `interval` such as '1 minute', the query keeps running on a processing-time trigger.
    Otherwise it processes the available data and stops. `state_partitions` is fixed on the first
    start and defaults to the session's number of shuffle partitions.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `write_batch` with each micro-batch and its number.

        A batch that did not complete is retried on restart.
        """

        def write_with_aqe(batch_df: DataFrame, batch_no: int) -> None:
            # Streaming disables adaptive query execution, but batch joins and writes rely on it.
            with scoped_setting(
                batch_df.sparkSession, "spark.sql.adaptive.enabled", "true"
            ):
                write_batch(batch_df, batch_no)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(write_with_aqe)
        )
        spark = df.sparkSession
        n_partitions = self.state_partitions or spark.conf.get(
            _SHUFFLE_PARTITIONS_SETTING
        )
        settings = {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_SETTINGS.items()
        }
        with ExitStack() as stack:
            for name, value in {
                **settings,
                _SHUFFLE_PARTITIONS_SETTING: str(n_partitions),
            }.items():
                stack.enter_context(scoped_setting(spark, name, value))
            return writer.start()


def append_once(table: Table, rows: DataFrame, batch_no: int) -> None:
    """Append idempotently to a table partitioned by `batch_no`.

    A retried batch overwrites the output of its previous attempt.
    """
    table.overwrite_partitions(rows.withColumn("batch_no", F.lit(batch_no)))
