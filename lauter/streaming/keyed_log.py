"""Merge-on-read streaming upserts, whose write cost scales with batch size, not table size.

Rewriting a Parquet partition for every micro-batch would cost the same however few rows changed.
Instead, each batch is appended as its own partition, readers select the latest record per listing,
and the partitions are periodically compacted into one with a single row per listing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.operators.snapshots import get_latest_records
from lauter.storage.staging import recover_interrupted_publishes, overwrite_table
from lauter.storage.tables import Table

MAX_BATCHES = 16


def read_latest_rows(spark: SparkSession, log: Table) -> DataFrame:
    """Return the latest row for each `id`, by `run_id` and then `record_no`."""
    return get_latest_records(log.read(spark)).drop("batch_no")


def prepare_log_for_batch(spark: SparkSession, log: Table, batch_no: int) -> DataFrame:
    """Compact the log if it has reached `MAX_BATCHES`, and return the rows before `batch_no`.

    Earlier batches are committed and will not be retried. Compaction may discard rows left by a
    previous attempt at this batch.
    """

    def read_prior_batches() -> DataFrame:
        return log.read(spark).filter(F.col("batch_no") < batch_no)

    recover_interrupted_publishes(spark, log)
    if len(log.partition_keys(spark)) >= MAX_BATCHES:
        compacted_df = get_latest_records(read_prior_batches()).withColumn(
            "batch_no", F.lit(batch_no - 1)
        )
        overwrite_table(log, compacted_df, arranged=True)
    return read_prior_batches()
