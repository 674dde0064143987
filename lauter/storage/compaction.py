"""Compact the small files produced by repeated appends."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.control import create_small_df, collect_bounded
from lauter.session import scoped_setting
from lauter.storage.staging import recover_interrupted_publishes, staged
from lauter.storage.tables import Table

TARGET_FILE_BYTES = 128 * 2**20

# A partition is fragmented if its average file size is below this fraction of the target size.
SMALL_FILE_RATIO = 0.25

# Up to this many of the largest partitions are scanned separately to avoid shuffling them.
MAX_SCANS = 16


def get_partition_file_stats(spark: SparkSession, table: Table) -> DataFrame:
    """Return `n_files` and `n_bytes` per partition without reading any data columns."""
    files_df = table.read(spark).select(
        *table.partition_by, "_metadata.file_path", "_metadata.file_size"
    )
    return (
        files_df.distinct()
        .groupBy(*table.partition_by)
        .agg(F.count("*").alias("n_files"), F.sum("file_size").alias("n_bytes"))
    )


def compact(
    spark: SparkSession,
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    full: bool = False,
) -> int:
    """Rewrite fragmented partitions into files of about `target_bytes`; return the partition count.

    Rows, schema and table properties are preserved. Other partitions are only rewritten if `full`
    is set, for example after changing the target size.
    """
    recover_interrupted_publishes(spark, table)
    avg_file_bytes = F.try_divide("n_bytes", "n_files")
    is_fragmented = (F.col("n_files") > 1) & (
        avg_file_bytes < target_bytes * SMALL_FILE_RATIO
    )
    to_compact_df = get_partition_file_stats(spark, table).filter(
        is_fragmented | F.lit(full)
    )
    partition_sizes = collect_bounded(
        to_compact_df.select(table.partition_key(), "n_bytes")
    )
    wanted_files = {
        key: math.ceil(n_bytes / target_bytes) for key, n_bytes in partition_sizes
    }
    if not (wanted_files or full):
        return 0

    largest = sorted(partition_sizes, key=lambda row: row.n_bytes, reverse=True)[
        :MAX_SCANS
    ]
    dfs = [
        table.read_partitions(spark, [k]).coalesce(wanted_files.pop(k))
        for k, _ in largest
    ]
    if wanted_files or not dfs:
        dfs.append(_repartition_into_files(spark, table, wanted_files))
    with (
        # Lets a task that holds a single table partition write it without sorting.
        scoped_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "2"),
        # Otherwise Spark would run a union of single-partition DataFrames as one task.
        scoped_setting(spark, "spark.sql.unionOutputPartitioning", "false"),
        staged(table, reduce(DataFrame.union, dfs), arranged=True) as staged_write,
    ):
        staged_write.publish()
    return len(partition_sizes)


def _repartition_into_files(
    spark: SparkSession, table: Table, wanted_files: Mapping[str, int]
) -> DataFrame:
    """Read the given partitions and repartition them so that one task writes each output file."""
    # Salt by file name and row position so that even duplicate rows are distributed evenly.
    salt = F.xxhash64("_metadata.file_name", F.expr("_metadata.row_index div 1024"))
    file_counts_df = create_small_df(
        spark, wanted_files.items(), "_key string, _files long"
    )
    return (
        table.read_partitions(spark, wanted_files)
        .withColumns({"_key": table.partition_key(), "_chunk": salt})
        .join(F.broadcast(file_counts_df), "_key")
        .repartition("_key", F.pmod("_chunk", "_files"))
        .drop("_key", "_chunk", "_files")
    )
