"""Spark session setup. These settings tune performance; job results do not depend on them."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import SparkSession

# Records are about 25 times larger in memory than in Parquet, so a task that sorts a default
# 128 MB split spills nearly all of it.
SPLIT_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.files.openCostInBytes": 2**19,
}

# The same applies to shuffle partitions, which AQE coalesces up to 64 MB by default.
SHUFFLE_SIZE_LIMITS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20}

# Each open file buffers a row group, so tasks that write more partitions sort the remaining rows.
MAX_OPEN_FILES = 16

DEFAULT_SETTINGS = {
    **{name: str(n_bytes) for name, n_bytes in SPLIT_SIZE_LIMITS.items()},
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A page is about 80 kB, so the default batch of 4096 rows would use hundreds of megabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Loads and micro-batches repeat the same stages, so let them reuse the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# In local mode, inputs are small and directory listing is cheap.
LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session on `local_cores` threads, or on the cluster configured by spark-submit."""
    builder = SparkSession.builder.appName("lauter").config(map=DEFAULT_SETTINGS)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config(map=LOCAL_SETTINGS)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def scoped_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the session's input split settings at `SPLIT_SIZE_LIMITS`."""
    return _cap_size_settings(spark, SPLIT_SIZE_LIMITS)


def limit_shuffle_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the target size of coalesced shuffle partitions at `SHUFFLE_SIZE_LIMITS`."""
    return _cap_size_settings(spark, SHUFFLE_SIZE_LIMITS)


@contextmanager
def _cap_size_settings(
    spark: SparkSession, limits: Mapping[str, int]
) -> Iterator[None]:
    with ExitStack() as stack:
        for name, limit in limits.items():
            if _parse_byte_size(spark.conf.get(name)) > limit:
                stack.enter_context(scoped_setting(spark, name, str(limit)))
        yield


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers so that partitioned writes skip the sort.

    Spark otherwise sorts each task's rows by the partition columns first. Small splits do not
    prevent that sort from spilling, because a task reads at least one full row group.
    """
    return scoped_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
    )


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
