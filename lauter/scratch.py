"""Materialize intermediate results to shared storage so that they survive executor loss."""

import itertools
import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lauter.session import scoped_setting, limit_split_size
from lauter.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_SCRATCH_VARIABLE = "LAUTER_LOCAL_SCRATCH"

# Dictionary encoding costs more time than it saves for Parquet files that are read only once.
TRANSIENT_FILE_OPTIONS = {"parquet.enable.dictionary": "false"}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[..., DataFrame]


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session that runs on one machine may go without, if `LOCAL_SCRATCH_VARIABLE` names one.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None and sc.master.partition("[")[0] == "local":
        root = os.environ.get(LOCAL_SCRATCH_VARIABLE)
    if not root:
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared scratch directory, truncating its lineage."""
    get_shared_root(df.sparkSession)
    with limit_split_size(df.sparkSession):
        return df.checkpoint()


def materialize_table(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a large DataFrame as compressed Parquet, kept as long as the scratch directory."""
    return _write_and_read_back(df, scratch_folder(df.sparkSession, prefix))


def _write_and_read_back(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    spark = df.sparkSession
    writer = df.write.options(**TRANSIENT_FILE_OPTIONS, **(options or {}))
    with scoped_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"), limit_split_size(
        spark
    ):
        writer.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to Parquet (deleted on exit) and reads it back.

    This costs more than `materialize`, but enables column pruning and accurate size statistics.
    A checkpoint inherits its plan's size estimate, which iterative joins inflate until planning
    alone takes minutes. Upstream shuffle files are cleaned up immediately after each write.
    """
    counter = itertools.count()
    with files.working_folder(spark, get_shared_root(spark)) as temp_dir:

        def materialize_parquet(
            df: DataFrame, options: Mapping[str, str] | None = None
        ) -> DataFrame:
            return _write_and_read_back(df, f"{temp_dir}/{next(counter)}", options)

        yield materialize_parquet
