"""File and directory operations on any Hadoop file system configured for Spark."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


def _resolve_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the scheme and authority to `path` so that it resolves identically on every node."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or `[]` if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def glob_modification_times(spark: SparkSession, pattern: str) -> dict[str, datetime]:
    """Map each path matching a glob pattern to its modification time."""
    file_system, glob = _resolve_path(spark, pattern)
    return {
        status.getPath().toString(): datetime.fromtimestamp(
            status.getModificationTime() / 1e3, UTC
        )
        for status in file_system.globStatus(glob) or ()
    }


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, creating any missing parents. `new_path` must not exist."""
    file_system, source = _resolve_path(spark, path)
    _, target = _resolve_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"Could not rename {path} to {new_path}")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically."""
    file_system, temp_path = _resolve_path(spark, f"{path}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, f"{path}.draft", path)


@contextmanager
def working_folder(
    spark: SparkSession, parent: str, keep_if: Callable[[str], bool] | None = None
) -> Iterator[str]:
    """Yield a temporary directory under `parent`, deleted on exit unless `keep_if` returns True."""
    temp_dir = f"{parent}/{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        if keep_if is None or not keep_if(temp_dir):
            file_system.delete(hadoop_path, True)
