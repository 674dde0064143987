"""Pages as one JSON file each, in `ingestion_date=D/run_id=R/page_N.json`.

This is the layout in which tools outside Spark hand pages over or expect them. Markers are files
too, in the folder of their day or run.
"""

import posixpath
import re
from collections.abc import Iterator
from datetime import date
from fnmatch import fnmatchcase
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.control import create_small_df
from lauter.operators.runs import LATEST_MARKER, SUCCESS_MARKER
from lauter.sources.exports import EXPORT_SCHEMAS
from lauter.storage import files

_PAGE_FILE_GLOB = "*page_*.json"
_PAGE_PATH_PATTERN = r"/ingestion_date=([^/]+)/run_id=([^/]+)/[^/]*page_(\d+)\.json$"
_MARKER_PATH_PATTERN = re.compile(
    r"ingestion_date=([^/]+)/(?:run_id=([^/]+)/)?([^/]+)$"
)


def write_page_files(pages_df: DataFrame, output_dir: str) -> int:
    """Write each `body` to its relative `file_path` under `output_dir` and return the file count.

    Executors write in parallel. Task retries are idempotent: same bytes, same path.
    """
    files.make_folder(pages_df.sparkSession, output_dir)
    root_uri = _as_uri(files.qualify_path(pages_df.sparkSession, output_dir))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(root_uri)
        created_dirs = set()
        for batch in batches:
            for relative_path, body in zip(
                batch["file_path"].to_pylist(), batch["body"]
            ):
                path = posixpath.normpath(posixpath.join(root, relative_path))
                if not path.startswith(f"{root}/"):
                    raise ValueError(
                        f"{relative_path!r} lies outside the target folder"
                    )
                if (parent := posixpath.dirname(path)) not in created_dirs:
                    file_system.create_dir(parent)
                    created_dirs.add(parent)
                with file_system.open_output_stream(path, compression=None) as stream:
                    stream.write(body.as_py())
            yield pa.record_batch({"n_files": [batch.num_rows]})

    counts_df = pages_df.select("file_path", "body").mapInArrow(
        write_partition, "n_files long"
    )
    return counts_df.agg(F.sum("n_files")).first()[0] or 0


def read_page_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the page files under `input_dir`, which can be the root, a date or a run directory.

    Files are read as binary and parsed later, because Spark's JSON reader either fails on a
    corrupt file or returns an all-null record. Zero-byte files get an empty body.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=_PAGE_FILE_GLOB, recursiveFileLookup=True)
        .load(input_dir)
        .select("path", "modificationTime", "content")
        .union(_list_empty_files(spark, input_dir))
    )
    day, run_id, page = (
        F.regexp_extract("path", _PAGE_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    return files_df.select(
        day.try_cast("date").alias("ingestion_date"),
        run_id.alias("run_id"),
        page.try_cast("long").alias("page"),
        F.col("modificationTime").alias("landed_at"),
        F.col("content").alias("body"),
    )


def _list_empty_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the zero-byte page files that Spark skips. Run directories are listed on executors."""

    def scan_run_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            file_system, run_dir = FileSystem.from_uri(uri)
            for entry in file_system.get_file_info(FileSelector(run_dir)):
                if entry.size == 0 and fnmatchcase(entry.base_name, _PAGE_FILE_GLOB):
                    yield pa.record_batch([[entry.path], [entry.mtime], [b""]], columns)

    columns = ["path", "modificationTime", "content"]
    run_dirs = [files.qualify_path(spark, input_dir)]
    for pattern in ("run_id=*", "ingestion_date=*/run_id=*"):
        run_dirs += files.glob_modification_times(spark, f"{input_dir}/{pattern}")
    uris_df = create_small_df(
        spark, [(_as_uri(path),) for path in run_dirs], "uri string"
    )
    return uris_df.mapInArrow(
        scan_run_dirs, "path string, modificationTime timestamp, content binary"
    )


def _as_uri(qualified_path: str) -> str:
    return quote(qualified_path, safe="/:@")


def read_marker_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the marker files for all ingestion dates under `input_dir`.

    Spark's readers ignore file names that start with an underscore. There are only three markers
    per run, so they are read directly on the driver.
    """
    date_glob = f"{input_dir}/ingestion_date=*"
    rows = []
    for pattern in (
        f"{date_glob}/{SUCCESS_MARKER}",
        f"{date_glob}/{LATEST_MARKER}",
        f"{date_glob}/run_id=*/{SUCCESS_MARKER}",
    ):
        for path, written_at in files.glob_modification_times(spark, pattern).items():
            match = _MARKER_PATH_PATTERN.search(path)
            marker_key = (date.fromisoformat(match[1]), match[2], match[3])
            rows.append(
                (match[0], *marker_key, files.read_text_file(spark, path), written_at)
            )
    return create_small_df(spark, rows, EXPORT_SCHEMAS["run_markers"])
