"""Expose warehouse tables with the export schemas so that reports can run on either source.

Tables are read by path, which requires neither the catalog nor write access.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.control import create_small_df
from lauter.operators.runs import SUCCESS_MARKER
from lauter.storage import files
from lauter.storage.archive import list_archived_runs, get_archive_backlog
from lauter.storage.raw_layer import get_current_markers
from lauter.storage.warehouse import Warehouse


def is_warehouse(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains an initialized warehouse."""
    return files.exists(spark, Warehouse(path).dimension.location)


def _with_file_path(df: DataFrame, *name_parts: object) -> DataFrame:
    partition_dirs = (
        F.concat(F.lit(f"{key}="), key) for key in ("ingestion_date", "run_id")
    )
    return df.withColumn(
        "file_path", F.concat_ws("/", *partition_dirs, F.concat(*name_parts))
    )


def _read_pages(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    pages_df = warehouse.raw.pages.read_files(spark)
    return _with_file_path(pages_df, F.lit("page_"), "page", F.lit(".json"))


def _read_markers(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Read the current markers. Archived runs remain committed after their markers expire."""
    marker_log_df = warehouse.raw.markers.read_files(spark)
    commits = [
        (*run, SUCCESS_MARKER) for run in list_archived_runs(spark, warehouse.archive)
    ]
    inferred_df = create_small_df(
        spark, commits, "ingestion_date date, run_id string, marker string"
    )
    markers_df = get_current_markers(
        marker_log_df.unionByName(inferred_df, allowMissingColumns=True)
    )
    return _with_file_path(markers_df, "marker")


def _read_records(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Read the archive together with its backlog, so that archiving does not affect reports."""
    archive = warehouse.archive
    backlog_df = get_archive_backlog(
        _read_pages(spark, warehouse), _read_markers(spark, warehouse), archive
    ).records
    if files.exists(spark, archive.location):
        return archive.read_files(spark).unionByName(backlog_df)
    return backlog_df


def read_warehouse_export(
    spark: SparkSession, warehouse: Warehouse, name: str
) -> DataFrame:
    """Read the warehouse equivalent of export `name`. Request and review data are unavailable."""
    readers = {
        "raw_pages": _read_pages,
        "run_markers": _read_markers,
        "listing_records": _read_records,
    }
    if name not in readers:
        raise LookupError(
            f"A warehouse does not hold {name}; this report needs exported tables"
        )
    return readers[name](spark, warehouse)
