"""Setup helpers for sandbox runs."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lauter.errors import JobFailed
from lauter.operators.snapshots import latest_listings, prune_outdated_records
from lauter.operators.summary import build_summary
from lauter.sources.exports import read_export
from lauter.storage.raw_layer import RawLayer
from lauter.storage.staging import overwrite_table
from lauter.storage.tables import Table
from lauter.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def create_sandbox_tables(
    spark: SparkSession, *table_factories: Callable[[Warehouse], Table]
) -> list[Table]:
    """Create an empty table from each factory in a new sandbox."""
    warehouse = Warehouse.sandbox(spark)
    tables = [factory(warehouse) for factory in table_factories]
    for table in tables:
        table.ensure(spark)
    return tables


def create_populated_table(
    table: Table, df: DataFrame, arranged: bool = False
) -> Table:
    """Create a table and load `df` into it, skipping the shuffle if `arranged` is true."""
    table.ensure(df.sparkSession)
    overwrite_table(table, df, arranged)
    return table


def load_sandbox_tables(records: DataFrame) -> tuple[Table, Table]:
    """Build the dimension and summary in a new sandbox from the latest listings in `records`."""
    spark = records.sparkSession
    warehouse = Warehouse.sandbox(spark)
    dimension = create_populated_table(
        warehouse.dimension, latest_listings(prune_outdated_records(records))
    )
    return dimension, create_populated_table(
        warehouse.summary, build_summary(dimension.read(spark))
    )


def import_raw_layer(
    spark: SparkSession, data_dir: str, raw: RawLayer, pages: bool = True
) -> RawLayer:
    """Create a raw layer and import the exported markers, plus the pages if `pages` is true."""
    raw.ensure(spark)
    if pages:
        raw.import_pages(read_export(spark, data_dir, "raw_pages"))
    raw.import_markers(read_export(spark, data_dir, "run_markers"))
    return raw


@contextmanager
def reporting_failure(job: str) -> Iterator[None]:
    """Log and suppress `JobFailed` so that the caller can still return the unchanged table."""
    try:
        yield
    except JobFailed as exc:
        log.error("The %s job failed: %s", job, exc)
