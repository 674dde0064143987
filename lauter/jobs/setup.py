"""Setup: register the warehouse namespaces and tables in the catalog."""

from pyspark.sql import SparkSession

from lauter.storage.warehouse import Warehouse


def set_up(spark: SparkSession, warehouse: Warehouse) -> None:
    """Create namespaces and tables if they do not exist.

    Existing data is preserved, so this is safe to run before every load, including on clusters
    whose catalog does not persist between sessions.
    """
    warehouse.raw.ensure(spark)
    warehouse.dimension.ensure(spark)
    warehouse.summary.ensure(spark)
