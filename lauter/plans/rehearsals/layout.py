"""Sandbox runs that write the dimension and read it back by table name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.plans.cleaning.records import current_listings
from lauter.plans.rehearsals.sandbox import create_populated_table
from lauter.schemas import STATE_KEYS
from lauter.storage.warehouse import Warehouse


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current listings to the dimension and read them back through the catalog."""
    return create_populated_table(
        Warehouse.sandbox(spark).dimension, current_listings(spark, data_dir)
    ).read(spark)


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, id range and file count for each partition of the stored dimension."""
    return (
        table_scan(spark, data_dir)
        .select(*STATE_KEYS, "id", "_metadata.file_path")
        .groupBy(*STATE_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.count_distinct("file_path").alias("n_files"),
        )
    )
