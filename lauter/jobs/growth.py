"""Track directory growth using one small HyperLogLog sketch per run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from lauter.functions.sketches import id_sketch
from lauter.schemas import RUN_ID, column
from lauter.storage.tables import Table
from lauter.storage.warehouse import Warehouse


def sketch_table(warehouse: Warehouse) -> Table:
    """Define the sketch table: one row per run, retained after the run's records expire."""
    columns = [
        RUN_ID,
        column("n_records", LongType(), "Exact number of records in the run"),
        column("ids", BinaryType(), "HyperLogLog sketch of the run's ids"),
    ]
    return Table(
        warehouse.namespace("summary"),
        "run_sketches",
        StructType(columns),
        "Combinable summary of the ids in each run",
        partition_by=("run_id",),
    )


def write_run_sketches(records: DataFrame, table: Table) -> None:
    """Write a sketch for each complete run in `records`, overwriting only those partitions."""
    sketches_df = records.groupBy("run_id").agg(
        F.count("*").alias("n_records"), id_sketch().alias("ids")
    )
    table.overwrite_partitions(sketches_df)


def estimate_directory_growth(sketches_df: DataFrame) -> DataFrame:
    """Estimate the per-run and cumulative number of distinct ids."""
    cumulative_sketch = F.hll_union_agg("ids").over(Window.orderBy("run_id"))
    return sketches_df.select(
        "run_id",
        "n_records",
        F.hll_sketch_estimate("ids").alias("approx_ids"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_ids_so_far"),
    )
