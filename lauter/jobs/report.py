"""Read-only reports on the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.operators.joins import look_up
from lauter.operators.pages import get_valid_snapshot
from lauter.operators.summary import is_countable
from lauter.schemas import STATE_KEYS
from lauter.storage.raw_layer import get_current_markers
from lauter.storage.warehouse import Warehouse


def build_state_report(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compare dimension row counts with summary totals for each country and state in the dimension.

    `n_filtered` counts rows excluded from the summary by a flag. `n_vanished` counts listings
    missing from the latest valid run; without such a run, all are missing. The counts can overlap.
    """
    markers = get_current_markers(warehouse.raw.markers.read(spark))
    snapshot = get_valid_snapshot(warehouse.raw.pages.read(spark), markers, ["id"])
    snapshot_ids = snapshot.distinct().withColumn("delivered", F.lit(True))

    listings = warehouse.dimension.read(spark)
    has_id = F.col("id").isNotNull()
    dimension_stats = (
        listings.filter(has_id)
        .join(snapshot_ids, "id", "left")
        .unionByName(listings.filter(~has_id), allowMissingColumns=True)
        .groupBy(*STATE_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~has_id).alias("n_null_id"),
            F.count_if(~is_countable()).alias("n_filtered"),
            F.count_if(has_id & F.isnull("delivered")).alias("n_vanished"),
            F.max("ingestion_timestamp").alias("last_changed"),
        )
    )
    summary_stats = (
        warehouse.summary.read(spark)
        .groupBy(*STATE_KEYS)
        .agg(
            F.count("*").alias("summary_groups"),
            F.sum("brewery_count").alias("summary_total"),
        )
    )
    return look_up(dimension_stats, summary_stats, STATE_KEYS).fillna(0)
