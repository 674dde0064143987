"""Approximate queries over the full archive that avoid shuffling its ids or values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.sketches import id_sketch
from lauter.jobs.growth import (
    estimate_directory_growth,
    write_run_sketches,
    sketch_table,
)
from lauter.operators.cleaning import dimension_rows
from lauter.operators.request_log import deduplicate_attempts
from lauter.operators.summary import is_countable
from lauter.plans.rehearsals.sandbox import create_sandbox_tables
from lauter.schemas import CITY_KEYS, STATE_KEYS
from lauter.sources.exports import read_archive, read_export

# The per-bucket tracking and reporting limits each add an error of at most 0.1% of all records,
# so a 0.75% threshold includes every location with at least 1% and none with under 0.5%.
TRACKED_LOCATIONS = 4096
REPORTED_LOCATIONS = 1024
HEAVY_HITTER_FRACTION = 0.0075
SKETCH_BUCKETS = 512

LATENCY_QUANTILES = {"p50_ms": 0.50, "p95_ms": 0.95, "p99_ms": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct countable listings per state and type across all runs."""
    estimate = F.hll_sketch_estimate(id_sketch())
    return (
        dimension_rows(read_archive(spark, data_dir))
        .filter(F.col("id").isNotNull() & is_countable())
        .groupBy(*STATE_KEYS, "brewery_type")
        .agg(F.count("*").alias("n_records"), estimate.alias("approx_listings"))
    )


def approx_directory_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each run's ids and estimate directory growth from the sketches alone."""
    (sketches,) = create_sandbox_tables(spark, sketch_table)
    write_run_sketches(read_archive(spark, data_dir), sketches)
    return estimate_directory_growth(sketches.read(spark))


def approx_hot_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities with roughly 1% or more of all records, which skew any grouping by location.

    Input splits are hashed into buckets (`lane`) that each keep a frequent-items sketch, and the
    buckets' top counts are summed. No task receives a sketch from every input split.
    """
    records = read_archive(spark, data_dir)
    total_records = records.count()
    split_hash = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    top_locations = F.expr(
        f"approx_top_k(location, {REPORTED_LOCATIONS}, {TRACKED_LOCATIONS})"
    )
    location = F.from_json("item", "array<string>")
    return (
        dimension_rows(
            records.withColumn("lane", F.pmod(split_hash, F.lit(SKETCH_BUCKETS)))
        )
        .withColumn("location", F.to_json(F.array(*CITY_KEYS)))
        .groupBy("lane")
        .agg(top_locations.alias("leaders"))
        .select(F.inline("leaders"))
        .groupBy("item")
        .agg(F.sum("count").alias("approx_records"))
        .filter(F.col("approx_records") >= HEAVY_HITTER_FRACTION * total_records)
        .select(
            *(location[index].alias(key) for index, key in enumerate(CITY_KEYS)),
            "approx_records",
            F.lit(total_records).cast("long").alias("total_records"),
        )
    )


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the source's daily latency percentiles, including failures and timeouts."""
    quantiles = F.percentile_approx(
        "elapsed_ms", list(LATENCY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        deduplicate_attempts(read_export(spark, data_dir, "api_responses"))
        .groupBy("ingestion_date")
        .agg(
            F.count("*").alias("n_requests"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
            F.max("elapsed_ms").alias("max_ms"),
        )
    )
