"""Data profiles that show where and when quality issues arose, in more detail than the gates."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.control import create_small_df, collect_bounded
from lauter.functions.flags import REPLACEMENT_CHARACTER
from lauter.functions.text import strip_spaces
from lauter.operators.checks import FLAG_TOLERANCES
from lauter.operators.cleaning import dimension_rows
from lauter.operators.joins import look_up
from lauter.operators.snapshots import latest_listings
from lauter.operators.summary import REQUIRED_FLAGS, is_countable, location_counts
from lauter.schemas import SOURCE_FIELDS, STATE_KEYS, SUMMARY_KEYS
from lauter.scratch import materialize
from lauter.sources.exports import read_archive

_REGION_RATIOS = {
    "no_geolocation_ratio": "has_geolocation",
    "no_website_ratio": "has_website",
    "bad_encoding_ratio": "has_proper_encoding",
    "no_address_ratio": "has_address",
}

# Number of bits in a long, excluding the sign bit.
_RUNS_PER_BITMASK = 63


def quality_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality ratios per run and state.

    A region can exceed a tolerance even when its run passes. Empty addresses count as missing here.
    """
    ratios = (
        (F.count_if(~F.col(flag)) / F.count("*")).alias(ratio)
        for ratio, flag in _REGION_RATIOS.items()
    )
    breaches = (
        (F.col(ratio) > FLAG_TOLERANCES[flag]).cast("long")
        for ratio, flag in _REGION_RATIOS.items()
    )
    return (
        dimension_rows(read_archive(spark, data_dir), strict_address=True)
        .groupBy("run_id", *STATE_KEYS)
        .agg(F.count("*").alias("total"), *ratios)
        .withColumn("n_breaches", sum(breaches))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw fields per run: null, blank, corrupted and exact distinct counts, and lengths."""
    records = read_archive(spark, data_dir)
    value = F.col("value")
    field_stats = materialize(
        records.unpivot("run_id", list(SOURCE_FIELDS), "field", "value")
        .groupBy("run_id", "field")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(value.isNull()).alias("n_null"),
            F.count_if(strip_spaces(value) == "").alias("n_blank"),
            F.count_if(value.contains(REPLACEMENT_CHARACTER)).alias("n_damaged"),
            F.lit(0).cast("long").alias("n_distinct"),
            F.min(F.length(value)).cast("long").alias("min_length"),
            F.max(F.length(value)).cast("long").alias("max_length"),
        )
    )
    run_ids = [
        row.run_id for row in collect_bounded(field_stats.select("run_id").distinct())
    ]
    return (
        field_stats.unionByName(
            _distinct_values(records, run_ids), allowMissingColumns=True
        )
        .groupBy("run_id", "field")
        .agg(*(F.sum(name).alias(name) for name in field_stats.columns[2:]))
    )


def _distinct_values(records: DataFrame, run_ids: list[str | None]) -> DataFrame:
    """Return a row with `n_distinct` = 1 for each distinct run, field and non-null value.

    Most values repeat across runs, so each value is stored once with a bitmask of its runs.
    """
    spark = records.sparkSession
    offsets = range(0, len(run_ids), _RUNS_PER_BITMASK)
    chunks = [
        (offset, run_ids[offset : offset + _RUNS_PER_BITMASK]) for offset in offsets
    ]
    run_bits = [
        (run_id, offset, 1 << i)
        for offset, chunk in chunks
        for i, run_id in enumerate(chunk)
    ]
    bit_lookup = F.broadcast(
        create_small_df(spark, run_bits, "run_id string, word int, bit long")
    )
    chunk_lookup = F.broadcast(
        create_small_df(spark, chunks, "word int, runs array<string>")
    )
    return (
        look_up(records, bit_lookup, ["run_id"], "inner")
        .unpivot(["word", "bit"], list(SOURCE_FIELDS), "field", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("word", "field", "value")
        .agg(F.bit_or("bit").alias("bits"))
        .join(chunk_lookup, "word")
        .select("field", "bits", F.posexplode("runs").alias("position", "run_id"))
        .filter(F.bit_get("bits", "position") == 1)
        .select("run_id", "field", F.lit(1).alias("n_distinct"))
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the type and location distributions between consecutive runs.

    `distance` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    records = read_archive(spark, data_dir)
    run_sizes = sorted(collect_bounded(records.groupBy("run_id").count()))
    # Each run is in two comparisons: as the current run in its own, and as the baseline for the
    # next run. Replicating its counts to both avoids an outer join on the values.
    comparison_sides = create_small_df(
        spark,
        [
            (side, run_id, previous_id, size, previous_size)
            for (previous_id, previous_size), (run_id, size) in pairwise(run_sizes)
            for side in (previous_id, run_id)
        ],
        "side string, run_id string, previous_run_id string, size long, previous_size long",
    )

    def count_for_run(run_column: str) -> Column:
        return F.sum(
            F.when(F.col("side") == F.col(run_column), F.col("count")).otherwise(0)
        )

    comparison_keys = (
        "run_id",
        "attribute",
        "previous_run_id",
        "size",
        "previous_size",
    )
    value_counts = (
        dimension_rows(records)
        .unpivot("run_id", list(SUMMARY_KEYS), "attribute", "value")
        .groupBy(F.col("run_id").alias("side"), "attribute", "value")
        .count()
        .join(F.broadcast(comparison_sides), "side")
        .groupBy(*comparison_keys, "value")
        .agg(
            count_for_run("run_id").alias("later"),
            count_for_run("previous_run_id").alias("earlier"),
        )
    )
    current_count = F.col("later")
    previous_count = F.col("earlier")
    share_diff = F.abs(
        current_count / F.col("size") - previous_count / F.col("previous_size")
    )
    return (
        value_counts.groupBy(*comparison_keys)
        .agg(
            F.least(F.sum(share_diff) / 2, F.lit(1.0)).alias("distance"),
            F.count_if(previous_count == 0).alias("n_new"),
            F.count_if(current_count == 0).alias("n_lost"),
        )
        .withColumn("volume_ratio", F.col("size") / F.col("previous_size"))
        .drop("size", "previous_size")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts per country from the raw layer through to the summary.

    `summary_total` is computed independently and must equal `n_counted`.
    """
    records = read_archive(spark, data_dir)
    listings = materialize(
        latest_listings(records).select("id", *SUMMARY_KEYS, *REQUIRED_FLAGS)
    )
    layers = (
        (
            dimension_rows(records),
            {
                "raw_records": F.count("*"),
                "n_null_id": F.count_if(F.col("id").isNull()),
            },
        ),
        (
            listings,
            {
                "n_filtered": F.count_if(~is_countable()),
                "n_counted": F.count_if(is_countable()),
            },
        ),
        (
            location_counts(listings),
            {"summary_groups": F.count("*"), "summary_total": F.sum("brewery_count")},
        ),
    )
    metric_names = [name for _, metrics in layers for name in metrics]
    raw_counts, listing_counts, summary_counts = (
        df.groupBy("country").agg(
            *(metrics.get(name, F.lit(0)).alias(name) for name in metric_names)
        )
        for df, metrics in layers
    )
    by_country = (
        raw_counts.union(listing_counts).union(summary_counts).groupBy("country")
    )
    superseded = F.expr("raw_records - n_null_id - n_filtered - n_counted").alias(
        "n_superseded"
    )
    totals = by_country.agg(*(F.sum(name).alias(name) for name in metric_names))
    return totals.select("country", *metric_names[:2], superseded, *metric_names[2:])
