"""Reliability metrics for the source API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.operators.request_log import (
    is_successful_attempt,
    is_failed_attempt,
    deduplicate_attempts,
)
from lauter.sources.exports import read_export


def fetch_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed attempts, timeouts, pages recovered by retry and pages never fetched per run."""
    page_stats = (
        deduplicate_attempts(read_export(spark, data_dir, "api_responses"))
        .groupBy("run_id", "page")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_failed_attempt()).alias("failed_attempts"),
            F.count_if(F.col("http_status").isNull()).alias("timeouts"),
            F.bool_or(is_failed_attempt() & (F.col("attempt") == 1)).alias("stumbled"),
            F.bool_or(is_successful_attempt()).alias("answered"),
            F.sum("elapsed_ms").alias("elapsed_ms"),
        )
    )
    return page_stats.groupBy("run_id").agg(
        F.count("*").alias("n_pages"),
        *(
            F.sum(name).alias(name)
            for name in ("attempts", "failed_attempts", "timeouts")
        ),
        F.count_if(F.col("stumbled") & F.col("answered")).alias("recovered_pages"),
        F.count_if(~F.col("answered")).alias("lost_pages"),
        F.sum("elapsed_ms").alias("total_elapsed_ms"),
    )
