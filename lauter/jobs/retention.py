"""Retention: delete raw layer data older than the retention period."""

from datetime import date, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lauter.storage.raw_layer import RawLayer
from lauter.storage.staging import staged

RETENTION_DAYS = 30


def is_expired(today: date, keep_days: int = RETENTION_DAYS) -> Column:
    """Return a predicate that checks if `ingestion_date` is over `keep_days` before `today`."""
    if keep_days < 0:
        raise ValueError("keep_days must not be negative")
    return F.col("ingestion_date") < today - timedelta(days=keep_days)


def expire(
    spark: SparkSession, raw: RawLayer, today: date, keep_days: int = RETENTION_DAYS
) -> None:
    """Delete expired rows from both raw tables, committed or not.

    Markers are deleted first, so an interruption never leaves a committed run without its pages.
    Pages within the retention period are neither read nor rewritten.
    """
    expired = is_expired(today, keep_days)
    markers = raw.marker_log(spark)
    if not markers.filter(expired).isEmpty():
        with staged(raw.markers, markers.filter(~expired)) as stage:
            stage.publish()
    expired_partitions = raw.pages.partitions_of(raw.pages.read(spark).filter(expired))
    raw.pages.clear_partitions(spark, expired_partitions)
