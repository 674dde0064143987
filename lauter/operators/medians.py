"""Compute exact median coordinates for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lauter.functions.geo import grid_index
from lauter.schemas import COORDINATES

BUCKETS_PER_DEGREE = 50


def compute_median_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `n_points` and the lower median of each coordinate per group of non-null `keys`.

    Spark's exact percentile buffers a group's values in one task. This instead uses a histogram
    to find the bucket containing the median, then sorts only that bucket. For valid coordinates
    with six decimal places, neither step processes more than 20,000 rows per group.
    """
    series_keys = [*keys, "axis"]
    values = points.unpivot(list(keys), list(COORDINATES), "axis", "value").withColumn(
        "bucket", grid_index("value", BUCKETS_PER_DEGREE)
    )

    histogram_window = Window.partitionBy(*series_keys)
    n_points = F.sum("count").over(histogram_window)
    n_preceding = F.sum("count").over(histogram_window.orderBy("bucket")) - F.col(
        "count"
    )
    median_buckets = (
        values.groupBy(*series_keys, "bucket")
        .count()
        .withColumns({"n_points": n_points, "rank": F.ceil(n_points / 2) - n_preceding})
        .filter(F.col("rank").between(1, F.col("count")))
        .drop("count")
    )

    bucket_window = Window.partitionBy(*series_keys).orderBy("value")
    median_exprs = (
        F.min(F.when(F.col("axis") == axis, F.col("value"))).alias(axis)
        for axis in COORDINATES
    )
    return (
        values.join(median_buckets, [*series_keys, "bucket"])
        .groupBy(*series_keys, "n_points", "rank", "value")
        .count()
        .withColumn("reached", F.sum("count").over(bucket_window))
        .filter(F.col("reached") >= F.col("rank"))
        .groupBy(*keys, "n_points")
        .agg(*median_exprs)
    )
