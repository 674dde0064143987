"""Select the top-ranked rows of each group.

Spark also applies a `row_number` limit within each map task, before the shuffle. Even a skewed
group holding a third of the table therefore sends only `k` rows per task to its reducer.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lauter.functions import ColumnLike


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in the column named by `rank`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn(rank, row_number).filter(F.col(rank) <= k)
    return top_rows.withColumn(rank, F.col(rank).cast("long"))


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, keys, order_by, 1, "_position").drop("_position")


def most_frequent_per_group(
    df: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return each group's most frequent `values` and their `count`. Ties go to the smallest."""
    counts = df.groupBy(*keys, *values).count()
    return first_per_group(counts, keys, [F.desc("count"), *values])
