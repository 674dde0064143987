"""DataFrame helpers for corpora with heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauter.operators.joins import N_SALTS


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping null IDs and replacing null texts with empty strings."""
    return documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus, so one plan fits all sizes."""
    return df.hint("merge")


def filter_by_doc_ids(documents: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `selected_docs`, keeping all their columns."""
    ids = prevent_broadcast(selected_docs.select("doc_id"))
    return documents.join(ids, "doc_id", "left_semi").select(documents["*"])


def salt(*columns: Column | str) -> Column:
    """Return a deterministic salt in `[0, N_SALTS)` by hashing `columns`."""
    return F.pmod(F.xxhash64(*columns), F.lit(N_SALTS)).cast("int")


def with_group_row_number(
    df: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers per `key`, in a deterministic pseudo-random order.

    Rows are salted on `order_by` and numbered within each salt bucket, so only a key's bucket
    counts are shuffled to a single task. `df` is scanned twice.
    """
    salted = df.withColumn("_salt", salt(*order_by))
    running_total = F.sum("count").over(Window.partitionBy(key).orderBy("_salt"))
    counts = salted.groupBy(key, "_salt").count()
    offsets = counts.select(
        key, "_salt", (running_total - F.col("count")).alias(output_col)
    )
    local_index = (
        F.row_number().over(Window.partitionBy(key, "_salt").orderBy(*order_by)) - 1
    )
    return (
        salted.join(offsets, [key, "_salt"])
        .withColumn(output_col, F.col(output_col) + local_index)
        .drop("_salt")
    )
