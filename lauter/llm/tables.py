"""Readers for the corpus tables, each a Parquet file or directory named `<name>.parquet`.

| Table | Columns |
| --- | --- |
| `documents` | `doc_id`, `text`, `lang`, `source`, `n_chars` |
| `labels` | `doc_id`, `quality` and `toxic` (0 or 1), for a subset of the documents |
| `benchmark` | `item_id`, `text` of the test items that must be excluded from training |
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map `labels` to a `domain`: toxic, otherwise clean or noisy by quality. Null if unknown."""
    domain = (
        F.when(F.col("toxic") == 1, "toxic")
        .when((F.col("toxic") == 0) & (F.col("quality") == 1), "clean")
        .when((F.col("toxic") == 0) & (F.col("quality") == 0), "noisy")
    )
    return read_table(spark, data_dir, "labels").select(
        "doc_id", domain.alias("domain")
    )
