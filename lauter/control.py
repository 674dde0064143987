"""Move control metadata (runs, days, partitions, check results) between DataFrames and the driver.

Its size scales with the number of days or catalog entries, never with the number of records.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_COLLECT_ROWS = 500_000


def collect_bounded(df: DataFrame, limit: int = MAX_COLLECT_ROWS) -> list[Row]:
    """Collect all rows to the driver, raising `ValueError` if there are more than `limit`."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} rows of {df.columns}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
