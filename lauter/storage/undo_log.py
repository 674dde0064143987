"""Undo log for merges, stored next to the table as one Parquet directory per merge.

A row whose `action` is 'update' is the pre-image of an updated row. An 'insert' row holds the key
of a new row, or all its values if it has no key. The log therefore grows with the number of changes
rather than the table size, and stays valid when the table's files are compacted.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lauter.storage import files
from lauter.storage.tables import Table

# A merge is closed once it has been rolled back or the table has been fully overwritten.
_OPEN, _CLOSED = "open", "closed"


def _root(table: Table) -> str:
    return f"{table.location}.undo"


def _folder(table: Table, merge_no: int, state: str = _OPEN) -> str:
    return f"{_root(table)}/{merge_no:08}.{state}"


def _read_merge_states(spark: SparkSession, table: Table) -> dict[int, str]:
    parts = (
        name.partition(".") for name in files.list_child_names(spark, _root(table))
    )
    return {
        int(merge_no): state for merge_no, _, state in parts if merge_no.isdecimal()
    }


def list_undoable_merges(spark: SparkSession, table: Table) -> list[int]:
    """Return the numbers of the merges that can be rolled back, oldest first."""
    return sorted(
        merge_no
        for merge_no, state in _read_merge_states(spark, table).items()
        if state == _OPEN
    )


def get_next_log_folder(spark: SparkSession, table: Table) -> str:
    """Return the undo log directory for the next merge."""
    return _folder(table, max(_read_merge_states(spark, table), default=0) + 1)


def plan_close_renames(table: Table, merge_nos: Iterable[int]) -> dict[str, str]:
    """Return the renames that close the given merges. Their logs are kept as an audit trail."""
    return {
        _folder(table, merge_no): _folder(table, merge_no, _CLOSED)
        for merge_no in merge_nos
    }


def read(spark: SparkSession, table: Table, merge_nos: Sequence[int]) -> DataFrame:
    """Read the undo logs of the given open merges, with `action` and `merge_no` columns."""
    reader = spark.read.schema(StructType(list(table.schema)).add("action", "string"))
    logs = [
        reader.parquet(_folder(table, n)).withColumn("merge_no", F.lit(n))
        for n in merge_nos
    ]
    empty_df = (
        table.read(spark)
        .limit(0)
        .withColumns({"action": F.lit(""), "merge_no": F.lit(0)})
    )
    return reduce(DataFrame.union, logs, empty_df)
