"""Helpers for comparing Spark results against DuckDB."""

import math
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lauter.plans.equivalents import build_equivalent_sql
from lauter.sources.exports import EXPORT_SCHEMAS


def rows_of(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries, with timestamps as naive UTC."""
    return [
        {
            k: v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for k, v in row.items()
        }
        for row in df.toArrow().to_pylist()
    ]


def run_equivalent_sql(
    data_dir: str | Path, query_name: str, select_sql: str = "SELECT * FROM result"
) -> list[dict]:
    """Run `select_sql` in DuckDB over `data_dir`, with the SQL file `query_name` as the `result` CTE."""
    with duckdb.connect() as conn:
        for table in EXPORT_SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        relation = conn.sql(
            f"WITH result AS ({build_equivalent_sql(query_name)}) {select_sql}"
        )
        return [
            dict(zip(relation.columns, row, strict=True)) for row in relation.fetchall()
        ]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def _sort_rows(rows: list[dict], columns: Sequence[str]) -> list[list]:
    def floats_last_key(values: list) -> tuple:
        rounded_floats = [
            f"{value:.7g}" for value in values if isinstance(value, float)
        ]
        return [
            repr(value) for value in values if not isinstance(value, float)
        ], rounded_floats

    return sorted(
        ([row[name] for name in columns] for row in rows), key=floats_last_key
    )


def assert_same_rows(
    actual: list[dict], expected: list[dict], columns: Sequence[str]
) -> None:
    """Assert that the rows match on `columns`, ignoring row order and floating-point error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _sort_rows(actual, columns), _sort_rows(expected, columns), strict=True
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{list(columns)}:\n{actual_row}\n!=\n{expected_row}"
