"""Predefined queries over a directory of exported tables.

Each query is a function `(spark, data_dir) -> DataFrame`. If it can be expressed in plain SQL, a
DuckDB query of the same name is stored alongside it; see `lauter.plans.equivalents`.
"""
