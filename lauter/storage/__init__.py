"""Parquet tables in the session catalog, with restartable writes."""
