"""Structured Streaming versions of the jobs.

Each `start_*` function takes streaming DataFrames, output tables and a `Schedule`, and returns
the running query. None sets a watermark, because records arrive up to a week late and must still
be processed. All writes are idempotent, so restarting a query from its checkpoint neither loses
nor duplicates rows.
"""
