"""End-to-end runs of the jobs against exported tables in a sandbox warehouse.

Each run returns the job's report or data read back from the stored tables. The sandbox is created
in the shared scratch directory and retained for inspection; no production table is modified.
"""
