"""Listing change history across runs, which the dimension table does not retain."""
