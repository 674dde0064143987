"""Spark jobs that load snapshots of a paginated brewery directory into validated tables.

A *listing* is a directory entry, a *record* is one ingested copy of it, and a *run* is one attempt
to ingest the whole directory. Data moves through three layers: raw pages, the curated dimension
with one row per listing, and the summary of listings by location and type.
"""

__version__ = "0.1.0"
