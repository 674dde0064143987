"""Per-run data quality gates and profiles."""
