"""Reports on the raw layer's pages, runs and requests."""
