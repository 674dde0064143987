"""Models that impute and validate values in the current listings."""
