"""Cleaned records and listings, and previews of individual cleaning rules."""
