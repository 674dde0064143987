"""Listing counts by location and type, and the reports derived from them."""
