"""Validation and repair of coordinates and place names, and spatial searches."""
