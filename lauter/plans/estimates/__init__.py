"""Estimates computed from bounded-size sketches."""
