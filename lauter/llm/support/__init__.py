"""Shared corpus utilities: task-level tokenization and arrays, and distributed joins and tables."""
