"""Readers for the input tables, the run store and the release index."""

from epitrend.sources.tables import read_table, required_columns

__all__ = ["read_table", "required_columns"]
