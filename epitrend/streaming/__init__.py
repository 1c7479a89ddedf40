"""Structured Streaming versions of the jobs that keep a table current."""
