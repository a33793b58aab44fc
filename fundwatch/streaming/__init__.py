"""Incremental forms of the daily quote jobs on Structured Streaming."""
