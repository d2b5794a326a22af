"""Structured Streaming versions of the ingest and current-record jobs."""
