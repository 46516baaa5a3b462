"""Structured Streaming versions of ingest, current-state and alert jobs."""
