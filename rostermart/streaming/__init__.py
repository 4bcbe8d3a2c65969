"""Structured Streaming loads that ingest extract files as they arrive."""
