"""Persisted warehouse tables, their loads and data quality checks."""
