"""Readers for source extracts and deliveries, and writers for Parquet tables."""
