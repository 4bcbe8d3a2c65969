"""Naming utilities for temporary columns."""

from pyspark.sql import DataFrame


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Append underscores to `base_name` until it doesn't collide with any column of `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name
