"""Slicers: report filters keyed by attribute, so each can be applied or removed independently."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# A slicer is a single value, a collection of values or a function from Column to Column.
Slicers = Mapping[str, Any]

_COLLECTION_TYPES = (list, tuple, set, frozenset, range)


def apply_slicers(df: DataFrame, slicers: Slicers) -> DataFrame:
    """Filter `df` to the rows that match every slicer. A `None` value matches nulls."""
    for name, slicer in slicers.items():
        column = col(name)
        if callable(slicer):
            df = df.where(slicer(column))
            continue
        values = _get_slicer_values(slicer)
        in_values = column.isin([value for value in values if value is not None])
        df = df.where(in_values | column.isNull() if None in values else in_values)
    return df


def select_slicers(slicers: Slicers, attributes: Iterable[str]) -> Slicers:
    """Return the slicers for the given attributes."""
    return {name: slicers[name] for name in attributes if name in slicers}


def get_single_value_attributes(slicers: Slicers) -> set[str]:
    """Return the attributes that the slicers filter to a single value."""
    return {
        name
        for name, slicer in slicers.items()
        if not callable(slicer) and len(_get_slicer_values(slicer)) == 1
    }


def _get_slicer_values(slicer: Any) -> list:
    return list(slicer) if isinstance(slicer, _COLLECTION_TYPES) else [slicer]
