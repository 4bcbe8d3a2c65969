"""Join aggregates from different tables on their grouping keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rostermart.operators.joins import union_by_name


class Result(NamedTuple):
    """An aggregated DataFrame and its grouping keys."""

    rows: DataFrame
    keys: tuple[str, ...]


def join_results(results: Sequence[Result]) -> Result:
    """Combine results into one row per group, using null-safe key matching.

    Values from coarser-grained results are repeated on every matching row at the finest grain.
    """
    keys = max((result.keys for result in results), key=len)
    if any(not set(result.keys) <= set(keys) for result in results):
        raise ValueError(
            "No table is reached by all the attributes that these measures are grouped by"
        )
    finest_grain_dfs = [
        result.rows for result in results if len(result.keys) == len(keys)
    ]
    df = union_by_name(finest_grain_dfs)
    if len(finest_grain_dfs) > 1:
        df = df.groupBy(*keys).agg(
            *(F.max(name).alias(name) for name in df.columns if name not in keys)
        )
    for result in results:
        if len(result.keys) < len(keys):
            df = _join_coarser_result(df, result)
    return Result(df, keys)


def _join_coarser_result(df: DataFrame, coarser: Result) -> DataFrame:
    if not coarser.keys:
        return df.withColumns(
            {name: coarser.rows.select(name).scalar() for name in coarser.rows.columns}
        )
    key_aliases = {key: f"_their_{key}" for key in coarser.keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(
        coarser.rows.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop(*key_aliases.values())
