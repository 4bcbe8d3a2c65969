"""Join operators for warehouse loads."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, lit

from rostermart.functions.arithmetic import as_column
from rostermart.functions.dates import date_array, month_ends
from rostermart.functions.names import unique_column_name
from rostermart.operators.skew import (
    broadcast_if_small,
    fits_broadcast,
    salt_hot_keys,
    hint_shuffle_join,
    repartition_by_keys,
    estimate_shuffle_partitions,
)

Bounds = Literal["half_open", "closed"]

# The columns that define a version's validity period.
VALIDITY_COLUMNS = ("effective_start_date", "effective_end_date", "is_current")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    skewed: bool = True,
) -> DataFrame:
    """Join a large `df` to a `lookup_df` that has few rows per key. Null keys never match.

    `lookup_df` is broadcast only if it passes the size check. Otherwise both sides are shuffled to
    a partition count that scales with the input, and the hot keys of `df` are salted, which takes an
    extra scan of `df` to detect them. A subsequent aggregation runs in the same tasks. Pass
    `skewed=False` if no key can be hot, or if `lookup_df` is materialized and the result is only
    written out: adaptive query execution (AQE) then splits skewed partitions automatically.
    `how` must be inner, left, left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup keeps or drops its left rows; it can't be a {how} join"
        )
    join_keys, num_partitions = _as_list(on), 1
    if fits_broadcast(lookup_df):
        lookup_df = broadcast(lookup_df)
    else:
        if skewed:
            num_partitions = estimate_shuffle_partitions(df, lookup_df)
            df, lookup_df, join_keys = salt_hot_keys(
                df, lookup_df, join_keys, num_partitions
            )
            df, lookup_df = repartition_by_keys(
                df, join_keys, num_partitions
            ), repartition_by_keys(lookup_df, join_keys, num_partitions)
        lookup_df = hint_shuffle_join(lookup_df, num_partitions)
    right_keys = {key: unique_column_name(df, f"_their_{key}") for key in join_keys}
    keys_match = expr(
        " AND ".join(f"{key} = {right_key}" for key, right_key in right_keys.items())
    )
    joined = df.join(
        lookup_df.withColumnsRenamed(right_keys),
        keys_match if condition is None else keys_match & condition,
        how,
    )
    return joined.drop(
        *right_keys.values(), *(key for key in join_keys if key not in _as_list(on))
    )


def lookup_surrogate_keys(
    df: DataFrame, dimension: DataFrame, on: str, surrogate_key: str
) -> DataFrame:
    """Add the dimension's `surrogate_key` by joining on the natural key `on`. Unmatched rows are dropped."""
    return lookup_join(df, dimension.select(on, surrogate_key), on)


def is_effective_on(
    as_of_date: Column | str | date, bounds: Bounds = "half_open"
) -> Column:
    """Return a predicate for whether a dimension version is in effect on `as_of_date`.

    A version ends on the date its successor starts. On that date, half-open bounds match only the
    successor, while closed bounds match both versions and so duplicate that day's facts.
    """
    start = col("effective_start_date")
    end = col("effective_end_date")
    as_of_date = as_column(as_of_date)
    if bounds == "half_open":
        return (start <= as_of_date) & ((end > as_of_date) | col("is_current"))
    if bounds == "closed":
        return (start <= as_of_date) & (end >= as_of_date)
    raise ValueError(f"bounds must be 'half_open' or 'closed', not {bounds!r}")


def asof_join(
    df: DataFrame,
    versions: DataFrame,
    on: str,
    date_col: str,
    columns: Sequence[str],
    bounds: Bounds = "half_open",
    how: str = "inner",
    skewed: bool = True,
) -> DataFrame:
    """Add `columns` from the version in effect on each row's `date_col`, using `lookup_join`."""
    value_cols = [name for name in columns if name != on]
    helper_cols = [name for name in VALIDITY_COLUMNS if name not in value_cols]
    lookup_df = versions.select(on, *value_cols, *helper_cols)
    return lookup_join(
        df, lookup_df, on, how, is_effective_on(date_col, bounds), skewed
    ).drop(*helper_cols)


def new_members(
    candidates: DataFrame, dimension: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the candidates that aren't in the dimension yet. Expects one candidate per key."""
    join_keys = _as_list(on)
    return candidates.join(
        broadcast_if_small(dimension.select(*join_keys)), join_keys, "left_anti"
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: str | Sequence[str],
    assignments: Mapping[str, Column | str],
) -> DataFrame:
    """Update columns of the `target` rows that match `source`, even when the new value is null.

    `source` must have one row per key, and the assignments are evaluated against it. Unmatched
    rows keep their values and get null in any newly added column.
    """
    join_keys = _as_list(on)
    temp_names = {name: f"_new_{name}" for name in assignments}
    values = (
        as_column(value).alias(temp_names[name]) for name, value in assignments.items()
    )
    updates = source.select(*join_keys, lit(True).alias("_matched"), *values)
    joined = target.join(broadcast_if_small(updates), join_keys, "left")
    output_cols = dict.fromkeys([*target.columns, *assignments])
    fallbacks = {
        name: name if name in target.columns else "NULL" for name in assignments
    }
    return joined.selectExpr(
        *(
            (
                f"if(_matched, {temp_names[name]}, {fallbacks[name]}) AS {name}"
                if name in temp_names
                else name
            )
            for name in output_cols
        )
    )


def expand_month_ends(
    df: DataFrame,
    start_col: str,
    first_month: date,
    num_months: int,
    output_col: str = "snapshot_date",
) -> DataFrame:
    """Explode each row into one row per month end in the period, on or after its `start_col` date."""
    month_end_dates = month_ends(first_month, num_months)
    return (
        df.where(col(start_col) <= month_end_dates[-1])
        .withColumn(output_col, explode(date_array(month_end_dates)))
        .where(col(start_col) <= col(output_col))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _as_list(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)
