"""Null-safe arithmetic for reports, where null means "no data" and must not raise an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    try_divide,
    when,
)
from pyspark.sql.types import DataType


def as_column(value: Column | str) -> Column:
    """Return `value` as a Column, treating a string as a column name."""
    return col(value) if isinstance(value, str) else value


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null for a null operand or a zero divisor."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def relative_change(value: Column | str, base: Column | str) -> Column:
    """Return the change from `base` to `value` as a fraction of `base`."""
    return safe_divide(as_column(value) - as_column(base), base)


def null_if_zero(count: Column) -> Column:
    """Replace a zero count with null so that reports leave the cell empty."""
    return when(count != 0, count)


def null_safe_subtract(left: Column, right: Column) -> Column:
    """Subtract `right` from `left`, treating null as 0. Return null if both are null."""
    return coalesce(left - right, left, -right)


def cast_or_fail(value: Column, target_type: DataType, name: str) -> Column:
    """Cast to `target_type` and fail the job if a value doesn't fit, regardless of the session's ANSI mode."""
    message = concat(
        lit(f"{name} does not fit {target_type.simpleString()}: "), value.cast("string")
    )
    return coalesce(
        value.try_cast(target_type), when(value.isNotNull(), raise_error(message))
    )
