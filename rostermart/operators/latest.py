"""Deduplicate repeated and corrected records, keeping the latest version."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit, struct, substring

from rostermart.functions.people import is_employed_on


def record_grouping_keys(id_col: str) -> list[Column]:
    """Return grouping keys that are equivalent to `id_col` alone but sort about twice as fast.

    Spark's sort compares an eight-byte key prefix without reading the row. Sequential IDs
    mostly share that prefix, so their last eight characters are used as the leading key.
    """
    return [substring(id_col, -8, 8), col(id_col)]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: list[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with their row number in `rank_col`.

    Spark applies the limit within each input partition before the shuffle, so even a heavily
    skewed group shuffles only `limit` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def get_latest_records(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the record with the latest `load_date` for each key."""
    return top_n_per_group(df, keys, [desc("load_date")], 1, "_rank").drop("_rank")


def with_previous_values(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return `columns` per key and load date, with the values from the key's prior load in `previous`.

    Rows are deduplicated before the window, leaving at most one per key and day.
    """
    previous = lag(struct(*columns)).over(Window.partitionBy(key).orderBy("load_date"))
    return (
        df.select(key, "load_date", *columns)
        .distinct()
        .withColumn("previous", previous)
    )


def get_current_employees(
    extracts: DataFrame, as_of_date: date | None = None
) -> DataFrame:
    """Return each employee's latest record, optionally ignoring loads after `as_of_date`."""
    if as_of_date is not None:
        extracts = extracts.where(col("load_date") <= as_of_date)
    return get_latest_records(extracts, "employee_id")


def get_active_employees(extracts: DataFrame, active_on: date) -> DataFrame:
    """Return each employee's latest record if it shows them as employed on the `active_on` date."""
    return get_current_employees(extracts).where(is_employed_on(active_on))


def get_current_payments(payroll: DataFrame) -> DataFrame:
    """Deduplicate payments, keeping the latest correction of each."""
    return get_latest_records(payroll, *record_grouping_keys("payroll_id"))


def get_current_attendance(attendance: DataFrame) -> DataFrame:
    """Deduplicate attendance records, keeping the latest correction of each."""
    return get_latest_records(attendance, *record_grouping_keys("attendance_id"))


def load_dates(df: DataFrame) -> list[date]:
    """Return the distinct load dates in `df`, oldest first. There is at most one load per day."""
    return sorted(row.load_date for row in df.select("load_date").distinct().collect())


def max_load_date(df: DataFrame) -> Column:
    """Return the maximum `load_date` in `df` as a scalar subquery."""
    return df.agg(F.max("load_date")).scalar()


def split_latest_delivery(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows from earlier loads and the rows from the latest load."""
    latest_load_date = lit(df.agg(F.max("load_date")).first()[0])
    return df.where(col("load_date") < latest_load_date), df.where(
        col("load_date") == latest_load_date
    )
