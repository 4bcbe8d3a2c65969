"""Date keys and calendar arithmetic."""

from calendar import monthrange
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, expr, make_date, trunc, year

from rostermart.functions.arithmetic import as_column
from rostermart.schemas import CALENDAR_END, CALENDAR_START


def date_key(date_col: str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return expr(f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})")


def month_key(date_col: str) -> Column:
    """Convert a date to a yyyyMM integer key."""
    return expr(f"year({date_col}) * 100 + month({date_col})")


def date_array(dates: Iterable[date]) -> Column:
    """Build a date array literal with a single JVM call instead of several per date."""
    return expr(
        f"CAST(array({', '.join(repr(day.isoformat()) for day in dates)}) AS array<date>)"
    )


def date_from_key(key: Column | str) -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    key = as_column(key)
    return make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def fiscal_year_start(date_col: Column | str, first_month: int) -> Column:
    """Return the first day of the date's fiscal year, which starts in `first_month`."""
    offset = first_month - 1
    return add_months(trunc(add_months(date_col, -offset), "year"), offset)


def in_years(
    date_col: Column | str, first_year: int, last_year: int | None = None
) -> Column:
    """Check whether the date falls in the given years, using a date range to allow predicate pushdown."""
    return as_column(date_col).between(
        date(first_year, 1, 1), date(last_year or first_year, 12, 31)
    )


def in_calendar(date_col: Column | str) -> Column:
    """Check whether the date is within the warehouse calendar range."""
    return as_column(date_col).between(CALENDAR_START, CALENDAR_END)


def completed_years(start_date: Column | str, as_of: date) -> Column:
    """Count whole years from `start_date` to `as_of`. 29 February is treated as the 28th in non-leap years."""
    years = as_of.year - year(start_date)
    return years - (add_months(start_date, years * 12) > as_of).cast("int")


def last_day_of(month: date) -> date:
    """Return the last day of a date's month."""
    return month.replace(day=monthrange(month.year, month.month)[1])


def key_of_month(month: date) -> int:
    """Return the yyyyMM key of a date's month."""
    return month.year * 100 + month.month


def month_ends(first_month: date, months: int) -> list[date]:
    """Return the month-end dates of `months` consecutive months, starting with `first_month`."""
    if months < 1:
        raise ValueError(f"months must be at least 1, not {months}")
    start = first_month.year * 12 + first_month.month - 1
    return [
        last_day_of(date(index // 12, index % 12 + 1, 1))
        for index in range(start, start + months)
    ]


def month_ends_of_years(first_year: int, last_year: int) -> list[date]:
    """Return all month-end dates from `first_year` to `last_year`, inclusive."""
    return month_ends(date(first_year, 1, 1), 12 * (last_year - first_year + 1))


def month_keys(first_month: date, months: int) -> list[int]:
    """Return the yyyyMM keys of `months` consecutive months."""
    return [key_of_month(month_end) for month_end in month_ends(first_month, months)]
