"""Reporting periods and the rolling or shifted date windows derived from them.

Distinct counts and ratios are not additive across months, so rolling and shifted measures can't be
derived from monthly results. Instead, facts are joined to a bridge table that maps each period to
its days. The size of that table depends only on the calendar, not on the fact tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, lit

from rostermart.functions.dates import date_key, month_start
from rostermart.operators.slicers import (
    Slicers,
    get_single_value_attributes,
    apply_slicers,
)
from rostermart.schemas import DIM_DATE, MONTH_KEY
from rostermart.star import Star

DAY = "_day"
EACH_DAY = "_each_day"

# Attribute sets that limit a period to one month when each attribute has a single value.
_MONTH_IDENTIFIERS = (
    {"full_date"},
    {"date_sk"},
    {"month_key"},
    {"month_start"},
    {"month_end"},
    {"year", "month"},
    {"year", "month_name"},
)


@dataclass(frozen=True)
class Periods:
    """Mapping of reporting periods to dates. `days` has one row per period (identified by `keys`) and day.

    `within_month` guarantees that no period spans multiple months. `is_partial` means that slicers
    exclude part of the calendar, and `may_overlap` that a day can belong to multiple periods.
    """

    days: DataFrame
    keys: tuple[str, ...]
    calendar_span: tuple[date, date]
    within_month: bool
    is_partial: bool
    may_overlap: bool = False

    @classmethod
    def of(cls, star: Star, by: Sequence[str], where: Slicers) -> Periods:
        """Build periods from the date dimension using the given grouping attributes and date slicers."""
        fixed_attributes = {*by, *get_single_value_attributes(where)}
        # The calendar has only a few thousand rows, so coalesce to one partition to group without a shuffle.
        calendar_df = star.dimension(DIM_DATE).coalesce(1)
        return cls(
            days=apply_slicers(calendar_df, where).select(
                *by, col("full_date").alias(DAY)
            ),
            keys=tuple(by),
            calendar_span=star.calendar_span,
            within_month=any(
                identifier <= fixed_attributes for identifier in _MONTH_IDENTIFIERS
            ),
            is_partial=bool(where),
        )

    @cached_property
    def months(self) -> list[date] | None:
        """Start dates of the months to read from the fact tables, or None for all months."""
        if not self.is_partial:
            return None
        return self.days.agg(collect_set(month_start(DAY))).collect()[0][0]

    def assign(self, df: DataFrame, date_key_col: str = DIM_DATE.key) -> DataFrame:
        """Add period keys to `df`, emitting each row once per period that contains its date."""
        if self.keys == (EACH_DAY,):
            return df.withColumnRenamed(date_key_col, EACH_DAY)
        bridge_df = broadcast(
            self.days.select(*self.keys, date_key(DAY).alias("_day_key"))
        )
        return (
            df.withColumnRenamed(date_key_col, "_day_key")
            .drop(MONTH_KEY, *self.keys)
            .join(bridge_df, "_day_key")
        )

    def spanning(
        self, start_expr: str, end_expr: str, within_month: bool = False
    ) -> Periods:
        """Map each period to a date range bounded by SQL expressions over its `first_day` and `last_day`."""
        bounds_df = self.days.groupBy(*self.keys).agg(
            F.min(DAY).alias("first_day"), F.max(DAY).alias("last_day")
        )
        return self.moved_to(
            bounds_df.selectExpr(
                *self.keys, f"explode(sequence({start_expr}, {end_expr})) AS {DAY}"
            ),
            within_month,
        )

    def moved_to(self, days_df: DataFrame, within_month: bool) -> Periods:
        """Return a copy with its days replaced by `days_df`, filtered to the calendar's date range."""
        return replace(
            self,
            days=days_df.where(col(DAY).between(*self.calendar_span)),
            within_month=within_month,
        )

    def day_by_day(self) -> Periods:
        """Return a single-day period for each distinct day in these periods."""
        days_df = self.days.select(DAY).distinct().withColumn(EACH_DAY, date_key(DAY))
        return replace(
            self, days=days_df, keys=(EACH_DAY,), within_month=True, may_overlap=False
        )


DateWindow = Callable[[Periods], Periods]


def stack_windows(
    periods: Periods, windows: Sequence[DateWindow], index_col: str
) -> Periods:
    """Apply each window and union the results, indexed by `index_col`, so all windows share one scan."""
    windowed_periods = [window(periods) for window in windows]
    indexed_dfs = (
        windowed.days.withColumn(index_col, lit(index))
        for index, windowed in enumerate(windowed_periods)
    )
    return replace(
        periods,
        days=reduce(DataFrame.unionByName, indexed_dfs).coalesce(1),
        keys=(*periods.keys, index_col),
        within_month=all(windowed.within_month for windowed in windowed_periods),
        may_overlap=True,
    )


def same_days(periods: Periods) -> Periods:
    """Return the periods unchanged."""
    return periods


def year_earlier(periods: Periods) -> Periods:
    """Shift each period back one year. The last day of February also maps to the prior year's leap day, if any."""
    shifted_day = f"add_months({DAY}, -12)"
    shifted_end = f"if({DAY} = last_day({DAY}), last_day({shifted_day}), {shifted_day})"
    days_df = periods.days.selectExpr(
        *periods.keys, f"explode(array({shifted_day}, {shifted_end})) AS {DAY}"
    )
    return periods.moved_to(days_df.distinct(), periods.within_month)


def month_before(periods: Periods) -> Periods:
    """Map each period to the full calendar month before the one it starts in."""
    start_month = "trunc(first_day, 'month')"
    return periods.spanning(
        f"add_months({start_month}, -1)",
        f"date_sub({start_month}, 1)",
        within_month=True,
    )


def trailing_12_months(periods: Periods) -> Periods:
    """Look back 11 months from each period's last day, covering 12 month ends if that day is a month end."""
    return periods.spanning("add_months(last_day, -11)", "last_day")


def year_to_date(periods: Periods) -> Periods:
    """Map each period to the range from 1 January through its last day."""
    return periods.spanning("trunc(last_day, 'year')", "last_day")
