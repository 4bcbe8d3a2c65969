"""Rule-based US and UK holiday calendars for any range of years."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    floor,
    inline,
    lit,
    make_date,
    next_day,
    struct,
    when,
)


@dataclass(frozen=True)
class HolidayRule:
    """A holiday that falls on `month` and `day`, or on the first `weekday` on or after that date.

    `observed` holds the day offsets of an additional observed holiday when the date falls on a
    Saturday or a Sunday, respectively.
    """

    country: str
    name: str
    month: int
    day: int
    weekday: str | None = None
    observed: tuple[int, int] | None = None
    first_year: int = 1


NEAREST_WEEKDAY = (-1, 1)
OBSERVED_NEXT_MONDAY = (2, 1)
OBSERVED_TWO_DAYS_LATER = (2, 2)

# Annual holidays in calendar order per country. Good Friday is derived separately from Easter.
ANNUAL_HOLIDAY_RULES = (
    HolidayRule("US", "New Year's Day", 1, 1, observed=NEAREST_WEEKDAY),
    HolidayRule("US", "Martin Luther King Jr. Day", 1, 15, "Monday"),
    HolidayRule("US", "Washington's Birthday", 2, 15, "Monday"),
    HolidayRule("US", "Memorial Day", 5, 25, "Monday"),
    HolidayRule(
        "US", "Juneteenth National Independence Day", 6, 19, None, NEAREST_WEEKDAY, 2021
    ),
    HolidayRule("US", "Independence Day", 7, 4, observed=NEAREST_WEEKDAY),
    HolidayRule("US", "Labor Day", 9, 1, "Monday"),
    HolidayRule("US", "Columbus Day", 10, 8, "Monday"),
    HolidayRule("US", "Veterans Day", 11, 11, observed=NEAREST_WEEKDAY),
    HolidayRule("US", "Thanksgiving Day", 11, 22, "Thursday"),
    HolidayRule("US", "Christmas Day", 12, 25, observed=NEAREST_WEEKDAY),
    HolidayRule("UK", "New Year's Day", 1, 1, observed=OBSERVED_NEXT_MONDAY),
    HolidayRule("UK", "May Day", 5, 1, "Monday"),
    HolidayRule("UK", "Spring Bank Holiday", 5, 25, "Monday"),
    HolidayRule("UK", "Christmas Day", 12, 25, observed=OBSERVED_TWO_DAYS_LATER),
    HolidayRule("UK", "Boxing Day", 12, 26, observed=OBSERVED_TWO_DAYS_LATER),
)

# One-off UK holidays. An entry with the same name as an annual holiday overrides it for that year.
PROCLAIMED_UK_HOLIDAYS = {
    date(2020, 5, 8): "May Day",
    date(2022, 6, 2): "Spring Bank Holiday",
    date(2022, 6, 3): "Platinum Jubilee of Elizabeth II",
    date(2022, 9, 19): "State Funeral of Queen Elizabeth II",
    date(2023, 5, 8): "Coronation of Charles III",
}


def easter_sunday(year: Column) -> Column:
    """Compute Western Easter, the Sunday after the paschal full moon, using Gauss's formula."""
    century = floor(year / 100)
    metonic_year = year % 19
    lunar_shift = 15 + floor((3 * century + 3) / 4) - floor((8 * century + 13) / 25)
    moon_age = (19 * metonic_year + lunar_shift) % 30
    days_to_full_moon = moon_age - floor((moon_age + floor(metonic_year / 11)) / 29)
    equinox = make_date(year, lit(3), lit(21))
    return next_day(date_add(equinox, days_to_full_moon.cast("int")), "Sunday")


def build_holiday_table(
    spark: SparkSession, first_year: int, last_year: int
) -> DataFrame:
    """Build one row per holiday date in the holiday feed's schema. Differing names are concatenated, US first."""
    # The next year's New Year's Day can be observed on 31 December.
    years = spark.range(first_year, last_year + 2, numPartitions=1).selectExpr(
        "int(id) AS year"
    )
    year = col("year")
    entries = [
        _build_holiday_struct(
            rule.country, rule.name, _holiday_date_for_year(year, rule), rule.observed
        )
        for rule in ANNUAL_HOLIDAY_RULES
    ]
    entries.append(
        _build_holiday_struct("UK", "Good Friday", date_sub(easter_sunday(year), 2))
    )
    entries += [
        _build_holiday_struct("UK", name, lit(day))
        for day, name in PROCLAIMED_UK_HOLIDAYS.items()
    ]
    with_observed = """inline(array(
        struct(day AS holiday_date, name),
        struct(day + get(observed, weekday(day) - 5) AS holiday_date, name || ' (observed)' AS name)
    ))"""
    return (
        years.select(inline(array(*entries)))
        .selectExpr("country", with_observed)
        .where(F.year("holiday_date").between(first_year, last_year))
        .groupBy("holiday_date")
        .pivot("country", ["US", "UK"])
        .agg(F.min("name"))
        .selectExpr(
            "holiday_date",
            "US IS NOT NULL AS is_holiday_us",
            "UK IS NOT NULL AS is_holiday_uk",
            "concat_ws(' / ', array_distinct(array(US, UK))) AS holiday_name",
        )
    )


def _holiday_date_for_year(year: Column, rule: HolidayRule) -> Column:
    """Return the rule's date in `year`, or null if the rule isn't in effect yet or is overridden that year."""
    day = make_date(year, lit(rule.month), lit(rule.day))
    if rule.weekday:
        day = next_day(date_sub(day, 1), rule.weekday)
    override_years = [
        holiday_date.year
        for holiday_date, name in PROCLAIMED_UK_HOLIDAYS.items()
        if (rule.country, rule.name) == ("UK", name)
    ]
    return when((year >= rule.first_year) & ~year.isin(override_years), day)


def _build_holiday_struct(
    country: str, name: str, day: Column, observed: tuple[int, int] | None = None
) -> Column:
    fields = struct(
        lit(country), lit(name), day, lit(list(observed) if observed else None)
    )
    return fields.cast(
        "struct<country: string, name: string, day: date, observed: array<int>>"
    )
