from datetime import date, timedelta

import pytest
from dateutil.easter import easter
from pyspark.sql.functions import col

from rostermart.operators.calendar import build_calendar, require_no_gaps
from rostermart.operators.holidays import easter_sunday, build_holiday_table
from rostermart.plans.loading.dimensions import load_dim_date
from rostermart.plans.quality.holidays import derive_bank_holidays
from tests.support import day, rows_of, write_extracts

MONDAY, TUESDAY, THURSDAY, FRIDAY = 0, 1, 3, 4


def is_us_holiday(dt: date) -> bool:
    def is_fixed_holiday(offset_days):
        shifted_date = dt + timedelta(days=offset_days)
        return f"{shifted_date:%m-%d}" in (
            "01-01",
            "07-04",
            "11-11",
            "12-25",
            "06-19" if shifted_date.year >= 2021 else "",
        )

    nth_weekday = (dt.month, dt.weekday(), (dt.day + 6) // 7)
    return (
        is_fixed_holiday(0)
        or is_fixed_holiday({FRIDAY: 1, MONDAY: -1}.get(dt.weekday(), 0))
        or nth_weekday
        in (
            (1, MONDAY, 3),
            (2, MONDAY, 3),
            (9, MONDAY, 1),
            (10, MONDAY, 2),
            (11, THURSDAY, 4),
        )
        or (nth_weekday[:2] == (5, MONDAY) and (dt + timedelta(weeks=1)).month == 6)
    )


def is_uk_holiday(dt: date) -> bool:
    if str(dt) in ("2020-05-04", "2022-05-30"):
        return False
    return (
        str(dt)
        in ("2020-05-08", "2022-06-02", "2022-06-03", "2022-09-19", "2023-05-08")
        or f"{dt:%m-%d}" in ("01-01", "12-25", "12-26")
        or (f"{dt:%m-%d}" in ("01-02", "01-03") and dt.weekday() == MONDAY)
        or (f"{dt:%m-%d}" in ("12-27", "12-28") and dt.weekday() in (MONDAY, TUESDAY))
        or (dt.month == 5 and dt.weekday() == MONDAY and not 7 < dt.day < 25)
        or dt == easter(dt.year) - timedelta(days=2)
    )


def test_derived_holidays_match_reference_implementation(spark, tmp_path):
    source_holidays = [
        {"holiday_date": dt} for dt in ("2024-07-04", "2024-07-04", "2024-07-05")
    ]
    derived_df = derive_bank_holidays(
        spark, write_extracts(tmp_path, holidays=source_holidays)
    )
    dates = (date(2015, 1, 1) + timedelta(days=n) for n in range(5844))
    flagged_dates = (
        (dt, is_us_holiday(dt), is_uk_holiday(dt), dt == day("2024-07-04"))
        for dt in dates
    )
    expected = [row for row in flagged_dates if row[1] or row[2]]
    assert (
        rows_of(derived_df.where("holiday_name != ''").drop("holiday_name")) == expected
    )
    assert (
        len(expected),
        sum(row[1] for row in expected),
        sum(row[2] for row in expected),
    ) == (252, 191, 112)


def test_holidays_on_same_date_are_merged_into_one_row(spark):
    names_by_date = {
        str(dt): name
        for dt, name in rows_of(
            build_holiday_table(spark, 2021, 2022), "holiday_date", "holiday_name"
        )
    }
    assert names_by_date["2021-05-31"] == "Memorial Day / Spring Bank Holiday"
    assert names_by_date["2021-12-25"] == "Christmas Day"
    assert names_by_date["2021-12-31"] == "New Year's Day (observed)"


def test_easter_sunday_matches_dateutil(spark):
    easter_df = spark.range(1700, 2600).select(easter_sunday(col("id").cast("int")))
    assert rows_of(easter_df) == [(easter(year),) for year in range(1700, 2600)]


def test_fiscal_start_month_is_configurable(spark):
    calendar_df = build_calendar(
        spark, day("2024-03-31"), day("2024-04-01"), fiscal_start_month=4
    )
    assert rows_of(calendar_df, "date_sk", "fiscal_year", "fiscal_quarter") == [
        (20240331, 2023, 4),
        (20240401, 2024, 1),
    ]
    with pytest.raises(ValueError):
        build_calendar(spark, fiscal_start_month=13)


@pytest.mark.parametrize("kept", ["date_sk != 20240229", "false"])
def test_rejects_calendar_with_gaps(spark, kept):
    with pytest.raises(ValueError, match="each day once"):
        require_no_gaps(build_calendar(spark).where(kept))


def test_load_dim_date_is_idempotent(spark, messy_dir, tmp_path):
    first, second = (
        rows_of(load_dim_date(spark, messy_dir, str(tmp_path))) for _ in range(2)
    )
    assert first == second and len(first) == 5844
