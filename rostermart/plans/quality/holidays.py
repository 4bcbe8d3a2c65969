"""Data quality checks for the date dimension and the manually maintained holiday list."""

from pyspark.sql import DataFrame, SparkSession

from rostermart.operators.calendar import count_holidays
from rostermart.operators.holidays import build_holiday_table
from rostermart.schemas import CALENDAR_END, CALENDAR_START, DIM_DATE
from rostermart.sources.extracts import Extracts
from rostermart.warehouse.store import open_star


def calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days, total holidays and holidays per country in the date dimension."""
    return count_holidays(open_star(spark, data_dir).table(DIM_DATE))


def first_holidays(spark: SparkSession, data_dir: str, count: int = 15) -> DataFrame:
    """Return the earliest holidays in the date dimension as a spot check."""
    return (
        open_star(spark, data_dir)
        .table(DIM_DATE)
        .where("is_holiday")
        .select(
            "full_date",
            "day_of_week",
            "is_weekend",
            "is_holiday_us",
            "is_holiday_uk",
            "holiday_name",
        )
        .orderBy("full_date")
        .limit(count)
    )


def derive_bank_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive US and UK holidays from their rules and flag those present in the holiday extract."""
    staged_holidays = (
        Extracts(spark, data_dir)
        .holidays.selectExpr("holiday_date", "true AS is_staged")
        .distinct()
    )
    derived_holidays = build_holiday_table(
        spark, CALENDAR_START.year, CALENDAR_END.year
    )
    return derived_holidays.join(staged_holidays, "holiday_date", "left").fillna(
        {"is_staged": False}
    )
