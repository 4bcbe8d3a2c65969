"""Dashboard tiles for trends and period-over-period comparisons."""

from pyspark.sql import DataFrame, SparkSession

from rostermart.measures import attendance, headcount, pay
from rostermart.measures.comparisons import (
    compare_periods,
    current_period,
    mom_change,
    mom_change_pct,
    prior_month,
    prior_period,
    yoy_change,
    yoy_change_pct,
)
from rostermart.settings import REPORT_YEAR, Settings
from rostermart.warehouse.store import open_star


def yearly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total recorded hours by year and department."""
    star = open_star(spark, data_dir)
    return compare_periods(
        star, attendance.total_hours, [current_period], "year", ["department_name"]
    )


def prior_year_net_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net pay for the same quarter of the prior year, by quarter and grade."""
    star = open_star(spark, data_dir)
    return compare_periods(
        star, pay.total_net_pay, [prior_period], "quarter", ["grade_name"]
    )


def overtime_change_year_over_year(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the year-over-year change in overtime pay by department for each quarter of `year`."""
    star = open_star(spark, data_dir)
    return compare_periods(
        star,
        pay.total_overtime_pay,
        [yoy_change],
        "quarter",
        ["department_name"],
        {"year": year},
    )


def yearly_pay_growth(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return year-over-year growth in pay per employee by grade for `year`, as a fraction."""
    star = open_star(spark, data_dir)
    return compare_periods(
        star,
        pay.avg_payroll_per_employee,
        [yoy_change_pct],
        "year",
        ["grade_name"],
        {"year": year},
    )


def opening_headcount(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the opening headcount by department for each quarter of `year`."""
    star = open_star(spark, data_dir, Settings.for_years(year - 1, year))
    group_by = ["department_name"]
    return compare_periods(
        star,
        headcount.active_headcount,
        [prior_month],
        "quarter",
        group_by,
        {"year": year},
    )


def headcount_change_month_over_month(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the month-over-month change in headcount by grade for each month of `year`."""
    star = open_star(spark, data_dir, Settings.for_years(year - 1, year))
    return compare_periods(
        star,
        headcount.active_headcount,
        [mom_change],
        "month",
        ["grade_name"],
        {"year": year},
    )


def absence_growth_month_over_month(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return month-over-month growth in absences by department for each month of `year`, as a fraction."""
    star = open_star(spark, data_dir)
    group_by = ["department_name"]
    return compare_periods(
        star,
        attendance.absent_count,
        [mom_change_pct],
        "month",
        group_by,
        {"year": year},
    )
