"""Headcount summaries by period. `data_dir` may be an extracts directory or a warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rostermart.measures import attendance, headcount, pay
from rostermart.measures.comparisons import compare_periods, yoy_change_pct
from rostermart.measures.evaluation import (
    evaluate_measures,
    measure_totals,
    alias_measure,
    sum_measure,
)
from rostermart.schemas import FACT_PAYROLL
from rostermart.settings import REPORT_DATE, REPORT_YEAR, Settings
from rostermart.warehouse.store import open_star
from rostermart.warehouse.views import ATTRITION_VIEW, HEADCOUNT_VIEW, register_views


def headcount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of roster size, hires, exits and tenure by month end, department and grade."""
    return register_views(open_star(spark, data_dir))[HEADCOUNT_VIEW]


def attrition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of monthly exits as a percentage of each department's active headcount."""
    return register_views(open_star(spark, data_dir))[ATTRITION_VIEW]


def headcount_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount, hires, terminations, attrition and tenure by month end and department."""
    measures = [
        headcount.active_headcount,
        headcount.new_hires_mtd,
        headcount.terminations_mtd,
        headcount.net_headcount_change,
        headcount.attrition_rate_pct,
        headcount.avg_tenure_years,
        headcount.avg_tenure_days,
    ]
    df = evaluate_measures(
        open_star(spark, data_dir), measures, ["full_date", "department_name"]
    )
    return df.withColumnRenamed("full_date", "snapshot_date")


def headcount_totals(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return headcount and attrition by quarter and department, with non-additive subtotals and grand total."""
    measures = [
        headcount.active_headcount,
        headcount.active_employees,
        alias_measure("terminations", headcount.terminations_mtd),
        headcount.attrition_rate_pct,
    ]
    return measure_totals(
        open_star(spark, data_dir, Settings.for_years(year)),
        measures,
        ["quarter", "department_name"],
        {"year": year},
        totals=[["quarter"], ["department_name"], []],
        hide=[headcount.attrition_rate_pct],
        keep_blank=True,
    ).drop("is_total")


def headcount_time_comparison(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return two years of quarterly headcount with year-over-year and month-over-month comparisons."""
    return compare_periods(
        open_star(spark, data_dir, Settings.for_years(year - 1, year)),
        headcount.active_headcount,
        grain="quarter",
        by=["department_name"],
        where={"year": [year - 1, year]},
        keep_blank=True,
    )


def kpi_summary(
    spark: SparkSession, data_dir: str, month: date = REPORT_DATE
) -> DataFrame:
    """Return one month's headcount and payroll KPIs as a single row."""
    measures = [
        headcount.active_headcount,
        headcount.new_hires_mtd,
        headcount.terminations_mtd,
        headcount.attrition_rate_pct,
        headcount.avg_tenure_years,
        pay.total_payroll_cost,
        pay.overtime_pct,
    ]
    star = open_star(
        spark, data_dir, Settings(first_snapshot_month=month, snapshot_months=1)
    )
    return evaluate_measures(
        star, measures, where={"month_start": month.replace(day=1)}, keep_blank=True
    )


def sliced_scorecard(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    gender: str = "Female",
    grades: tuple[str, ...] = ("G3", "G4", "G5"),
) -> DataFrame:
    """Return headcount, pay and hours filtered by year, gender and grade.

    The grade filter does not apply to hours because attendance has no grade dimension.
    """
    return evaluate_measures(
        open_star(spark, data_dir, Settings.for_years(year)),
        [headcount.active_headcount, pay.total_payroll_cost, attendance.total_hours],
        ["month_start", "department_name"],
        {"year": year, "gender": gender, "grade_name": grades},
    )


def quarterly_review(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return measures from all three fact tables by quarter and department, with quarterly totals.

    Combines built-in measures, an ad hoc measure and a year-over-year comparison in one query.
    """
    measures = [
        headcount.avg_active_headcount,
        pay.total_payroll_cost,
        alias_measure("payroll_yoy_change_pct", yoy_change_pct(pay.total_payroll_cost)),
        sum_measure("reversed_payments", FACT_PAYROLL, "if(gross_pay < 0, 1, 0)"),
        attendance.absence_rate,
    ]
    star = open_star(spark, data_dir, Settings.for_years(year))
    group_cols = ["quarter_start", "department_name"]
    return measure_totals(
        star, measures, group_cols, {"year": year}, totals=[["quarter_start"]]
    )
