"""Payroll cost by period. `data_dir` may be a folder of extracts or a warehouse."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from rostermart.measures import pay
from rostermart.measures.comparisons import (
    MONTH_OVER_MONTH,
    YEAR_OVER_YEAR,
    compare_periods,
)
from rostermart.measures.evaluation import (
    evaluate_measures,
    measure_totals,
    alias_measure,
)
from rostermart.operators.calendar import build_calendar
from rostermart.operators.distribution import percent_of_total
from rostermart.schemas import MONEY_TOTAL
from rostermart.warehouse.store import open_star


def payroll_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost, net pay, overtime, deductions and pay per employee by month and department."""
    measures = [
        pay.total_payroll_cost,
        pay.total_net_pay,
        pay.total_overtime_pay,
        pay.total_deductions,
        pay.avg_payroll_per_employee,
        pay.overtime_pct,
    ]
    return evaluate_measures(
        open_star(spark, data_dir),
        measures,
        ["month_start", "department_name"],
        keep_blank=True,
    )


def avg_salary_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare departments by annual pay per employee, weighting all grades equally."""
    measures = [pay.grades_paid, pay.avg_salary_by_grade]
    return evaluate_measures(
        open_star(spark, data_dir),
        measures,
        ["year", "department_name"],
        keep_blank=True,
    )


def salary_band_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each grade's annual pay per employee with its salary band midpoint, including yearly totals."""
    measures = [
        alias_measure("avg_salary", pay.avg_salary_by_grade),
        pay.band_midpoint,
        pay.salary_variance_pct,
    ]
    return measure_totals(
        open_star(spark, data_dir),
        measures,
        ["year", "grade_name"],
        totals=[["year"]],
        keep_blank=True,
    ).drop("is_total")


def payroll_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's monthly payroll cost with the same month a year earlier."""
    yoy_costs = compare_periods(
        open_star(spark, data_dir),
        pay.total_payroll_cost,
        YEAR_OVER_YEAR,
        by=["department_name"],
    )
    return yoy_costs.withColumn("yoy_change", col("yoy_change").cast(MONEY_TOTAL))


def payroll_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the payroll cost of each department and grade with the previous calendar month."""
    mom_costs = compare_periods(
        open_star(spark, data_dir),
        pay.total_payroll_cost,
        MONTH_OVER_MONTH,
        by=["department_name", "grade_name"],
    )
    return mom_costs.withColumn("mom_change", col("mom_change").cast(MONEY_TOTAL))


def fiscal_payroll_to_date(
    spark: SparkSession, data_dir: str, fiscal_start_month: int = 4
) -> DataFrame:
    """Compute each department's fiscal year-to-date payroll cost by month."""
    fiscal_months = build_calendar(
        spark, fiscal_start_month=fiscal_start_month
    ).selectExpr(
        "full_date AS month_start",
        f"make_date(fiscal_year, {fiscal_start_month}, 1) AS fiscal_year_start",
        "fiscal_quarter",
    )
    monthly_costs = evaluate_measures(
        open_star(spark, data_dir),
        [alias_measure("payroll_cost", pay.total_payroll_cost)],
        ["month_start", "department_name"],
        keep_blank=True,
    )
    ytd_window = Window.partitionBy("department_name", "fiscal_year_start").orderBy(
        "month_start"
    )
    return monthly_costs.join(broadcast(fiscal_months), "month_start").select(
        "month_start",
        "department_name",
        "fiscal_year_start",
        "fiscal_quarter",
        "payroll_cost",
        F.sum("payroll_cost")
        .over(ytd_window)
        .cast(MONEY_TOTAL)
        .alias("fiscal_ytd_cost"),
    )


def payroll_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual cost by department and grade as a share of the overall and department totals."""
    costs = evaluate_measures(
        open_star(spark, data_dir),
        [pay.total_payroll_cost],
        ["year", "department_name", "grade_name"],
        keep_blank=True,
    )
    costs = percent_of_total(costs, "total_payroll_cost", "share_of_year", ["year"])
    return percent_of_total(
        costs, "total_payroll_cost", "share_of_department", ["year", "department_name"]
    )
