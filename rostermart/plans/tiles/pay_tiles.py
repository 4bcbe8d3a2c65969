"""Dashboard tiles for payroll and pay equity."""

from pyspark.sql import DataFrame, SparkSession

from rostermart.measures import pay
from rostermart.measures.evaluation import evaluate_measures, measure_totals
from rostermart.operators.distribution import percent_of_total
from rostermart.sources.scratch import materialize
from rostermart.warehouse.store import open_star


def monthly_cost_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross pay by month and employee region as of the pay date."""
    return evaluate_measures(
        open_star(spark, data_dir),
        [pay.total_payroll_cost],
        ["month_start", "location"],
    )


def quarterly_net_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net pay by quarter and department."""
    return evaluate_measures(
        open_star(spark, data_dir),
        [pay.total_net_pay],
        ["quarter_start", "department_name"],
    )


def yearly_overtime_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overtime pay by year and grade level."""
    return evaluate_measures(
        open_star(spark, data_dir), [pay.total_overtime_pay], ["year", "grade_level"]
    )


def deductions_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time deductions by department, regardless of pay date."""
    return evaluate_measures(
        open_star(spark, data_dir), [pay.total_deductions], ["department_name"]
    )


def yearly_pay_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average gross pay per paid employee version, by year and gender."""
    return evaluate_measures(
        open_star(spark, data_dir), [pay.avg_payroll_per_employee], ["year", "gender"]
    )


def overtime_share_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overtime as a fraction of gross pay, by year and grade."""
    return evaluate_measures(
        open_star(spark, data_dir), [pay.overtime_pct], ["year", "grade_name"]
    )


def band_variance_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's yearly pay with the average midpoint of all salary bands."""
    return evaluate_measures(
        open_star(spark, data_dir),
        [pay.salary_variance_pct],
        ["year", "department_name"],
    )


def pay_gap_of_women_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare women's average base salary with the overall average in the same region."""
    star = open_star(spark, data_dir)
    return evaluate_measures(
        star, [pay.pay_equity_gap_pct], ["location"], {"gender": "Female"}
    )


def people_paid_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct employees paid by year and grade. Yearly totals count a promoted employee once."""
    measures = [pay.employees_paid, pay.total_payroll_cost]
    star = open_star(spark, data_dir)
    return measure_totals(
        star,
        measures,
        ["year", "grade_name"],
        totals=[["year"]],
        identity="employee_id",
    )


def overtime_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's share of total overtime pay."""
    overtime = evaluate_measures(
        open_star(spark, data_dir), [pay.total_overtime_pay], ["department_name"]
    )
    return percent_of_total(
        materialize(overtime, "overtime"), "total_overtime_pay", "share"
    )
