"""Previews of the transformations that fact loads apply to staged rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rostermart.functions.dates import date_key
from rostermart.functions.records import gross_pay
from rostermart.operators.calendar import apply_holidays, build_calendar
from rostermart.operators.dimensions import build_employee_versions, grade_members
from rostermart.operators.facts import (
    add_attendance_flags,
    add_lifecycle_flags,
    add_payroll_amounts,
)
from rostermart.operators.joins import (
    Bounds,
    asof_join,
    expand_month_ends,
    lookup_surrogate_keys,
)
from rostermart.operators.latest import get_current_employees
from rostermart.operators.skew import materialize_if_large
from rostermart.schemas import FACT_PAYROLL, MONEY_TOTAL
from rostermart.settings import DEFAULT_SETTINGS, REPORT_DATE
from rostermart.sources.extracts import Extracts
from rostermart.warehouse.store import open_star


def payment_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures that would be stored for each staged payment."""
    amount_cols = (
        "base_pay",
        "bonus",
        "overtime_pay",
        "deductions",
        "gross_pay",
        "net_pay",
    )
    return add_payroll_amounts(Extracts(spark, data_dir).payroll).select(
        "payroll_id", "load_date", *amount_cols
    )


def flags_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived flags and row count for each attendance code."""
    attendance = add_attendance_flags(Extracts(spark, data_dir).attendance)
    return attendance.groupBy(
        "attendance_code", "is_absent", "is_late", "leave_type"
    ).agg(count("*").alias("records"))


def records_by_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attendance rows by date key, including rows with missing or implausible dates."""
    attendance = Extracts(spark, data_dir).attendance
    return attendance.groupBy(date_key("attendance_date").alias("date_sk")).agg(
        count("*").alias("records")
    )


def employee_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected month-end snapshot dates for each employee."""
    hires = get_current_employees(Extracts(spark, data_dir).employees).select(
        "employee_id", "hire_date"
    )
    settings = DEFAULT_SETTINGS
    return expand_month_ends(
        hires, "hire_date", settings.first_snapshot_month, settings.snapshot_months
    )


def year_end_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifecycle flags and tenure for each employee's year-end snapshot."""
    employees = get_current_employees(Extracts(spark, data_dir).employees).where(
        col("hire_date") <= REPORT_DATE
    )
    snapshot = add_lifecycle_flags(
        employees.withColumn("snapshot_date", lit(REPORT_DATE))
    )
    return snapshot.select(
        "employee_id", "is_active", "is_new_hire", "is_termination", "tenure_days"
    )


def payments_with_grade_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each payment's grade level, dropping payments whose grade is not in any employee extract."""
    extracts = Extracts(spark, data_dir)
    payments = extracts.payroll.selectExpr(
        "payroll_id", "load_date", "job_grade AS job_grade_id"
    )
    return lookup_surrogate_keys(
        payments,
        materialize_if_large(grade_members(extracts.employees)),
        "job_grade_id",
        "grade_level",
    )


def payments_with_versions(
    spark: SparkSession, data_dir: str, bounds: Bounds = "half_open"
) -> DataFrame:
    """Return each payment with the employee's manager and region as of the pay date."""
    extracts = Extracts(spark, data_dir)
    payments = extracts.payroll.select("payroll_id", "employee_id", "pay_date")
    version_cols = ["effective_start_date", "manager_id", "location"]
    return asof_join(
        payments,
        build_employee_versions(extracts.employees),
        "employee_id",
        "pay_date",
        version_cols,
        bounds,
    )


def flat_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the payroll fact for export, with one attribute from each of its four dimensions."""
    attributes = ["full_date", "department_name", "grade_level", "location"]
    return (
        open_star(spark, data_dir)
        .join(FACT_PAYROLL, attributes)
        .select(*attributes, "base_pay", "net_pay")
    )


def pay_days(
    spark: SparkSession, data_dir: str, fiscal_start_month: int = 4
) -> DataFrame:
    """Return the fiscal period, payment count and total gross pay for each pay date."""
    daily_pay = Extracts(spark, data_dir).payroll.groupBy(
        col("pay_date").alias("full_date")
    )
    daily_pay = daily_pay.agg(
        count("*").alias("payments"),
        F.sum(gross_pay()).cast(MONEY_TOTAL).alias("gross_pay"),
    )
    calendar = build_calendar(spark, fiscal_start_month=fiscal_start_month)
    return calendar.select(
        "full_date", "day_of_week", "fiscal_year", "fiscal_quarter"
    ).join(daily_pay, "full_date")


def holiday_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and total hours worked for each holiday with attendance records."""
    extracts = Extracts(spark, data_dir)
    daily_attendance = extracts.attendance.groupBy(
        col("attendance_date").alias("full_date")
    )
    daily_attendance = daily_attendance.agg(
        count("*").alias("records"), F.sum("hours_worked").alias("total_hours")
    )
    holidays = apply_holidays(build_calendar(spark), extracts.holidays).where(
        "is_holiday"
    )
    return holidays.select(
        "full_date", "holiday_name", "is_holiday_us", "is_holiday_uk"
    ).join(daily_attendance, "full_date")
