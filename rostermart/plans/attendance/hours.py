"""Reports on hours worked, labour cost and employee id skew in attendance data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, last_day, trunc, unix_date

from rostermart.functions.arithmetic import safe_divide
from rostermart.functions.dates import in_calendar, month_start
from rostermart.functions.records import gross_pay, has_valid_hours
from rostermart.functions.text import null_to_empty
from rostermart.operators.dimensions import build_employee_versions
from rostermart.operators.joins import asof_join
from rostermart.operators.latest import get_current_attendance, get_current_payments
from rostermart.operators.skew import find_frequent_values
from rostermart.schemas import HOURS_TOTAL, MONEY_TOTAL
from rostermart.sources.extracts import Extracts


def rolling_weekly_hours(
    spark: SparkSession, data_dir: str, weeks: int = 17
) -> DataFrame:
    """Compute each employee's weekly hours and their rolling average, to detect sustained overwork."""
    rolling_window = (
        Window.partitionBy("employee_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * (weeks - 1), 0)
    )
    return (
        _get_plausible_attendance(Extracts(spark, data_dir))
        .groupBy("employee_id", trunc("attendance_date", "week").alias("week_start"))
        .agg(F.sum("hours_worked").alias("week_hours"))
        .withColumns(
            {
                "weeks_recorded": count("*").over(rolling_window),
                "avg_weekly_hours": avg(col("week_hours").cast("double")).over(
                    rolling_window
                ),
            }
        )
    )


def labour_cost_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per hour by month and department, using only employee-months with both pay and hours."""
    extracts = Extracts(spark, data_dir)
    payments = (
        get_current_payments(extracts.payroll)
        .where(in_calendar("pay_date"))
        .select(
            "employee_id",
            last_day("pay_date").alias("month_end"),
            gross_pay().alias("pay"),
        )
    )
    hours = _get_plausible_attendance(extracts).select(
        "employee_id", last_day("attendance_date").alias("month_end"), "hours_worked"
    )
    monthly_totals = (
        payments.unionByName(hours, allowMissingColumns=True)
        .groupBy("employee_id", "month_end")
        .agg(F.sum("pay").alias("pay"), F.sum("hours_worked").alias("hours"))
        .dropna()
    )
    versions = build_employee_versions(extracts.employees)
    return (
        asof_join(
            monthly_totals,
            versions,
            "employee_id",
            "month_end",
            ["department_id"],
            skewed=False,
        )
        .groupBy(
            month_start("month_end").alias("month_start"),
            null_to_empty("department_id").alias("department"),
        )
        .agg(
            count("*").alias("employee_count"),
            F.sum("pay").cast(MONEY_TOTAL).alias("total_pay"),
            F.sum("hours").cast(HOURS_TOTAL).alias("total_hours"),
        )
        .withColumn("cost_per_hour", safe_divide("total_pay", "total_hours"))
    )


def frequent_attendance_ids(
    spark: SparkSession, data_dir: str, min_share: float = 0.0075
) -> DataFrame:
    """Find employee ids with a disproportionate share of attendance rows (hot keys), such as shared ids."""
    records = Extracts(spark, data_dir).attendance.where("employee_id IS NOT NULL")
    return find_frequent_values(records, "employee_id", min_share).withColumnRenamed(
        "value_rows", "approx_rows"
    )


def _get_plausible_attendance(extracts: Extracts) -> DataFrame:
    records = get_current_attendance(extracts.attendance).where(
        "employee_id IS NOT NULL"
    )
    return records.where(in_calendar("attendance_date") & has_valid_hours())
