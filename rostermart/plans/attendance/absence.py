"""Employee absence and missing attendance reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
)

from rostermart.functions.bitsets import bit_set, has_bit
from rostermart.functions.dates import in_years
from rostermart.functions.records import ABSENT, has_attendance_code
from rostermart.measures import attendance
from rostermart.measures.evaluation import evaluate_measures
from rostermart.operators.calendar import apply_holidays, build_calendar
from rostermart.operators.latest import get_current_attendance, get_current_employees
from rostermart.operators.spells import find_spells
from rostermart.settings import REPORT_YEAR
from rostermart.sources.extracts import Extracts
from rostermart.warehouse.store import open_star


def absence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise hours, absence and leave by month, department and day type."""
    measures = [
        attendance.record_count,
        attendance.absent_count,
        attendance.leave_count,
        attendance.total_hours,
        attendance.absence_rate,
    ]
    return evaluate_measures(
        open_star(spark, data_dir),
        measures,
        ["month_start", "department_name", "day_type"],
    )


def absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each employee's absent days into absence spells. Only a recorded day at work ends a spell."""
    records = get_current_attendance(Extracts(spark, data_dir).attendance).dropna(
        subset=["employee_id", "attendance_date"]
    )
    return find_spells(
        records, "employee_id", "attendance_date", has_attendance_code(ABSENT)
    ).withColumnRenamed("days", "absent_days")


def absence_disruption_scores(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute each absentee's annual Bradford factor (spells squared times days), which emphasises frequent absences."""
    records = get_current_attendance(Extracts(spark, data_dir).attendance)
    records = records.where(
        col("employee_id").isNotNull() & in_years("attendance_date", year)
    )
    return (
        find_spells(
            records, "employee_id", "attendance_date", has_attendance_code(ABSENT)
        )
        .groupBy("employee_id")
        .agg(count("*").alias("spell_count"), F.sum("days").alias("absent_days"))
        .withColumn("score", expr("spell_count * spell_count * absent_days"))
    )


def missing_attendance_days(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Find working days with no attendance record, for employees with at least one record in the year.

    Each employee's recorded days are encoded as a bitset, which avoids shuffling the exploded expected days.
    """
    extracts = Extracts(spark, data_dir)
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    attendance_bitsets = (
        get_current_attendance(extracts.attendance)
        .where(in_years("attendance_date", year))
        .withColumn("day_no", datediff("attendance_date", lit(year_start)))
        .groupBy("employee_id")
        .agg(bit_set("day_no", 366).alias("recorded"))
    )
    working_days = (
        apply_holidays(build_calendar(spark, year_start, year_end), extracts.holidays)
        .where("NOT is_weekend AND NOT is_holiday")
        .select(
            datediff("full_date", lit(year_start)).alias("day_no"),
            col("full_date").alias("missing_date"),
        )
    )
    employment_ranges = (
        get_current_employees(extracts.employees)
        .where("hire_date IS NOT NULL")
        .select(
            "employee_id",
            datediff(greatest("hire_date", lit(year_start)), lit(year_start)).alias(
                "since"
            ),
            datediff(
                least(date_sub("termination_date", 1), lit(year_end)), lit(year_start)
            ).alias("until"),
        )
        .where("since <= until")
    )
    return (
        employment_ranges.join(attendance_bitsets, "employee_id")
        .withColumn("day_no", explode(sequence("since", "until")))
        .where(~has_bit("recorded", col("day_no")))
        .join(broadcast(working_days), "day_no")
        .select("employee_id", "missing_date")
    )
