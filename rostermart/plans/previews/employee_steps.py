"""Previews of the transformations that dimension loads apply to employee attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rostermart.functions.people import (
    age_band,
    attrition_category,
    attrition_category_sort,
    grade_level,
)
from rostermart.operators.dimensions import (
    backfill_employee_attributes,
    conform_employees,
    build_employee_versions,
)
from rostermart.operators.latest import get_current_employees
from rostermart.settings import DEFAULT_SETTINGS
from rostermart.sources.extracts import Extracts


def conformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all extract rows conformed to the employee dimension's column names."""
    return conform_employees(Extracts(spark, data_dir).employees)


def profiled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SCD2 version with its tracked attributes and the employee's latest profile attributes."""
    employees = Extracts(spark, data_dir).employees
    current_employees = get_current_employees(employees)
    return backfill_employee_attributes(
        build_employee_versions(employees), current_employees, DEFAULT_SETTINGS.ages_on
    )


def grade_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed level and extract row count for each job grade."""
    grade_counts = (
        Extracts(spark, data_dir)
        .employees.groupBy("job_grade")
        .agg(count("*").alias("extract_rows"))
    )
    return grade_counts.withColumn("grade_level", grade_level("job_grade"))


def exit_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attrition category for each exit reason in use, to help identify unmapped reasons."""
    leavers = get_current_employees(Extracts(spark, data_dir).employees).where(
        "exit_reason IS NOT NULL"
    )
    reason_counts = leavers.groupBy("exit_reason").agg(count("*").alias("employees"))
    return reason_counts.withColumn(
        "attrition_category", attrition_category("exit_reason")
    )


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attrition funnel stage for each employee whose exit reason maps to a stage."""
    stage = attrition_category_sort(attrition_category("exit_reason"))
    employees = get_current_employees(Extracts(spark, data_dir).employees)
    return employees.select("employee_id", "exit_reason", stage.alias("stage")).where(
        "stage IS NOT NULL"
    )


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee count and the earliest and latest birth dates for each age band."""
    return (
        get_current_employees(Extracts(spark, data_dir).employees)
        .groupBy(age_band("date_of_birth", DEFAULT_SETTINGS.ages_on).alias("age_band"))
        .agg(
            count("*").alias("employees"),
            F.min("date_of_birth").alias("earliest_birth"),
            F.max("date_of_birth").alias("latest_birth"),
        )
    )
