"""Reports on employee movement between departments, grades and managers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lead,
)

from rostermart.functions.arithmetic import safe_divide
from rostermart.functions.people import parse_grade_level
from rostermart.functions.text import text_differs
from rostermart.operators.dimensions import build_employee_versions
from rostermart.operators.joins import lookup_join, is_effective_on
from rostermart.operators.latest import (
    max_load_date,
    get_active_employees,
    with_previous_values,
)
from rostermart.operators.outcomes import value_as_of
from rostermart.operators.skew import materialize_if_large
from rostermart.settings import REPORT_YEAR
from rostermart.sources.extracts import Extracts

TRACKED_ATTRIBUTES = ("department", "job_grade", "manager_id", "region_name")


def employee_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each change to a tracked attribute between extracts, with its old and new value."""
    stack_args = ", ".join(
        f"'{name}', previous.{name}, {name}" for name in TRACKED_ATTRIBUTES
    )
    return (
        with_previous_values(
            Extracts(spark, data_dir).employees, "employee_id", TRACKED_ATTRIBUTES
        )
        .where("previous IS NOT NULL")
        .selectExpr(
            "employee_id",
            "load_date",
            f"stack({len(TRACKED_ATTRIBUTES)}, {stack_args}) AS (attribute_name, old_value, new_value)",
        )
        .where(text_differs("old_value", "new_value"))
    )


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transfers between each pair of departments per year."""
    employees_with_department = Extracts(spark, data_dir).employees.where(
        "department != ''"
    )
    return (
        with_previous_values(
            employees_with_department, "employee_id", ["department", "job_grade"]
        )
        .where("previous.department != department")
        .groupBy(
            F.year("load_date").alias("year"),
            col("previous.department").alias("from_department"),
            col("department").alias("to_department"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("employee_id").alias("employees"),
            count_if(text_differs("previous.job_grade", "job_grade")).alias(
                "with_grade_change"
            ),
        )
    )


def time_in_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period an employee spent in a grade, its duration and whether it ended in promotion."""
    employees = Extracts(spark, data_dir).employees
    employee_window = Window.partitionBy("employee_id").orderBy("load_date")
    return (
        with_previous_values(
            employees.where("job_grade != ''"), "employee_id", ["job_grade"]
        )
        .where("previous.job_grade IS DISTINCT FROM job_grade")
        .select(
            "employee_id",
            col("load_date").alias("start_date"),
            "job_grade",
            lead("load_date").over(employee_window).alias("end_date"),
            lead("job_grade").over(employee_window).alias("next_grade"),
        )
        .withColumns(
            {
                "days_in_grade": datediff(
                    coalesce("end_date", max_load_date(employees)), "start_date"
                ),
                "is_promotion": parse_grade_level("next_grade")
                > parse_grade_level("job_grade"),
            }
        )
    )


def promotion_rates(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute promotion rates by starting grade and gender for employees active at both the start and end of `year`."""
    prior_year_end = date(year - 1, 12, 31)
    year_end = date(year, 12, 31)
    return (
        Extracts(spark, data_dir)
        .employees.groupBy("employee_id")
        .agg(
            value_as_of("job_grade", prior_year_end).alias("job_grade"),
            value_as_of("job_grade", year_end).alias("final_grade"),
            value_as_of("gender", year_end).alias("gender"),
        )
        .withColumn(
            "is_promoted",
            parse_grade_level("final_grade") > parse_grade_level("job_grade"),
        )
        .where("is_promoted IS NOT NULL")
        .groupBy("job_grade", "gender")
        .agg(count("*").alias("eligible"), count_if("is_promoted").alias("promoted"))
        .withColumn("promotion_rate", safe_divide("promoted", "eligible"))
    )


def roster_as_of(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 6, 30)
) -> DataFrame:
    """Return the point-in-time roster for `as_of`, with each manager's department and grade on that date."""
    employees = Extracts(spark, data_dir).employees
    versions = materialize_if_large(
        build_employee_versions(employees)
        .where(is_effective_on(as_of))
        .selectExpr(
            "employee_id",
            "effective_start_date AS version_start",
            "department_id AS department",
            "job_grade_id AS job_grade",
            "manager_id",
            "location AS region_name",
        )
    )
    managers = versions.selectExpr(
        "employee_id AS manager_id",
        "department AS manager_department",
        "job_grade AS manager_grade",
    )
    active_ids = get_active_employees(employees, as_of).select("employee_id")
    return lookup_join(versions, managers, "manager_id", "left").join(
        active_ids, "employee_id", "left_semi"
    )
