"""Derive the employee, department and grade dimensions from employee extracts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from rostermart.functions.people import (
    age_band,
    attrition_category,
    attrition_category_sort,
    grade_level,
)
from rostermart.operators.history import Scd2Config, detect_changes, build_versions
from rostermart.operators.joins import new_members, update_from
from rostermart.operators.keys import assign_surrogate_keys
from rostermart.schemas import Dimension

EMPLOYEE_SCD2_CONFIG = Scd2Config(
    surrogate_key="employee_sk",
    natural_key="employee_id",
    tracked=("department_id", "job_grade_id", "manager_id", "location"),
)

BAND_COLUMNS = ("salary_band_min", "salary_band_max")


def conform_employees(extracts: DataFrame) -> DataFrame:
    """Select and rename extract columns to match the dimension. The region becomes `location`."""
    return extracts.selectExpr(
        "employee_id",
        "first_name",
        "last_name",
        "department AS department_id",
        "job_grade AS job_grade_id",
        "manager_id",
        "region_name AS location",
        "load_date",
    )


def build_employee_versions(extracts: DataFrame, backdate: bool = True) -> DataFrame:
    """Build the full SCD Type 2 history from the extracts, without surrogate keys."""
    changes_df = detect_changes(None, conform_employees(extracts), EMPLOYEE_SCD2_CONFIG)
    return build_versions(changes_df, EMPLOYEE_SCD2_CONFIG, backdate)


def employee_profile(age_as_of: date) -> dict[str, Column]:
    """Return the SCD Type 1 attributes as column expressions over an extract row."""
    category = attrition_category("exit_reason")
    return {
        "gender": col("gender"),
        "ethnicity": col("ethnicity"),
        "date_of_birth": col("date_of_birth"),
        "exit_reason": col("exit_reason"),
        "age_band": age_band("date_of_birth", age_as_of),
        "attrition_category": category,
        "attrition_category_sort": attrition_category_sort(category),
        "attrition_risk_score": col("attrition_risk_score"),
        "base_salary": col("base_salary_usd"),
    }


def backfill_employee_attributes(
    versions_df: DataFrame, roster_df: DataFrame, age_as_of: date
) -> DataFrame:
    """Overwrite the SCD Type 1 attributes on every version from `roster_df` (one row per employee)."""
    return update_from(
        versions_df, roster_df, "employee_id", employee_profile(age_as_of)
    )


def department_members(extracts: DataFrame) -> DataFrame:
    """Return one row per department. The source has no division or unique cost centre, so both are null."""
    return (
        extracts.select("department")
        .dropna()
        .distinct()
        .selectExpr(
            "department AS department_id",
            "department AS department_name",
            "CAST(NULL AS string) AS division",
            "CAST(NULL AS string) AS cost_center",
        )
    )


def observed_salary_bands(extracts: DataFrame) -> DataFrame:
    """Return the minimum and maximum salary per grade and extract, including terminated employees."""
    return (
        extracts.where("job_grade IS NOT NULL")
        .groupBy(col("job_grade").alias("job_grade_id"), "load_date")
        .agg(
            F.min("base_salary_usd").alias("salary_band_min"),
            F.max("base_salary_usd").alias("salary_band_max"),
        )
    )


def grade_members(extracts: DataFrame) -> DataFrame:
    """Return one row per grade, with the salary band from the earliest extract that contains it."""
    return (
        observed_salary_bands(extracts)
        .groupBy("job_grade_id")
        .agg(
            *(
                min_by(band_col, "load_date").alias(band_col)
                for band_col in BAND_COLUMNS
            )
        )
        .select(
            "job_grade_id",
            col("job_grade_id").alias("grade_name"),
            grade_level("job_grade_id").alias("grade_level"),
            *BAND_COLUMNS,
        )
    )


def find_new_members(
    members_df: DataFrame, existing_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the members missing from `existing_df`, with newly assigned surrogate keys."""
    new_members_df = new_members(members_df, existing_df, dimension.natural_key)
    return assign_surrogate_keys(
        new_members_df, existing_df, dimension.key, [dimension.natural_key]
    )


def with_bands_of(grades_df: DataFrame, extract_df: DataFrame) -> DataFrame:
    """Update salary bands from a single extract. Grades missing from the extract are unchanged."""
    assignments = {band_col: band_col for band_col in BAND_COLUMNS}
    return update_from(
        grades_df, observed_salary_bands(extract_df), "job_grade_id", assignments
    )
