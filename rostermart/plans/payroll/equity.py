"""Salary distribution and gender pay gap reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, exp, expr, lit, log, when

from rostermart.functions.arithmetic import safe_divide
from rostermart.measures import headcount, pay
from rostermart.measures.evaluation import (
    evaluate_measures,
    measure_totals,
    alias_measure,
)
from rostermart.operators.dimensions import BAND_COLUMNS, grade_members
from rostermart.operators.distribution import (
    cumulative_counts,
    exact_medians,
    histogram,
    percent_of_total,
)
from rostermart.operators.joins import lookup_join
from rostermart.operators.latest import get_active_employees
from rostermart.operators.regression import compute_cell_moments, compute_mean_residuals
from rostermart.operators.skew import materialize_if_large
from rostermart.schemas import MONEY
from rostermart.settings import REPORT_DATE
from rostermart.sources.extracts import Extracts
from rostermart.sources.scratch import materialize
from rostermart.warehouse.store import open_star

_GAP_MEASURES = (pay.group_avg_salary, pay.overall_avg_salary, pay.pay_equity_gap_pct)


def pay_equity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each gender's mean base salary with the overall mean."""
    measures = [
        alias_measure("version_count", headcount.attrition_count),
        *_GAP_MEASURES,
    ]
    gaps = measure_totals(
        open_star(spark, data_dir), measures, ["gender"], keep_blank=True
    )
    return gaps.fillna({"version_count": 0})


def pay_equity_flags(
    spark: SparkSession, data_dir: str, threshold: float = 0.05
) -> DataFrame:
    """Flag genders paid at least `threshold` above or below the mean for their department and grade."""
    gaps = evaluate_measures(
        open_star(spark, data_dir),
        _GAP_MEASURES,
        ["employee_department", "employee_grade", "gender"],
        {
            "gender": lambda gender: gender.isNotNull(),
            "base_salary": lambda salary: salary.isNotNull(),
        },
    )
    # Round so that a gap exactly at the threshold is flagged despite floating-point error.
    is_flagged = F.round(F.abs("pay_equity_gap_pct"), 12) >= threshold
    return gaps.withColumn(
        "is_flagged", is_flagged.eqNullSafe(True)
    ).withColumnsRenamed(
        {"employee_department": "department", "employee_grade": "job_grade"}
    )


def adjusted_pay_gap(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate the gender pay gap after controlling for grade, department, region and tenure.

    The log-salary regression excludes gender. An adjusted ratio of 1 means pay matches the prediction.
    """
    control_cols = ["job_grade", "department", "region_name"]
    employees = get_active_employees(Extracts(spark, data_dir).employees, as_of).where(
        "base_salary_usd > 0"
    )
    employees = employees.withColumns(
        {
            "tenure": datediff(lit(as_of), "hire_date"),
            "log_salary": log("base_salary_usd"),
        }
    )
    cell_moments = materialize(
        compute_cell_moments(
            employees, [*control_cols, "gender"], "tenure", "log_salary"
        ),
        "cells",
    )
    mean_log_salary = cell_moments.agg(safe_divide(F.sum("y"), F.sum("n"))).scalar()
    return compute_mean_residuals(cell_moments, control_cols, "gender").select(
        "gender",
        col("n").alias("employee_count"),
        exp(col("mean_y") - mean_log_salary).alias("raw_pay_ratio"),
        exp("mean_residual").alias("adjusted_pay_ratio"),
    )


def median_pay_gap(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute each country's gap between men's and women's median salary, as a fraction of the men's median.

    Medians are exact and, unlike means, robust to outliers such as mistyped salaries.
    """
    salaries = _get_salaries_by_country(spark, data_dir, as_of).where(
        "gender IN ('Male', 'Female')"
    )
    return (
        exact_medians(salaries, ["country", "gender"], "base_salary_usd")
        .withColumn("median", col("median").cast("decimal(13,3)"))
        .groupBy("country")
        .agg(
            expr("sum(if(gender = 'Male', rows_in_group, 0)) AS men"),
            expr("sum(if(gender = 'Female', rows_in_group, 0)) AS women"),
            expr("max(median) FILTER (WHERE gender = 'Male') AS median_of_men"),
            expr("max(median) FILTER (WHERE gender = 'Female') AS median_of_women"),
        )
        .withColumn(
            "median_gap",
            safe_divide(expr("median_of_men - median_of_women"), "median_of_men"),
        )
    )


def gender_pay_quartiles(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the gender mix of each country's salary quartiles, where quartile 1 is the lowest paid.

    Tied salaries are never split across quartiles. They are all assigned to the lowest one they span.
    """
    salaries = materialize_if_large(_get_salaries_by_country(spark, data_dir, as_of))
    join_keys = ["country", "base_salary_usd"]
    counts = (
        salaries.groupBy(*join_keys, "gender")
        .count()
        .join(cumulative_counts(salaries, ["country"], "base_salary_usd"), join_keys)
        .groupBy(
            "country",
            expr("int(4 * rows_below DIV rows_in_group) + 1 AS quartile"),
            "gender",
        )
        .agg(F.sum("count").alias("employee_count"))
    )
    return percent_of_total(
        counts, "employee_count", "share_of_quartile", ["country", "quartile"]
    )


def salary_histogram(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    bin_width: int = 10_000,
    bins: int = 30,
) -> DataFrame:
    """Count active employees in equal-width salary bins, plus underflow and overflow bins."""
    employees = get_active_employees(Extracts(spark, data_dir).employees, as_of)
    return histogram(employees, "base_salary_usd", 0, bin_width * bins, bins).select(
        "bin_no",
        col("lower_bound").cast(MONEY),
        col("upper_bound").cast(MONEY),
        col("row_count").alias("employee_count"),
    )


def salary_band_position(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each employee's compa-ratio, salary band position and salary percentile within their grade."""
    employees = Extracts(spark, data_dir).employees
    salaries = materialize_if_large(
        get_active_employees(employees, as_of)
        .selectExpr("employee_id", "job_grade", "base_salary_usd AS base_salary")
        .dropna()
    )
    bands = materialize_if_large(
        grade_members(employees).selectExpr("job_grade_id AS job_grade", *BAND_COLUMNS)
    )
    ranks = materialize_if_large(
        cumulative_counts(salaries, ["job_grade"], "base_salary")
    )
    salary, (band_min, band_max) = col("base_salary"), map(col, BAND_COLUMNS)
    position = (
        when(salary < band_min, "below")
        .when(salary <= band_max, "within")
        .when(salary > band_max, "above")
    )
    return lookup_join(
        lookup_join(salaries, bands, "job_grade", "left"),
        ranks,
        ["job_grade", "base_salary"],
    ).select(
        *salaries.columns,
        safe_divide(2 * salary, band_min + band_max).alias("compa_ratio"),
        position.alias("band_position"),
        safe_divide("rows_up_to", "rows_in_group").alias("peer_percentile"),
    )


def _get_salaries_by_country(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    employees = get_active_employees(Extracts(spark, data_dir).employees, as_of)
    return employees.where("base_salary_usd > 0 AND country IS NOT NULL").select(
        "country", "gender", "base_salary_usd"
    )
