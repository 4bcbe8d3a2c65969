"""Headcount and payroll cost projections based on recent trends."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    explode,
    expr,
    lit,
    month,
    regr_intercept,
    regr_slope,
)

from rostermart.functions.dates import in_years
from rostermart.functions.records import gross_pay
from rostermart.operators.distribution import percent_of_total
from rostermart.operators.joins import union_by_name
from rostermart.operators.latest import get_current_payments
from rostermart.operators.outcomes import value_as_of
from rostermart.settings import REPORT_YEAR
from rostermart.sources.extracts import Extracts
from rostermart.sources.scratch import materialize


def grade_mix_projection(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, years_ahead: int = 5
) -> DataFrame:
    """Project headcount by grade from one year's grade transition and exit rates, assuming no new hires."""
    transitions = materialize(
        Extracts(spark, data_dir)
        .employees.groupBy("employee_id")
        .agg(
            value_as_of("job_grade", date(year - 1, 12, 31)).alias("origin"),
            value_as_of("job_grade", date(year, 12, 31)).alias("target"),
        )
        .groupBy("origin", "target")
        .agg(count("*").alias("people")),
        "moves",
    )
    rates = percent_of_total(
        transitions.where("origin IS NOT NULL"), "people", "rate", ["origin"]
    ).drop("people")
    projections = [
        _sum_headcount_by_grade(transitions, "target, double(people), origin, 0D")
    ]
    # Grades without transition rates retain their headcount. Grades with no employees left keep a row with 0.
    stack_args = "if(origin IS NULL, job_grade, target), expected_headcount * coalesce(rate, 1), job_grade, 0D"
    for _ in range(years_ahead):
        projections.append(
            _sum_headcount_by_grade(
                projections[-1].join(rates, expr("job_grade = origin"), "left"),
                stack_args,
            )
        )
    return union_by_name(
        projection.selectExpr(
            "job_grade", f"{year_offset} AS years_ahead", "expected_headcount"
        )
        for year_offset, projection in enumerate(projections)
    )


def payroll_cost_forecast(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    months_ahead: int = 6,
    min_months: int = 6,
) -> DataFrame:
    """Forecast monthly cost by department and grade using linear regression on two years of history.

    Months without payments are treated as missing, not 0. Groups with no payments in the final
    month get no forecast.
    """
    month_offset = (F.year("pay_date") - year - 1) * 12 + month("pay_date") - 1
    return (
        get_current_payments(Extracts(spark, data_dir).payroll)
        .where(in_years("pay_date", year - 1, year))
        .select(
            "department",
            "job_grade",
            month_offset.alias("month_no"),
            gross_pay().alias("gross"),
        )
        .dropna()
        .groupBy("department", "job_grade", "month_no")
        .agg(F.sum("gross").alias("cost"))
        .groupBy("department", "job_grade")
        .agg(
            count("*").alias("months_used"),
            bool_or(col("month_no") == -1).alias("is_still_paid"),
            regr_slope("cost", "month_no").alias("slope"),
            regr_intercept("cost", "month_no").alias("next_january"),
        )
        .where(col("is_still_paid") & (col("months_used") >= min_months))
        .withColumn("month_no", explode(lit(list(range(months_ahead)))))
        .select(
            "department",
            "job_grade",
            add_months(lit(date(year + 1, 1, 1)), "month_no").alias("month_start"),
            "months_used",
            expr("next_january + slope * month_no AS forecast_cost"),
        )
    )


def _sum_headcount_by_grade(df: DataFrame, stack_args: str) -> DataFrame:
    """Unpivot two (grade, headcount) pairs per row and sum by grade, dropping null grades (exits)."""
    unpivoted = df.selectExpr(f"stack(2, {stack_args}) AS (job_grade, people)").where(
        "job_grade IS NOT NULL"
    )
    return unpivoted.groupBy("job_grade").agg(
        F.sum("people").alias("expected_headcount")
    )
