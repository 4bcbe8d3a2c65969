"""Headcount movement, retention and tenure reports, computed from the employee extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    product,
    sequence,
    trunc,
    when,
)

from rostermart.functions.arithmetic import safe_divide
from rostermart.functions.dates import in_years
from rostermart.functions.people import is_employed_on, has_valid_employment_dates
from rostermart.functions.text import null_to_empty
from rostermart.operators.dimensions import build_employee_versions
from rostermart.operators.joins import asof_join, expand_month_ends
from rostermart.operators.latest import get_current_employees
from rostermart.schemas import CALENDAR_START
from rostermart.settings import REPORT_DATE, REPORT_YEAR
from rostermart.sources.extracts import Extracts


def headcount_bridge(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Break down each department's monthly headcount change into joiners, leavers and transfers."""
    employees = Extracts(spark, data_dir).employees
    employee_months = expand_month_ends(
        get_current_employees(employees), "hire_date", date(year - 1, 12, 1), 13, "day"
    )
    assignments = asof_join(
        employee_months.where(is_employed_on(col("day"))),
        build_employee_versions(employees),
        "employee_id",
        "day",
        ["department_id"],
        skewed=False,
    ).withColumn("department", null_to_empty("department_id"))

    # Employment is a single continuous interval, so adjacent rows are consecutive month ends.
    window = Window.partitionBy("employee_id").orderBy("day")
    month_end_counts = (
        assignments.withColumns(
            {
                "before": lag("department").over(window),
                "after": lead("department").over(window),
            }
        )
        .groupBy("day", "department")
        .agg(
            expr("count(*) AS employed"),
            expr("count_if(before IS NULL) AS joiners"),
            expr("count_if(before != department) AS transfers_in"),
            expr("count_if(after IS NULL) AS leavers"),
            expr("count_if(after != department) AS transfers_out"),
        )
    )
    # Each month end yields two rows: closing headcount for that month and opening headcount for the next.
    metric_cols = (
        "opening",
        "joiners",
        "leavers",
        "transfers_in",
        "transfers_out",
        "closing",
    )
    stack_expr = f"""stack(2,
        day, 0L, joiners, 0L, transfers_in, 0L, employed,
        last_day(day + 1), employed, 0L, leavers, 0L, transfers_out, 0L
    ) AS (month_end, {", ".join(metric_cols)})"""
    return (
        month_end_counts.selectExpr("department", stack_expr)
        .where(in_years("month_end", year))
        .groupBy("month_end", "department")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )


def daily_headcount(
    spark: SparkSession,
    data_dir: str,
    first_day: date = CALENDAR_START,
    last_day: date = REPORT_DATE,
) -> DataFrame:
    """Return daily headcount, hires and exits by department for a date range.

    Headcount is a running sum of hire and exit events, which avoids generating a row per employee per day.
    """
    roster = get_current_employees(Extracts(spark, data_dir).employees)
    events = (
        roster.where(has_valid_employment_dates() & col("department").isNotNull())
        .selectExpr(
            "department",
            "stack(2, hire_date, 1, 0, termination_date, 0, 1) AS (day, hires, exits)",
        )
        .where("day IS NOT NULL")
        .groupBy("department", "day")
        .agg(F.sum("hires").alias("hires"), F.sum("exits").alias("exits"))
    )
    # Forward-fill headcount until the next event date. The first interval also covers earlier days, with zero headcount.
    window = Window.partitionBy("department").orderBy("day")
    intervals = events.withColumns(
        {
            "employed": F.sum(col("hires") - col("exits")).over(window),
            "since": greatest(
                when(lag("day").over(window).isNotNull(), col("day")), lit(first_day)
            ),
            "until": least(lead("day").over(window) - 1, lit(last_day)),
        }
    )
    return (
        intervals.where("since <= until")
        .withColumn("full_date", explode(sequence("since", "until")))
        .selectExpr(
            "full_date",
            "department",
            "if(full_date < day, 0, employed) AS active_headcount",
            "if(full_date = day, hires, 0) AS hires",
            "if(full_date = day, exits, 0) AS exits",
        )
    )


def hire_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    months: tuple[int, ...] = (3, 6, 12, 24, 36),
) -> DataFrame:
    """Compute retention for each quarterly hire cohort at the given numbers of months after hire."""
    milestone_date = add_months("hire_date", "months_after")
    return (
        get_current_employees(Extracts(spark, data_dir).employees)
        .where(has_valid_employment_dates())
        .withColumn("months_after", explode(lit(list(months))))
        .where(milestone_date <= as_of)
        .groupBy(trunc("hire_date", "quarter").alias("cohort_start"), "months_after")
        .agg(
            count("*").alias("eligible"),
            count_if(is_employed_on(milestone_date)).alias("retained"),
        )
        .withColumn("retention_rate", safe_divide("retained", "eligible"))
    )


def tenure_survival(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of employee tenure for each department."""
    durations = (
        get_current_employees(Extracts(spark, data_dir).employees)
        .where(has_valid_employment_dates() & (col("hire_date") <= as_of))
        .groupBy(
            "department",
            datediff(least("termination_date", lit(as_of)), "hire_date").alias(
                "tenure_days"
            ),
        )
        .agg(
            count("*").alias("ending"),
            count_if(col("termination_date") <= as_of).alias("exits"),
        )
    )
    window = Window.partitionBy("department")
    conditional_survival = 1 - col("exits") / col("at_risk")
    return (
        durations.withColumn(
            "at_risk", F.sum("ending").over(window.orderBy(desc("tenure_days")))
        )
        .where("exits > 0")
        .withColumn(
            "survival",
            product(conditional_survival).over(window.orderBy("tenure_days")),
        )
        .select("department", "tenure_days", "at_risk", "exits", "survival")
    )
