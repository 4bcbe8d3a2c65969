"""Attrition and exit reason reports. `data_dir` may be an extracts directory or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from rostermart.measures import headcount
from rostermart.measures.comparisons import MONTH_OVER_MONTH, current_period
from rostermart.measures.evaluation import evaluate_measures, alias_measure
from rostermart.operators.distribution import percent_of_total, rank_by
from rostermart.settings import REPORT_YEAR, Settings
from rostermart.sources.scratch import materialize
from rostermart.warehouse.store import open_star

_ATTRITION_MEASURES = (headcount.attrition_count, headcount.employee_count)


def rolling_12m_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 12-month terminations, average headcount and attrition rate by department."""
    measures = [
        headcount.avg_active_headcount_12m,
        headcount.terminations_12m,
        headcount.attrition_rate_12m_pct,
    ]
    df = evaluate_measures(
        open_star(spark, data_dir),
        measures,
        ["month_end", "department_name"],
        keep_blank=True,
    )
    return df.withColumnRenamed("month_end", "period_end")


def rolling_attrition_month_over_month(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the month-over-month change in each department's rolling 12-month attrition rate."""
    return evaluate_measures(
        open_star(spark, data_dir, Settings.for_years(year)),
        [
            comparison(headcount.attrition_rate_12m_pct)
            for comparison in MONTH_OVER_MONTH
        ],
        ["month_end", "department_name"],
        {"year": year},
        keep_blank=True,
    ).withColumnRenamed("month_end", "period_end")


def ytd_terminations(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count month-to-date and year-to-date terminations by month end, department and grade."""
    return evaluate_measures(
        open_star(spark, data_dir, Settings.for_years(year)),
        [
            alias_measure(
                "terminations_mtd", current_period(headcount.terminations_mtd)
            ),
            headcount.terminations_ytd,
        ],
        ["month_end", "department_name", "grade_name"],
        {"year": year},
        keep_blank=True,
    ).withColumnRenamed("month_end", "snapshot_date")


def attrition_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leavers by attrition category, ordered by funnel stage."""
    df = evaluate_measures(
        open_star(spark, data_dir),
        _ATTRITION_MEASURES,
        ["attrition_category", "attrition_category_sort"],
        {"attrition_category": lambda category: category.isNotNull()},
    )
    return df.withColumnRenamed("attrition_category_sort", "stage").orderBy("stage")


def exit_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw exit reasons by frequency."""
    reasons = evaluate_measures(
        open_star(spark, data_dir),
        _ATTRITION_MEASURES,
        ["exit_reason"],
        {"exit_reason": lambda reason: reason.isNotNull()},
    )
    reasons = materialize(reasons, "reasons")
    return rank_by(
        percent_of_total(reasons, "attrition_count", "share"),
        "attrition_count",
        "reason_rank",
    )
