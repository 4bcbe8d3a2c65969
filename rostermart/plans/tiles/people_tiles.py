"""Dashboard tiles for headcount, tenure and attrition."""

from pyspark.sql import DataFrame, SparkSession

from rostermart.functions.people import EXIT_CATEGORIES
from rostermart.measures import headcount
from rostermart.measures.evaluation import evaluate_measures
from rostermart.operators.distribution import histogram
from rostermart.schemas import DIM_EMPLOYEE
from rostermart.settings import REPORT_YEAR, Settings
from rostermart.warehouse.store import open_star

_CATEGORISED_EXIT_SLICERS = {"attrition_category": tuple(EXIT_CATEGORIES)}


def yearly_headcount_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employee versions active at any month end, by year and department."""
    return evaluate_measures(
        open_star(spark, data_dir),
        [headcount.active_headcount],
        ["year", "department_name"],
    )


def monthly_hires_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new hires still active at month end, by month and grade."""
    return evaluate_measures(
        open_star(spark, data_dir),
        [headcount.new_hires_mtd],
        ["month_start", "grade_name"],
    )


def monthly_exits_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exits by month and the employee's region at the time."""
    return evaluate_measures(
        open_star(spark, data_dir),
        [headcount.terminations_mtd],
        ["month_start", "location"],
    )


def tenure_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average tenure of active employees in years, by month and grade."""
    star = open_star(spark, data_dir)
    return evaluate_measures(
        star, [headcount.avg_tenure_years], ["month_start", "grade_name"]
    )


def quarterly_net_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net headcount change (hires minus exits) by quarter and department."""
    star = open_star(spark, data_dir)
    return evaluate_measures(
        star, [headcount.net_headcount_change], ["quarter_start", "department_name"]
    )


def attrition_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly attrition rate by gender."""
    return evaluate_measures(
        open_star(spark, data_dir),
        [headcount.attrition_rate_pct],
        ["month_start", "gender"],
    )


def rolling_headcount_by_grade(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the rolling 12-month average headcount by grade for each month end in `year`."""
    star = open_star(spark, data_dir, Settings.for_years(year - 1, year))
    return evaluate_measures(
        star,
        [headcount.avg_active_headcount_12m],
        ["month_end", "grade_name"],
        {"year": year},
    )


def rolling_exits_by_category(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the rolling 12-month exit count by attrition category for each month end in `year`."""
    star = open_star(spark, data_dir, Settings.for_years(year - 1, year))
    return evaluate_measures(
        star,
        [headcount.terminations_12m],
        ["month_end", "attrition_category"],
        {"year": year},
    )


def rolling_attrition_overall(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the company-wide rolling 12-month attrition rate for each month end in `year`."""
    star = open_star(spark, data_dir, Settings.for_years(year - 1, year))
    return evaluate_measures(
        star, [headcount.attrition_rate_12m_pct], ["month_end"], {"year": year}
    )


def ytd_exits_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calendar year-to-date exits by department at each quarter end."""
    star = open_star(spark, data_dir)
    return evaluate_measures(
        star, [headcount.terminations_ytd], ["quarter_start", "department_name"]
    )


def leavers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SCD2 versions of terminated employees by attrition category and region."""
    star = open_star(spark, data_dir)
    return evaluate_measures(
        star,
        [headcount.attrition_count],
        ["attrition_category", "location"],
        _CATEGORISED_EXIT_SLICERS,
    )


def roster_tenure_by_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average days since hire across each year's snapshots by ethnicity, including terminated employees."""
    return evaluate_measures(
        open_star(spark, data_dir), [headcount.avg_tenure_days], ["year", "ethnicity"]
    )


def grade_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signed headcount by month, grade and gender, with negative values for men."""
    star = open_star(spark, data_dir)
    return evaluate_measures(
        star, [headcount.headcount_signed], ["month_end", "grade_name", "gender"]
    )


def risk_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees in ten risk score bins, plus underflow and overflow bins for out-of-range scores."""
    employees = open_star(spark, data_dir).table(DIM_EMPLOYEE).where("is_current")
    return histogram(
        employees, "attrition_risk_score", 0, 100, 10, closed=True
    ).selectExpr(
        "bin_no",
        "int(lower_bound) AS lower_bound",
        "int(upper_bound) AS upper_bound",
        "row_count AS employees",
    )
