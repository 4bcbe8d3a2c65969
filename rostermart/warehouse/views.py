"""Headcount and attrition summary views over the headcount snapshots.

They intentionally differ from the measures: counts are 0 rather than null, an employee hired and
terminated in the same month counts as a hire, tenure includes terminated employees, and the
attrition rate is a percentage.
"""

from pyspark.sql import DataFrame

from rostermart.schemas import FACT_HEADCOUNT
from rostermart.star import Star

HEADCOUNT_VIEW = "vw_headcount_summary"
ATTRITION_VIEW = "vw_attrition_summary"

# `{snapshots}` is a placeholder for the snapshot fact joined to the date, department and grade dimensions.
VIEWS = {
    HEADCOUNT_VIEW: """
        SELECT full_date AS snapshot_date, year, month, month_name, fiscal_year, fiscal_quarter,
               department_name, grade_name,
               count(*) AS employees_on_roster,
               count_if(is_active) AS active_headcount,
               count_if(is_new_hire) AS new_hires,
               count_if(is_termination) AS terminations,
               avg(tenure_days) / 365 AS avg_tenure_years
        FROM {snapshots}
        GROUP BY ALL""",
    ATTRITION_VIEW: """
        SELECT full_date AS snapshot_date, year, month, month_name, department_name,
               count_if(is_active) AS active_headcount,
               count_if(is_termination) AS terminations,
               try_divide(100 * count_if(is_termination), count_if(is_active)) AS attrition_rate_pct
        FROM {snapshots}
        GROUP BY ALL""",
}

_ATTRIBUTES = (
    "full_date",
    "year",
    "month",
    "month_name",
    "fiscal_year",
    "fiscal_quarter",
    "department_name",
    "grade_name",
)


def register_views(star: Star) -> dict[str, DataFrame]:
    """Create or replace both temporary views and return their DataFrames keyed by view name."""
    snapshots_df = star.join(FACT_HEADCOUNT, _ATTRIBUTES)
    spark = snapshots_df.sparkSession
    views = {
        name: spark.sql(query, snapshots=snapshots_df) for name, query in VIEWS.items()
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
