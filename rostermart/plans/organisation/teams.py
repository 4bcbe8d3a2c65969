"""Reports on teams and the reporting hierarchy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, when

from rostermart.functions.dates import in_years
from rostermart.functions.people import is_employed_on, valid_risk_score
from rostermart.functions.text import empty_to_null
from rostermart.operators.hierarchy import resolve_hierarchy, sum_descendants
from rostermart.operators.latest import get_current_employees
from rostermart.schemas import MONEY_TOTAL
from rostermart.settings import REPORT_DATE
from rostermart.sources.extracts import Extracts


def manager_team_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each manager's span of control, team salary, team attrition risk and exits for the year.

    Each employee is emitted twice, under their manager's ID as a report and under their own ID as a
    manager, so a single aggregation computes both the team metrics and the manager's status.
    """
    return (
        _build_employee_nodes(spark, data_dir, as_of)
        .selectExpr(
            "*",
            "stack(2, nullif(parent, node), true, node, false) AS (manager_id, is_report)",
        )
        .where("manager_id IS NOT NULL")
        .groupBy("manager_id")
        .agg(
            expr("bool_or(is_active) FILTER (WHERE NOT is_report) AS head_is_active"),
            expr("count_if(is_report AND is_active) AS direct_reports"),
            expr("count_if(is_report AND is_leaver) AS leavers"),
            expr("sum(active_salary) FILTER (WHERE is_report) AS team_salary"),
            avg(when(expr("is_report AND is_active"), valid_risk_score())).alias(
                "avg_risk_score"
            ),
        )
        .where("direct_reports + leavers > 0")
        .selectExpr(
            "manager_id",
            "CASE head_is_active WHEN true THEN 'active' WHEN false THEN 'inactive' ELSE 'unknown' END manager_status",
            "direct_reports",
            f"leavers AS leavers_{as_of.year}",
            "team_salary",
            "avg_risk_score",
        )
    )


def reporting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employee's reporting chain to its root, flagging broken references and cycles."""
    return resolve_hierarchy(
        _build_employee_nodes(spark, data_dir, REPORT_DATE)
    ).selectExpr(
        "node AS employee_id",
        "status AS chain_status",
        "top AS top_id",
        "CAST(depth AS int) AS depth",
    )


def org_rollup(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Roll up headcount, salary and exits across each manager's direct and indirect reports."""
    metric_exprs = {
        "people": "1L",
        "active": "bigint(is_active)",
        "leavers": "bigint(is_leaver)",
        "salary": "coalesce(active_salary, 0)",
        "salaries_known": "bigint(active_salary IS NOT NULL)",
    }
    nodes = _build_employee_nodes(spark, data_dir, as_of).withColumns(
        {name: expr(sql) for name, sql in metric_exprs.items()}
    )
    return sum_descendants(nodes, list(metric_exprs)).select(
        col("node").alias("manager_id"),
        col("people").alias("total_reports"),
        col("levels").cast("int").alias("levels_below"),
        col("active").alias("active_reports"),
        when(col("salaries_known") > 0, col("salary").cast(MONEY_TOTAL)).alias(
            "active_salary"
        ),
        col("leavers").alias(f"leavers_{as_of.year}"),
    )


def _build_employee_nodes(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Return employees as a (`node`, `parent`) adjacency list, with their employment status on `as_of`."""
    is_active = is_employed_on(as_of).eqNullSafe(True)
    return get_current_employees(Extracts(spark, data_dir).employees).select(
        col("employee_id").alias("node"),
        empty_to_null("manager_id").alias("parent"),
        is_active.alias("is_active"),
        in_years("termination_date", as_of.year).eqNullSafe(True).alias("is_leaver"),
        when(is_active, col("base_salary_usd")).alias("active_salary"),
        "attrition_risk_score",
    )
