"""Warehouse data quality checks. Without `warehouse_dir`, the extracts are loaded into a temporary warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rostermart.measures.evaluation import evaluate_measures, sum_measure
from rostermart.measures.headcount import active_headcount
from rostermart.operators.dimensions import EMPLOYEE_SCD2_CONFIG
from rostermart.operators.history import count_scd2_violations
from rostermart.operators.joins import union_by_name
from rostermart.plans.loading.deliveries import get_or_build_csv_warehouse
from rostermart.plans.loading.whole_star import get_or_build_warehouse
from rostermart.schemas import DIM_EMPLOYEE, FACT_HEADCOUNT
from rostermart.session import run_concurrently
from rostermart.sources.extracts import Extracts
from rostermart.warehouse.checks import find_key_violations, count_orphaned_facts
from rostermart.warehouse.dimension_loads import merge_employee_history
from rostermart.warehouse.fact_loads import FEED_BY_FACT
from rostermart.warehouse.reconciliation import reconcile, reconcile_files
from rostermart.warehouse.store import Warehouse, open_existing_warehouse, open_star


def reconcile_row_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile each fact table's row count with its source, breaking down dropped rows by reason."""
    return reconcile(
        get_or_build_warehouse(spark, data_dir, warehouse_dir),
        Extracts(spark, data_dir),
    )


def reconcile_csv_delivery(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Report why rows were not loaded as facts, for each payroll and attendance file and for the extracts.

    Pass `delivery_dir` to reconcile an existing warehouse against files stored separately from the extracts.
    """
    warehouse = get_or_build_csv_warehouse(spark, data_dir, warehouse_dir)
    extracts = Extracts(spark, data_dir)
    jobs = (
        partial(reconcile_files, warehouse, fact, extracts, delivery_dir or data_dir)
        for fact in FEED_BY_FACT
    )
    return union_by_name(run_concurrently(spark, *jobs))


def check_primary_keys(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each employee and period with more fact rows than the table's grain allows.

    A valid load produces no other violations. Duplicate dimension keys are reported in `employee_id`
    with no period. Rows with nulls in required columns are reported per table, with no employee or period.
    """
    violations = find_key_violations(
        get_or_build_warehouse(spark, data_dir, warehouse_dir).star()
    )
    return violations.selectExpr(
        "table_name", "member AS employee_id", "period_start", "row_count"
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count orphaned fact rows for each of the eleven foreign keys."""
    return count_orphaned_facts(
        get_or_build_warehouse(spark, data_dir, warehouse_dir).star()
    )


def check_employee_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count employee SCD2 violations: gaps, overlaps, unchanged versions and incorrect current flags."""
    if warehouse_dir:
        warehouse = open_existing_warehouse(spark, warehouse_dir)
    else:
        warehouse = Warehouse(spark)
        merge_employee_history(warehouse, Extracts(spark, data_dir).employees)
    return count_scd2_violations(
        warehouse.table(DIM_EMPLOYEE).read(), EMPLOYEE_SCD2_CONFIG
    )


def snapshot_placement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active employees per month whose snapshot department or grade differs from the point-in-time value.

    Snapshots use the latest department and grade for every month, so this measures how far trends
    by those columns differ from trends by `employee_department` and `employee_grade`.
    """
    column_pairs = {
        "in_other_department": ("department_id", "employee_department"),
        "in_other_grade": ("job_grade_id", "employee_grade"),
    }
    mismatch_measures = (
        sum_measure(
            name,
            FACT_HEADCOUNT,
            f"int(is_active AND {snapshot_col} IS DISTINCT FROM {history_col})",
            [snapshot_col, history_col],
        )
        for name, (snapshot_col, history_col) in column_pairs.items()
    )
    return evaluate_measures(
        open_star(spark, data_dir),
        [active_headcount, *mismatch_measures],
        ["month_end"],
    )
