"""Jobs that operate on all seven tables of the star schema."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rostermart.functions.dates import date_from_key, key_of_month
from rostermart.operators.arrivals import add_delivery_number
from rostermart.operators.dimensions import EMPLOYEE_SCD2_CONFIG
from rostermart.operators.history import find_successor_versions
from rostermart.operators.joins import (
    VALIDITY_COLUMNS,
    lookup_join,
    union_by_name,
    is_effective_on,
)
from rostermart.schemas import (
    DELIVERY_COLUMN,
    DIM_DEPARTMENT,
    DIM_EMPLOYEE,
    DIM_JOB_GRADE,
    FACT_ATTENDANCE,
    FACT_HEADCOUNT,
    FACT_PAYROLL,
    FACTS,
    MONTH_KEY,
)
from rostermart.session import run_concurrently
from rostermart.sources.extracts import Extracts
from rostermart.sources.scratch import materialize
from rostermart.star import Star
from rostermart.warehouse.build import attach_warehouse, build, merge_extracts
from rostermart.warehouse.catalog import analyze_tables
from rostermart.warehouse.checks import count_table_rows
from rostermart.warehouse.dimension_loads import (
    extend_employees,
    key_change_log,
    load_calendar,
    load_roster_and_dimensions,
)
from rostermart.warehouse.fact_loads import (
    FEED_BY_FACT,
    append_deliveries,
    load_snapshots,
)
from rostermart.warehouse.statistics import read_column_statistics, update_statistics
from rostermart.warehouse.store import Warehouse, open_existing_warehouse

_ROW_COUNT_COLUMNS = {
    FACT_PAYROLL: "payroll_rows",
    FACT_ATTENDANCE: "attendance_rows",
    FACT_HEADCOUNT: "snapshot_rows",
}


def build_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build, resume or update the star schema from the extracts and return each table's row count."""
    warehouse = build(spark, data_dir, warehouse_dir)
    return count_table_rows(
        warehouse.star(), statistics=read_column_statistics(warehouse)
    )


def merge_late_extract(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dated_before: date = date(2024, 1, 1),
) -> DataFrame:
    """Load all but the last employee extract before `dated_before`, then merge it as late-arriving data.

    Returns one row per employee version after the merge: whether its start date is new, its row count
    in each fact table, and how many payroll and attendance rows were reassigned from another version.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    extracts = Extracts(spark, data_dir)
    key = DIM_EMPLOYEE.key
    late_load_date = (
        extracts.employees.where(col("load_date") < dated_before)
        .agg(F.max("load_date"))
        .first()[0]
    )
    is_late = col("load_date").eqNullSafe(lit(late_load_date))
    load_directly(warehouse, extracts, extracts.employees.where(~is_late))
    change_log = key_change_log(warehouse)
    before = warehouse.star()
    log_offset = len(change_log.folders)
    merge_extracts(warehouse, extracts.employees.where(is_late))
    after = warehouse.star()
    key_changes = change_log.read_folders(change_log.folders[log_offset:])

    counts = [
        after.table(fact).groupBy(key).agg(count("*").alias(name))
        for fact, name in _ROW_COUNT_COLUMNS.items()
    ]
    existing_keys = before.table(DIM_EMPLOYEE).select(key, lit(1).alias("existed"))
    metrics = union_by_name(
        [*counts, _count_reassigned_facts(before, after, key_changes), existing_keys]
    ).groupBy(key)
    count_cols = [*_ROW_COUNT_COLUMNS.values(), "moved_rows"]
    return (
        after.table(DIM_EMPLOYEE)
        .join(
            metrics.agg(
                *(F.sum(name).alias(name) for name in ("existed", *count_cols))
            ),
            key,
            "left",
        )
        .fillna(0, count_cols)
        .selectExpr(
            "employee_id",
            *VALIDITY_COLUMNS,
            *EMPLOYEE_SCD2_CONFIG.tracked,
            "existed IS NULL AS is_new_start",
            *count_cols
        )
    )


def refresh_statistics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute all table statistics and return those for the fact tables' date and measure columns."""
    warehouse = attach_warehouse(
        spark,
        get_or_build_warehouse(spark, data_dir, warehouse_dir, profiles=True).root.path,
    )
    analyze_tables(warehouse)
    update_statistics(warehouse)
    excluded_cols = [
        DELIVERY_COLUMN,
        MONTH_KEY,
        DIM_EMPLOYEE.key,
        DIM_DEPARTMENT.key,
        DIM_JOB_GRADE.key,
    ]
    return (
        read_column_statistics(warehouse)
        .where(
            col("table_name").isin([fact.name for fact in FACTS])
            & ~col("column_name").isin(excluded_cols)
        )
        .select(
            "table_name", "column_name", "row_count", "null_count", "distinct_count"
        )
    )


def get_or_build_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    profiles: bool = False,
) -> Warehouse:
    """Open the warehouse at `warehouse_dir` if given, otherwise load a temporary one directly from the extracts."""
    if warehouse_dir:
        return open_existing_warehouse(spark, warehouse_dir)
    warehouse = Warehouse(spark)
    extracts = Extracts(spark, data_dir)
    run_concurrently(
        spark,
        partial(load_directly, warehouse, extracts, extracts.employees, profiles),
        partial(load_calendar, warehouse, extracts.holidays),
    )
    return warehouse


def load_directly(
    warehouse: Warehouse,
    extracts: Extracts,
    employees: DataFrame,
    profiles: bool = False,
    snapshots: bool = True,
) -> None:
    """Load the given `employees` and all facts from the extracts, skipping staging and publishing."""
    roster = load_roster_and_dimensions(warehouse, employees)
    load_tasks = [
        partial(
            append_deliveries, warehouse, fact, add_delivery_number(extracts.read(feed))
        )
        for fact, feed in FEED_BY_FACT.items()
    ]
    if profiles:
        load_tasks.append(partial(extend_employees, warehouse, roster))
    if snapshots:
        load_tasks.append(partial(load_snapshots, warehouse, roster))
    run_concurrently(warehouse.spark, *load_tasks)


def _count_reassigned_facts(
    before: Star, after: Star, key_changes: DataFrame
) -> DataFrame:
    """Count the payroll and attendance rows reassigned from the versions in `key_changes` to each successor."""
    key = DIM_EMPLOYEE.key
    min_change_date = key_changes.agg(F.min("since")).first()[0] or date.max
    successors = materialize(
        find_successor_versions(
            key_changes, after.table(DIM_EMPLOYEE), EMPLOYEE_SCD2_CONFIG
        ),
        "moves",
    )
    recent_facts = union_by_name(before.table(fact) for fact in FEED_BY_FACT).where(
        col(MONTH_KEY) >= key_of_month(min_change_date)
    )
    reassigned = lookup_join(
        recent_facts,
        successors,
        key,
        condition=is_effective_on(date_from_key("date_sk")),
        skewed=False,
    )
    return reassigned.groupBy(col("new_key").alias(key)).agg(
        count("*").alias("moved_rows")
    )
