"""Previews of each SCD2 merge step for the latest employee extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from rostermart.operators.dimensions import (
    EMPLOYEE_SCD2_CONFIG,
    conform_employees,
    build_employee_versions,
)
from rostermart.operators.history import (
    detect_changes,
    scd2_backdate,
    scd2_close,
    scd2_insert,
    scd2_merge,
    build_versions,
)
from rostermart.operators.joins import new_members, update_from
from rostermart.operators.keys import assign_surrogate_keys
from rostermart.operators.latest import get_current_employees, split_latest_delivery
from rostermart.schemas import DIM_EMPLOYEE
from rostermart.sources.extracts import Extracts
from rostermart.sources.scratch import materialize
from rostermart.warehouse.dimension_loads import merge_employee_history
from rostermart.warehouse.store import Warehouse


def newest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in the latest extract that start a new SCD2 version."""
    previous, latest = split_latest_delivery(Extracts(spark, data_dir).employees)
    return detect_changes(
        build_employee_versions(previous),
        conform_employees(latest),
        EMPLOYEE_SCD2_CONFIG,
    )


def history_after_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing history after closing the versions superseded by the latest extract."""
    history, updates = _load_history_and_latest_extract(spark, data_dir)
    return scd2_close(history, _opened(history, updates), EMPLOYEE_SCD2_CONFIG).drop(
        DIM_EMPLOYEE.key
    )


def versions_to_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new versions from the latest extract, flagging whether each surrogate key is unused."""
    history, updates = _load_history_and_latest_extract(spark, data_dir)
    new_versions = scd2_insert(history, _opened(history, updates), EMPLOYEE_SCD2_CONFIG)
    max_key = history.selectExpr("coalesce(max(employee_sk), 0)").scalar()
    return new_versions.withColumn("has_unused_key", col("employee_sk") > max_key).drop(
        DIM_EMPLOYEE.key
    )


def history_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history after merging the latest extract."""
    history, updates = _load_history_and_latest_extract(spark, data_dir)
    return scd2_merge(history, updates, EMPLOYEE_SCD2_CONFIG).drop(DIM_EMPLOYEE.key)


def backdated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's delivery date and its effective dates after initial versions are backdated."""
    versions = build_employee_versions(
        Extracts(spark, data_dir).employees, backdate=False
    ).selectExpr(
        "employee_id",
        "effective_start_date AS delivered_on",
        "effective_start_date",
        "effective_end_date",
    )
    return scd2_backdate(versions, EMPLOYEE_SCD2_CONFIG)


def new_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees in the latest extract who are not in any previous extract."""
    previous, latest = split_latest_delivery(Extracts(spark, data_dir).employees)
    candidates = latest.select(
        "employee_id", "department", "job_grade", "hire_date"
    ).distinct()
    return new_members(
        candidates, previous.select("employee_id").distinct(), "employee_id"
    )


def exits_after_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite existing employees' exit columns from the latest extract, which can also clear an exit."""
    previous, latest = split_latest_delivery(Extracts(spark, data_dir).employees)
    exit_columns = {
        "termination_date": "termination_date",
        "exit_reason": "exit_reason",
    }
    existing_employees = get_current_employees(previous).select(
        "employee_id", *exit_columns
    )
    return update_from(
        existing_employees, get_current_employees(latest), "employee_id", exit_columns
    )


def key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys in two loads and return each load's key range, to check for gaps and overlaps."""
    previous_ids, latest_ids = (
        df.select("employee_id").distinct()
        for df in split_latest_delivery(Extracts(spark, data_dir).employees)
    )
    first_load = materialize(
        assign_surrogate_keys(previous_ids, spark.range(0), "id", ["employee_id"]),
        "keys",
    )
    second_load = assign_surrogate_keys(
        new_members(latest_ids, first_load, "employee_id"),
        first_load,
        "id",
        ["employee_id"],
    )
    return (
        first_load.withColumn("load_no", lit(1))
        .unionByName(second_load.withColumn("load_no", lit(2)))
        .groupBy("load_no")
        .agg(
            count("*").alias("employees"),
            count_distinct("id").alias("distinct_keys"),
            F.min("id").alias("first_key"),
            F.max("id").alias("last_key"),
        )
    )


def _load_history_and_latest_extract(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load previous extracts into a temporary warehouse and return their history and the conformed latest extract."""
    warehouse = Warehouse(spark)
    previous, latest = split_latest_delivery(Extracts(spark, data_dir).employees)
    merge_employee_history(warehouse, previous)
    return warehouse.table(DIM_EMPLOYEE).read(), conform_employees(latest)


def _opened(history: DataFrame, updates: DataFrame) -> DataFrame:
    return build_versions(
        detect_changes(history, updates, EMPLOYEE_SCD2_CONFIG), EMPLOYEE_SCD2_CONFIG
    )
