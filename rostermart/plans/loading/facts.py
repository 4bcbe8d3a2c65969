"""Jobs for fact table loads, resumed loads and restatements."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from rostermart.functions.dates import date_from_key, in_calendar
from rostermart.operators.arrivals import add_delivery_number
from rostermart.operators.facts import LOAD_OUTCOMES, LOADED, unversioned_dimensions
from rostermart.operators.joins import lookup_join, union_by_name
from rostermart.operators.latest import load_dates
from rostermart.schemas import (
    DELIVERY_COLUMN,
    DIM_EMPLOYEE,
    FACT_ATTENDANCE,
    FACT_HEADCOUNT,
    FACT_PAYROLL,
    MONTH_KEY,
    Fact,
)
from rostermart.session import run_concurrently
from rostermart.sources.extracts import Extracts
from rostermart.warehouse import corrections
from rostermart.warehouse.dimension_loads import (
    load_dimensions,
    load_roster_and_dimensions,
)
from rostermart.warehouse.fact_loads import (
    FEED_BY_FACT,
    append_deliveries,
    append_pending_deliveries,
    catch_up_facts,
    build_delivery_ledger,
    load_snapshots,
    restate_payroll,
)
from rostermart.warehouse.staging import load_staged_facts, stage_extracts
from rostermart.warehouse.store import Warehouse


def load_fact_payroll(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the payroll fact, linking each payment to the employee version effective on its pay date."""
    return _load_through_staging(
        Warehouse(spark, warehouse_dir), Extracts(spark, data_dir), FACT_PAYROLL
    )


def load_fact_attendance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the attendance fact, linking each record to the employee version effective on its date."""
    return _load_through_staging(
        Warehouse(spark, warehouse_dir), Extracts(spark, data_dir), FACT_ATTENDANCE
    )


def load_fact_headcount(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Generate and load a snapshot of every employee at each month end since their hire date."""
    warehouse = Warehouse(spark, warehouse_dir)
    employees = Extracts(spark, data_dir).employees
    load_snapshots(warehouse, load_roster_and_dimensions(warehouse, employees))
    snapshots = _with_natural_keys(warehouse, FACT_HEADCOUNT)
    grain = ("employee_id", "date_sk")
    return snapshots.select(
        *grain, *(name for name in snapshots.columns if name not in grain)
    )


def resume_payroll_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stop_after: date | None = None,
) -> DataFrame:
    """Run a partial payroll load, resume it, and reconcile row counts for each delivery.

    The first run stops after the delivery dated `stop_after` (by default the middle one). Later runs
    use only persisted state and repeat until no deliveries are pending.
    """
    warehouse, extracts = Warehouse(spark, warehouse_dir), Extracts(spark, data_dir)
    dates, _ = run_concurrently(
        spark,
        lambda: load_dates(extracts.payroll),
        lambda: load_dimensions(warehouse, extracts.employees),
    )
    if dates:
        append_pending_deliveries(
            warehouse,
            FACT_PAYROLL,
            extracts.payroll,
            stop_after or dates[len(dates) // 2],
        )
    while True:
        warehouse = Warehouse(spark, warehouse.root.path)
        if not append_pending_deliveries(warehouse, FACT_PAYROLL, extracts.payroll):
            break

    delivery_totals = warehouse.table(FACT_PAYROLL).read().groupBy(DELIVERY_COLUMN)
    delivery_totals = delivery_totals.agg(
        count("*").alias("facts"), F.sum("gross_pay").alias("gross_pay")
    )
    return (
        build_delivery_ledger(warehouse, FACT_PAYROLL)
        .join(delivery_totals, DELIVERY_COLUMN, "left")
        .withColumn("load_date", date_from_key(DELIVERY_COLUMN))
        .selectExpr(
            "load_date",
            "source_rows AS staged_rows",
            "coalesce(facts, 0) AS loaded_rows",
            f"source_rows - {LOADED} AS dropped_rows",
            "gross_pay",
        )
    )


def reload_payroll_periods(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_month: date = date(2024, 10, 1),
    months: int = 3,
) -> DataFrame:
    """Restate the given months of the payroll fact from corrected rows and compare totals before and after."""
    warehouse = Warehouse(spark, warehouse_dir)
    extracts = Extracts(spark, data_dir)
    table = warehouse.table(FACT_PAYROLL)
    month_start = date_from_key(col(MONTH_KEY) * 100 + 1)

    def get_monthly_totals(suffix: str) -> DataFrame:
        by_month = table.read().where(in_calendar(month_start)).groupBy(MONTH_KEY)
        return by_month.agg(
            count("*").alias(f"rows_{suffix}"),
            F.sum("gross_pay").alias(f"gross_{suffix}"),
        )

    load_dimensions(warehouse, extracts.employees)
    append_deliveries(warehouse, FACT_PAYROLL, add_delivery_number(extracts.payroll))
    before = get_monthly_totals("before")
    restate_payroll(warehouse, extracts.payroll, first_month, months)
    return before.join(get_monthly_totals("after"), MONTH_KEY, "left").select(
        month_start.alias("month_start"),
        "rows_before",
        "gross_before",
        coalesce("rows_after", lit(0)).alias("rows_after"),
        "gross_after",
    )


def retry_dropped_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    known_until: date = date(2023, 12, 31),
) -> DataFrame:
    """Load payroll and attendance facts, then reprocess both against late-arriving dimension rows.

    Rows with no matching employee, department or grade as of `known_until` are held and retried once
    the remaining employee extracts are loaded. Existing facts are then rekeyed to the new employee versions.
    Returns each fact's row counts by load outcome, before and after the retry.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    extracts = Extracts(spark, data_dir)

    def count_load_outcomes(fact: Fact, phase: str) -> DataFrame:
        sum_exprs = (
            f"coalesce(sum({name}), 0) AS {name}"
            for name in ("source_rows", *LOAD_OUTCOMES)
        )
        label_exprs = (f"'{fact.name}' AS fact_name", f"'{phase}' AS moment")
        return build_delivery_ledger(warehouse, fact).selectExpr(
            *label_exprs, *sum_exprs
        )

    def load(fact: Fact) -> DataFrame:
        append_deliveries(
            warehouse, fact, add_delivery_number(extracts.read(FEED_BY_FACT[fact]))
        )
        return count_load_outcomes(fact, "before")

    def retry(fact: Fact) -> DataFrame:
        catch_up_facts(warehouse, fact)
        return count_load_outcomes(fact, "after")

    load_dimensions(
        warehouse, extracts.employees.where(col("load_date") <= known_until)
    )
    before = run_concurrently(spark, *(partial(load, fact) for fact in FEED_BY_FACT))
    load_dimensions(warehouse, extracts.employees.where(col("load_date") > known_until))
    return union_by_name(
        before
        + run_concurrently(spark, *(partial(retry, fact) for fact in FEED_BY_FACT))
    )


def upsert_attendance_corrections(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    split: date = date(2024, 7, 1),
    buckets: int = corrections.ID_BUCKETS,
) -> DataFrame:
    """Load the attendance deliveries dated before `split`, upsert the rest, and return the current records."""
    warehouse = Warehouse(spark, warehouse_dir)
    attendance = Extracts(spark, data_dir).attendance
    corrections.upsert_attendance(
        warehouse, attendance.where(col("load_date") < split), buckets
    )
    corrections.upsert_attendance(
        warehouse, attendance.where(col("load_date") >= split), buckets
    )
    return (
        corrections.open_current_attendance_table(warehouse)
        .read()
        .drop("load_dates", corrections.PARTITION)
    )


def _load_through_staging(
    warehouse: Warehouse, extracts: Extracts, fact: Fact
) -> DataFrame:
    run_concurrently(
        warehouse.spark,
        lambda: load_dimensions(warehouse, extracts.employees),
        lambda: stage_extracts(warehouse, FEED_BY_FACT[fact], extracts),
    )
    load_staged_facts(warehouse, fact)
    return _with_natural_keys(warehouse, fact)


def _with_natural_keys(warehouse: Warehouse, fact: Fact) -> DataFrame:
    """Return the fact table with surrogate keys replaced by natural keys."""
    column_mapping = {
        dimension.key: [dimension.natural_key]
        for dimension in unversioned_dimensions(fact)
    }
    star = warehouse.star()
    version_cols = ["employee_id", "effective_start_date"]
    df = star.join(fact, (name for names in column_mapping.values() for name in names))
    df = lookup_join(
        df,
        star.table(DIM_EMPLOYEE).select(DIM_EMPLOYEE.key, *version_cols),
        DIM_EMPLOYEE.key,
        skewed=False,
    )
    column_mapping |= {
        DIM_EMPLOYEE.key: version_cols,
        DELIVERY_COLUMN: [],
        MONTH_KEY: [],
    }
    output_cols = (
        name for column in fact.columns for name in column_mapping.get(column, [column])
    )
    return df.selectExpr(*output_cols).withColumnRenamed(
        "effective_start_date", "version_start"
    )
