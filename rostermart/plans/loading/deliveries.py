"""Ingestion jobs for CSV deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from rostermart.functions.dates import date_from_key
from rostermart.plans.loading.whole_star import load_directly
from rostermart.schemas import (
    ATTENDANCE_FEED,
    CSV_FEEDS,
    DIM_DATE,
    DIM_DEPARTMENT,
    DIM_EMPLOYEE,
    DIM_JOB_GRADE,
    EMPLOYEE_FEED,
    FACT_ATTENDANCE,
    FACT_HEADCOUNT,
    FACT_PAYROLL,
    HOLIDAY_FEED,
    PAYROLL_FEED,
    Feed,
)
from rostermart.settings import DEFAULT_SETTINGS, DELIVERY_MONTH
from rostermart.sources.csv_files import delivered_lines
from rostermart.sources.extracts import Extracts
from rostermart.warehouse.checks import count_table_rows
from rostermart.warehouse.deliveries import (
    compute_file_fingerprints,
    ingest_lines,
    load_delivery,
)
from rostermart.warehouse.dimension_loads import (
    ensure_calendar,
    load_roster_and_dimensions,
)
from rostermart.warehouse.fact_loads import load_snapshots
from rostermart.warehouse.store import Warehouse, open_existing_warehouse


def ingest_employee_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage valid employee CSV lines as typed rows and quarantine invalid ones."""
    return _ingest_feed(Warehouse(spark, warehouse_dir), data_dir, EMPLOYEE_FEED)


def ingest_payroll_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage valid payroll CSV lines as typed rows and quarantine invalid ones."""
    return _ingest_feed(Warehouse(spark, warehouse_dir), data_dir, PAYROLL_FEED)


def ingest_attendance_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage valid attendance CSV lines as typed rows and quarantine invalid ones."""
    return _ingest_feed(Warehouse(spark, warehouse_dir), data_dir, ATTENDANCE_FEED)


def load_csv_delivery(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load dimensions from the extracts, then load the CSV files and count the rows they add to each table."""
    warehouse = Warehouse(spark, warehouse_dir)
    employees = Extracts(spark, data_dir).employees
    target_tables = (
        DIM_DEPARTMENT,
        DIM_JOB_GRADE,
        DIM_EMPLOYEE,
        FACT_PAYROLL,
        FACT_ATTENDANCE,
    )
    load_roster_and_dimensions(warehouse, employees)
    before = count_table_rows(warehouse.star(), target_tables).withColumn(
        "row_count", -col("row_count")
    )
    load_delivery(
        warehouse,
        data_dir,
        snapshots=bool(warehouse.table(FACT_HEADCOUNT).folders),
        feeds=CSV_FEEDS,
    )
    after = count_table_rows(warehouse.star(), target_tables)
    return (
        after.unionByName(before)
        .groupBy("table_name")
        .agg(F.sum("row_count").alias("rows_added"))
    )


def load_holiday_delivery(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge a manually maintained holiday list into the date dimension and return each date's merge action.

    Listed dates are overwritten and other holidays are preserved. A new calendar is seeded with rule-based holidays.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    calendar = warehouse.table(DIM_DATE)
    ensure_calendar(warehouse)
    before = calendar.read().selectExpr("full_date", "is_holiday AS was_holiday")
    load_delivery(warehouse, data_dir, feeds=[HOLIDAY_FEED])
    source_dates = (
        Extracts(spark, data_dir)
        .holidays.selectExpr("holiday_date AS full_date", "true AS is_listed")
        .distinct()
    )
    action = "if(is_listed, if(was_holiday, 'overwritten', 'added'), if(was_holiday, 'kept', 'none')) AS merge_action"
    flag_cols = ("is_holiday", "is_holiday_us", "is_holiday_uk")
    days = (
        calendar.read()
        .join(before, "full_date")
        .join(source_dates, "full_date", "left")
    )
    return days.selectExpr(
        "full_date",
        *flag_cols,
        "if(is_listed, holiday_name, NULL) AS delivered_name",
        action,
    )


def roll_headcount_snapshot(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    month: date = DELIVERY_MONTH,
) -> DataFrame:
    """Merge the delivered employee files, extend the snapshots to `month`, and compare counts before and after.

    Late-arriving hires, terminations and transfers also restate earlier months. The extracts are read
    only to initialise a warehouse that has no snapshots yet.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def summarise_snapshots(suffix: str) -> DataFrame:
        snapshots = warehouse.star().join(FACT_HEADCOUNT, ["department_name"])
        return snapshots.groupBy(
            date_from_key("date_sk").alias("snapshot_date"), "department_name"
        ).agg(
            count("*").alias(f"roster_{suffix}"),
            count_if("is_active").alias(f"active_{suffix}"),
            count_if("is_termination").alias(f"terminations_{suffix}"),
        )

    if not warehouse.table(FACT_HEADCOUNT).folders:
        load_snapshots(
            warehouse,
            load_roster_and_dimensions(warehouse, Extracts(spark, data_dir).employees),
        )
    before = summarise_snapshots("before")
    warehouse.settings = warehouse.settings.covering(month)
    warehouse.save_settings()
    load_delivery(warehouse, data_dir, feeds=[EMPLOYEE_FEED])
    return before.join(
        summarise_snapshots("after"), ["snapshot_date", "department_name"], "full"
    ).fillna(0)


def get_or_build_csv_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    snapshots_until: date | None = None,
) -> Warehouse:
    """Open `warehouse_dir` unchanged if given, or build a scratch warehouse from the extracts and then the CSV files."""
    if warehouse_dir:
        return open_existing_warehouse(spark, warehouse_dir)
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(
        spark, settings=snapshots_until and DEFAULT_SETTINGS.covering(snapshots_until)
    )
    load_directly(warehouse, extracts, extracts.employees, snapshots=False)
    load_delivery(warehouse, data_dir, snapshots=bool(snapshots_until), feeds=CSV_FEEDS)
    return warehouse


def _ingest_feed(warehouse: Warehouse, data_dir: str, feed: Feed) -> DataFrame:
    with delivered_lines(warehouse.spark, data_dir, feed) as lines:
        ingest_lines(warehouse, feed, lines, compute_file_fingerprints(lines))
    return warehouse.staging(feed).read().selectExpr(*feed.columns)
