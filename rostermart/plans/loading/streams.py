"""Jobs that backfill the streaming loads from existing deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rostermart.functions.dates import date_from_key
from rostermart.operators.dimensions import EMPLOYEE_SCD2_CONFIG
from rostermart.operators.joins import VALIDITY_COLUMNS
from rostermart.schemas import (
    DELIVERY_COLUMN,
    DIM_EMPLOYEE,
    FACT_ATTENDANCE,
    MIN_FINGERPRINT,
)
from rostermart.sources.extracts import Extracts
from rostermart.streaming.absence_alerts import ABSENCE_ALERTS, standing_alerts
from rostermart.streaming.daily_absence import DAILY_ABSENCE, daily_absence
from rostermart.streaming.payroll_totals import PAYROLL_TOTALS, payroll_totals
from rostermart.streaming.star_loads import (
    ATTENDANCE_FACTS,
    EMPLOYEE_HISTORY,
    open_attendance_fact_with_id,
)
from rostermart.warehouse.dimension_loads import load_dimensions
from rostermart.warehouse.store import Warehouse


def stream_attendance_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream attendance into its fact table, linking each record to the employee version effective on its date."""
    warehouse = Warehouse(spark, warehouse_dir)
    extracts = Extracts(spark, data_dir)
    load_dimensions(warehouse, extracts.employees)
    open_attendance_fact_with_id(warehouse)
    ATTENDANCE_FACTS.backfill(warehouse, extracts.attendance)
    return (
        warehouse.star()
        .join(FACT_ATTENDANCE, ["employee_id", "effective_start_date", "department_id"])
        .withColumn(
            "load_date",
            when(
                col(DELIVERY_COLUMN) < MIN_FINGERPRINT, date_from_key(DELIVERY_COLUMN)
            ),
        )
        .selectExpr(
            "attendance_id",
            "load_date",
            "employee_id",
            "effective_start_date AS version_start",
            "department_id AS department",
            "date_sk",
            "hours_worked",
            "is_absent",
            "leave_type",
        )
    )


def stream_employee_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the employee extracts into the SCD2 employee dimension."""
    warehouse = Warehouse(spark, warehouse_dir)
    EMPLOYEE_HISTORY.backfill(warehouse, Extracts(spark, data_dir).employees)
    return (
        warehouse.table(DIM_EMPLOYEE)
        .read()
        .select("employee_id", *VALIDITY_COLUMNS, *EMPLOYEE_SCD2_CONFIG.tracked)
    )


def stream_payroll_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate the payroll stream by month and department, with corrections replacing the original payments."""
    warehouse = Warehouse(spark, warehouse_dir)
    PAYROLL_TOTALS.backfill(warehouse, Extracts(spark, data_dir).payroll)
    return payroll_totals(warehouse)


def stream_daily_absence(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate the attendance stream into daily absence by department, excluding rows past the allowed lateness."""
    warehouse = Warehouse(spark, warehouse_dir)
    DAILY_ABSENCE.backfill(warehouse, Extracts(spark, data_dir).attendance)
    return daily_absence(warehouse)


def stream_absence_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream attendance, alert on five absent days within a 30-day window, and return the active alerts."""
    warehouse = Warehouse(spark, warehouse_dir)
    ABSENCE_ALERTS.backfill(warehouse, Extracts(spark, data_dir).attendance)
    return standing_alerts(warehouse)
