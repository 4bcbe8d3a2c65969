"""Dry runs of table maintenance operations in a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from rostermart.operators.facts import add_payroll_amounts
from rostermart.operators.latest import split_latest_delivery
from rostermart.schemas import FACT_PAYROLL, PAYROLL_FEED
from rostermart.sources.extracts import Extracts
from rostermart.sources.tables import Table, create_df_from_records
from rostermart.warehouse.dimension_loads import load_dimensions
from rostermart.warehouse.staging import load_staged_facts, stage_extracts
from rostermart.warehouse.store import Warehouse, open_star
from rostermart.warehouse.views import ATTRITION_VIEW, HEADCOUNT_VIEW, register_views


def appended_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append payroll in two batches to a table with an explicit schema, and return totals by load date."""
    table = _open_payment_archive(spark)
    for payments in split_latest_delivery(
        add_payroll_amounts(Extracts(spark, data_dir).payroll)
    ):
        table.append(payments)
    return (
        table.read()
        .groupBy("load_date")
        .agg(count("*").alias("payments"), F.sum("gross_pay").alias("gross_pay"))
    )


def payments_after_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a status column before appending the latest delivery; the column is null for existing rows."""
    table = _open_payment_archive(spark)
    previous, latest = split_latest_delivery(
        add_payroll_amounts(Extracts(spark, data_dir).payroll)
    )
    table.append(previous)
    table.add_columns([PAYROLL_FEED.schema["payroll_status"]])
    table.append(latest)
    return (
        table.read()
        .groupBy("load_date", "payroll_status")
        .agg(count("*").alias("payments"))
    )


def staging_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payroll staging and fact rows before a load, after it, and after a rerun to check idempotency."""
    warehouse = Warehouse(spark)
    extracts = Extracts(spark, data_dir)
    staging = warehouse.staging(PAYROLL_FEED)
    facts = warehouse.table(FACT_PAYROLL)
    load_dimensions(warehouse, extracts.employees)
    stage_extracts(warehouse, PAYROLL_FEED, extracts)
    counts = []
    for num_loads in range(3):
        if num_loads:
            load_staged_facts(warehouse, FACT_PAYROLL)
        counts.append(
            {
                "loads": num_loads,
                "staged_rows": staging.read().count(),
                "fact_rows": facts.read().count(),
            }
        )
    return create_df_from_records(
        spark,
        counts,
        StructType.fromDDL("loads int, staged_rows bigint, fact_rows bigint"),
    )


def joined_summary_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and join both summary views to return terminations by grade with the department's attrition rate."""
    register_views(open_star(spark, data_dir))
    return spark.sql(
        f"""SELECT snapshot_date, department_name, grade_name, grades.terminations, attrition_rate_pct
            FROM {HEADCOUNT_VIEW} AS grades JOIN {ATTRITION_VIEW} USING (snapshot_date, department_name)"""
    )


def _open_payment_archive(spark: SparkSession) -> Table:
    staging_schema = PAYROLL_FEED.schema
    schema = StructType(
        [
            staging_schema["payroll_id"],
            staging_schema["load_date"],
            FACT_PAYROLL.schema["gross_pay"],
        ]
    )
    return Warehouse(spark).open("payment_archive", schema)
