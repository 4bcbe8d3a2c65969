"""End-to-end entry points that load source files and publish the star schema."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rostermart.schemas import FACTS
from rostermart.session import run_concurrently
from rostermart.settings import Settings
from rostermart.sources.extracts import Extracts
from rostermart.warehouse.catalog import (
    analyze_tables,
    create_star_schema,
    publish_tables,
    publish_views,
)
from rostermart.warehouse.deliveries import load_delivery
from rostermart.warehouse.dimension_loads import (
    ensure_calendar,
    extend_employees,
    load_calendar,
    load_roster_and_dimensions,
)
from rostermart.warehouse.fact_loads import FEED_BY_FACT, catch_up_facts, load_snapshots
from rostermart.warehouse.staging import load_feeds, stage_extracts
from rostermart.warehouse.statistics import update_statistics
from rostermart.warehouse.store import Warehouse, open_existing_warehouse


def build(
    spark: SparkSession,
    extracts_dir: str,
    warehouse_dir: str | None,
    settings: Settings | None = None,
) -> Warehouse:
    """Incrementally load a directory of extracts into a warehouse, creating the warehouse if needed.

    Only rows missing from the warehouse are loaded, so the same call runs the initial build,
    resumes one interrupted at any point, adds new and late deliveries, and applies new settings.
    """
    extracts = Extracts(spark, extracts_dir)
    warehouse = Warehouse(spark, warehouse_dir, settings)
    warehouse.save_settings()
    create_star_schema(warehouse)
    run_concurrently(
        spark,
        lambda: load_calendar(warehouse, extracts.holidays),
        lambda: load_feeds(
            warehouse, lambda feed: stage_extracts(warehouse, feed, extracts)
        ),
    )
    _publish(warehouse)
    return warehouse


def deliver(
    spark: SparkSession,
    delivery_dir: str,
    warehouse_dir: str,
    settings: Settings | None = None,
    as_of: date | None = None,
) -> Warehouse:
    """Load a directory of CSV files into a warehouse and publish the result.

    The first delivery creates the full star schema. The calendar starts with rule-based holidays,
    and a delivered holiday list overrides the dates it contains.
    """
    warehouse = Warehouse(spark, warehouse_dir, settings)
    warehouse.save_settings()
    create_star_schema(warehouse)
    ensure_calendar(warehouse)
    load_delivery(warehouse, delivery_dir, as_of)
    _publish(warehouse)
    return warehouse


def merge_extracts(warehouse: Warehouse, employees_df: DataFrame) -> None:
    """Merge employee extracts of any date into a loaded star schema, then update profiles and all facts to match.

    Safe to rerun: it completes an interrupted merge and is a no-op after a successful one.
    """
    roster = load_roster_and_dimensions(warehouse, employees_df)
    run_concurrently(
        warehouse.spark,
        partial(extend_employees, warehouse, roster),
        partial(load_snapshots, warehouse, roster),
        *(partial(catch_up_facts, warehouse, fact) for fact in FEED_BY_FACT),
    )


def maintain(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """Sync the facts with the dimensions and compact the small files that frequent loads leave in month partitions."""
    warehouse = open_existing_warehouse(spark, warehouse_dir)
    create_star_schema(warehouse)
    for fact in FACTS:
        catch_up_facts(warehouse, fact)
        warehouse.table(fact).compact()
    _publish(warehouse)
    return warehouse


def attach_warehouse(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """Register a stored warehouse's tables and views in this session's catalog for SQL access."""
    warehouse = Warehouse(spark, warehouse_dir)
    create_star_schema(warehouse)
    publish_tables(warehouse)
    publish_views(warehouse)
    return warehouse


def _publish(warehouse: Warehouse) -> None:
    publish_tables(warehouse)
    publish_views(warehouse)
    analyze_tables(warehouse)
    update_statistics(warehouse)
