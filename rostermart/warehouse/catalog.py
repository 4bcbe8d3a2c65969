"""Publish the stored star schema to the Spark catalog for SQL users and the optimizer.

Catalog entries are external tables that point to the committed folders. If they are dropped
or lost when the session ends, the data is unaffected and they can be republished.
"""

from functools import partial

from rostermart.errors import LoadError
from rostermart.schemas import (
    DIM_DATE,
    DIM_DEPARTMENT,
    DIM_JOB_GRADE,
    FACT_HEADCOUNT,
    MONTH_KEY,
    STAR_TABLES,
    Dimension,
    Fact,
)
from rostermart.session import run_concurrently
from rostermart.sources.tables import LOAD_ID
from rostermart.warehouse.store import Warehouse
from rostermart.warehouse.views import VIEWS


def get_qualified_name(warehouse: Warehouse, name: str) -> str:
    """Return the qualified catalog name of a warehouse table or view."""
    return f"`{warehouse.namespace}`.{name}"


def create_star_schema(warehouse: Warehouse) -> None:
    """Create the namespace and the seven typed tables if they don't already exist."""
    spark = warehouse.spark
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS `{warehouse.namespace}` "
        f"COMMENT {_quote_sql_string(warehouse.root.path)} LOCATION {_quote_sql_string(_ensure_namespace_folder(warehouse))}"
    )
    if (
        spark.catalog.getDatabase(f"`{warehouse.namespace}`").description
        != warehouse.root.path
    ):
        raise LoadError(
            f"The schema {warehouse.namespace} exists, but not for {warehouse.root.path}"
        )
    run_concurrently(
        spark, *(partial(_create_table, warehouse, layout) for layout in STAR_TABLES)
    )


def publish_tables(warehouse: Warehouse) -> None:
    """Point the catalog tables to the latest committed data."""
    run_concurrently(
        warehouse.spark,
        *(partial(_publish_table, warehouse, layout) for layout in STAR_TABLES),
    )


def publish_views(warehouse: Warehouse) -> None:
    """Create or replace the summary views in the warehouse's namespace.

    The date dimension is also joined on the month key so that date filters prune partitions.
    """
    snapshots_sql = f"""{get_qualified_name(warehouse, FACT_HEADCOUNT.name)} AS facts
        JOIN {get_qualified_name(warehouse, DIM_DATE.name)} AS days
            ON facts.date_sk = days.date_sk AND facts.{MONTH_KEY} = days.year * 100 + days.month
        JOIN {get_qualified_name(warehouse, DIM_DEPARTMENT.name)} USING (department_sk)
        JOIN {get_qualified_name(warehouse, DIM_JOB_GRADE.name)} USING (job_grade_sk)"""
    for name, query in VIEWS.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {get_qualified_name(warehouse, name)} AS {query.format(snapshots=snapshots_sql)}"
        )


def analyze_tables(warehouse: Warehouse) -> None:
    """Compute size statistics on the published tables for the optimizer.

    Column statistics require a scan of every table and are used only by cost-based optimization,
    so they are computed only when it is enabled in the session.
    """
    spark = warehouse.spark
    scope = (
        "FOR ALL COLUMNS"
        if spark.conf.get("spark.sql.cbo.enabled").lower() == "true"
        else "NOSCAN"
    )
    names = (get_qualified_name(warehouse, layout.name) for layout in STAR_TABLES)
    run_concurrently(
        spark,
        *(
            partial(spark.sql, f"ANALYZE TABLE {name} COMPUTE STATISTICS {scope}")
            for name in names
        ),
    )


def _create_table(warehouse: Warehouse, layout: Dimension | Fact) -> None:
    table = warehouse.table(layout)
    table.add_columns(layout.schema)
    table.create()
    if isinstance(layout, Fact):
        columns_ddl = f"{layout.schema.toDDL()}, {LOAD_ID} STRING"
        storage_ddl = f"PARTITIONED BY ({LOAD_ID}, {MONTH_KEY}) LOCATION {_quote_sql_string(table.root.path)}"
    else:
        columns_ddl = layout.schema.toDDL()
        storage_ddl = (
            f"LOCATION {_quote_sql_string(_ensure_namespace_folder(warehouse))}"
        )
    warehouse.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {get_qualified_name(warehouse, layout.name)} ({columns_ddl}) USING parquet {storage_ddl}"
    )


def _publish_table(warehouse: Warehouse, layout: Dimension | Fact) -> None:
    spark = warehouse.spark
    table = warehouse.table(layout)
    name = get_qualified_name(warehouse, layout.name)
    if isinstance(layout, Fact):
        catalog_partitions = {
            row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        if stale_partitions := catalog_partitions - set(table.shown_folders):
            spark.sql(
                f"ALTER TABLE {name} DROP "
                + ", ".join(map(_partition_clause, stale_partitions))
            )
        if new_partitions := set(table.shown_folders) - catalog_partitions:
            spark.sql(
                f"ALTER TABLE {name} ADD "
                + " ".join(map(_partition_clause, new_partitions))
            )
    else:
        table.compact()
        location = (
            f"{table.root.path}/{table.folders[0]}"
            if table.folders
            else _ensure_namespace_folder(warehouse)
        )
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(location)}")


def _ensure_namespace_folder(warehouse: Warehouse) -> str:
    """Return the path of the namespace directory, which exists but never contains files."""
    return f"{warehouse.root.path}/catalog"


def _partition_clause(folder: str) -> str:
    pairs = (segment.split("=") for segment in folder.split("/"))
    return (
        "PARTITION ("
        + ", ".join(f"{column} = '{value}'" for column, value in pairs)
        + ")"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
