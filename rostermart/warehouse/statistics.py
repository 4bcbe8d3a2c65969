"""Column-level statistics for the star schema.

Committed folders are immutable, and their counts, min/max values and HLL sketches can be merged
across folders. Each folder is therefore profiled only once, and a refresh after a load reads only
the data written by that load.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import BinaryType, NumericType

from rostermart.operators.joins import union_by_name
from rostermart.schemas import (
    BIGINT,
    DATE,
    MONEY_TOTAL,
    STAR_TABLES,
    TEXT,
    Field,
    TableSpec,
    to_struct_type,
)
from rostermart.sources.tables import Table, create_df_from_records
from rostermart.warehouse.store import Warehouse

_SUMMARY_FIELDS = (
    Field("table_name", TEXT),
    Field("column_name", TEXT),
    Field("row_count", BIGINT),
    Field("null_count", BIGINT),
    Field("min_number", MONEY_TOTAL),
    Field("max_number", MONEY_TOTAL),
    Field("min_date", DATE),
    Field("max_date", DATE),
)
_PROFILE_SCHEMA = to_struct_type(
    (*_SUMMARY_FIELDS, Field("folder", TEXT), Field("sketch", BinaryType()))
)


def read_column_statistics(warehouse: Warehouse) -> DataFrame:
    """Read the statistics from the last refresh. All are exact except `distinct_count` (about 2% error)."""
    return _statistics_table(warehouse).read()


def update_statistics(warehouse: Warehouse) -> None:
    """Profile new folders, drop the profiles of replaced folders, and write per-column aggregates."""
    spark = warehouse.spark
    tables = {spec: warehouse.table(spec) for spec in STAR_TABLES}
    profiles = warehouse.open("folder_profiles", _PROFILE_SCHEMA)
    active_folders = [
        folder for table in tables.values() for folder in table.shown_folders
    ]
    profiled_folders = set(profiles.notes.get("folders", []))
    retained_df = profiles.read().join(
        create_df_from_records(
            spark, [{"folder": folder} for folder in active_folders], _PROFILE_SCHEMA
        ),
        "folder",
        "left_semi",
    )
    new_dfs = (
        _profile_new_folders(table, spec, profiled_folders)
        for spec, table in tables.items()
    )
    profiles.overwrite(
        union_by_name([retained_df, *new_dfs]), {"folders": active_folders}
    )

    # Empty tables have no folders, so add placeholder rows to report zero counts for their columns.
    placeholders = [
        {"table_name": spec.name, "column_name": name}
        for spec in STAR_TABLES
        for name in spec.columns
    ]
    statistics_df = (
        union_by_name(
            [
                profiles.read(),
                create_df_from_records(spark, placeholders, _PROFILE_SCHEMA),
            ]
        )
        .groupBy("table_name", "column_name")
        .agg(
            expr("coalesce(sum(row_count), 0) AS row_count"),
            expr("coalesce(sum(null_count), 0) AS null_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_count"),
            *(
                expr(f"{agg}({agg}_{kind}) AS {agg}_{kind}")
                for kind in ("number", "date")
                for agg in ("min", "max")
            ),
        )
    )
    _statistics_table(warehouse).overwrite(statistics_df)


def _statistics_table(warehouse: Warehouse) -> Table:
    return warehouse.open(
        "table_statistics",
        to_struct_type((*_SUMMARY_FIELDS, Field("distinct_count", BIGINT))),
    )


def _profile_new_folders(
    table: Table, spec: TableSpec, profiled_folders: set[str]
) -> DataFrame:
    """Return one profile row per column for each table folder not in `profiled_folders`."""
    summaries = expr(
        f"array({', '.join(map(_column_summary_sql, spec.fields))}) AS summaries"
    )
    new_folders = [
        folder for folder in table.shown_folders if folder not in profiled_folders
    ]
    summaries_df = table.aggregate_folders(new_folders, summaries)
    return summaries_df.selectExpr(
        f"'{spec.name}' AS table_name", "folder", "inline(summaries)"
    )


def _column_summary_sql(field: Field) -> str:
    """Build the SQL that aggregates one column into a struct whose type is the same for all columns."""
    name = field.name
    min_max_exprs = (f"min({name})", f"max({name})")
    min_number, max_number = (
        min_max_exprs if isinstance(field.type, NumericType) else ("NULL", "NULL")
    )
    min_date, max_date = min_max_exprs if field.type == DATE else ("NULL", "NULL")
    return f"""struct(
        '{name}' AS column_name,
        count(*) AS row_count,
        count(*) - count({name}) AS null_count,
        hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name}))) AS sketch,
        CAST({min_number} AS decimal(22,2)) AS min_number,
        CAST({max_number} AS decimal(22,2)) AS max_number,
        CAST({min_date} AS date) AS min_date,
        CAST({max_date} AS date) AS max_date)"""
