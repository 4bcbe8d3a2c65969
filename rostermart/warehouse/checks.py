"""Data quality checks for constraints that Parquet doesn't enforce: keys, grain and required columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, lit

from rostermart.functions.dates import date_from_key, month_start
from rostermart.operators.joins import union_by_name
from rostermart.schemas import (
    DIMENSIONS,
    FACT_ATTENDANCE,
    FACTS,
    STAR_TABLES,
    Dimension,
    Fact,
    TableSpec,
)
from rostermart.star import Star


def count_table_rows(
    star: Star,
    tables: Iterable[TableSpec] = STAR_TABLES,
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Return one row per `table_name` with its `row_count`.

    Pass column `statistics` refreshed since the last change to the star schema to avoid recounting its tables.
    """
    if statistics is None:
        return union_by_name(
            _count_rows(star.table(table_spec), table_spec) for table_spec in tables
        )
    first_columns = [
        f"{table_spec.name}.{table_spec.columns[0]}" for table_spec in tables
    ]
    is_first_column = concat_ws(".", "table_name", "column_name").isin(first_columns)
    return statistics.where(is_first_column).select("table_name", "row_count")


def find_key_violations(star: Star) -> DataFrame:
    """Find duplicate dimension keys, fact grain violations and nulls in required columns.

    `member` is the duplicate key or, for a grain violation, the employee ID; `period_start` identifies its period.
    """
    return union_by_name(
        [_find_grain_violations(star, fact) for fact in FACTS]
        + [_find_duplicate_keys(star, dimension) for dimension in DIMENSIONS]
        + [_find_null_violations(star, table_spec) for table_spec in STAR_TABLES]
    )


def count_orphaned_facts(star: Star) -> DataFrame:
    """For each foreign key, count the fact rows and distinct keys with no match in the dimension.

    Raises `TypeError` if the fact and dimension key types differ, since the counts would be unreliable.
    """
    return union_by_name(
        _count_orphans(star, fact, dimension)
        for fact in FACTS
        for dimension in fact.dimensions
    )


def _count_rows(df: DataFrame, table_spec: TableSpec) -> DataFrame:
    return df.selectExpr(f"'{table_spec.name}' AS table_name", "count(*) AS row_count")


def _find_grain_violations(star: Star, fact: Fact) -> DataFrame:
    event_date = date_from_key("date_sk")
    period = event_date if fact is FACT_ATTENDANCE else month_start(event_date)
    df = star.join(fact, ["employee_id"]).select(
        col("employee_id").alias("member"), period.alias("period_start")
    )
    return _find_duplicates(df, fact, "broken_grain")


def _find_duplicate_keys(star: Star, dimension: Dimension) -> DataFrame:
    duplicates_df = _find_duplicates(
        star.table(dimension).select(col(dimension.key).alias("member")),
        dimension,
        "repeated_key",
    )
    return duplicates_df.withColumn("member", col("member").cast("string"))


def _find_duplicates(
    df: DataFrame, table_spec: TableSpec, violation_type: str
) -> DataFrame:
    duplicates_df = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("row_count"))
        .where("row_count > 1")
    )
    return duplicates_df.selectExpr(
        f"'{table_spec.name}' AS table_name", f"'{violation_type}' AS problem", "*"
    )


def _find_null_violations(star: Star, table_spec: TableSpec) -> DataFrame:
    null_predicate = " OR ".join(
        f"{field.name} IS NULL" for field in table_spec.fields if field.required
    )
    count_df = _count_rows(star.table(table_spec).where(null_predicate), table_spec)
    return count_df.where("row_count > 0").withColumn(
        "problem", lit("null_in_required_column")
    )


def _count_orphans(star: Star, fact: Fact, dimension: Dimension) -> DataFrame:
    key = dimension.key
    fact_df = star.table(fact).select(key)
    dim_df = star.table(dimension).select(key)
    if fact_df.dtypes != dim_df.dtypes:
        raise TypeError(
            f"{fact.name} has {fact_df.dtypes[0]}, but {dimension.name} has {dim_df.dtypes[0]}"
        )
    return (
        fact_df.groupBy(key)
        .agg(count("*").alias("facts"))
        .join(dim_df.distinct().withColumn("is_known", lit(True)), key, "left")
        .selectExpr(
            f"'{fact.name}' AS fact_name",
            f"'{key}' AS column_name",
            "coalesce(sum(facts), 0) AS checked_rows",
            "coalesce(sum(facts) FILTER (WHERE is_known IS NULL), 0) AS orphan_rows",
            "count_if(is_known IS NULL) AS orphan_keys",
        )
    )
