"""Helpers for building small test inputs and comparing results."""

import csv
import io
import math
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType

from rostermart.schemas import (
    ATTENDANCE_FEED,
    EMPLOYEE_FEED,
    HOLIDAY_FEED,
    PAYROLL_FEED,
)
from rostermart.sources.folders import MetadataLog

day = date.fromisoformat


class Stopped(Exception):
    """Raised to simulate the job being killed."""


def arrow_table(schema: StructType, records) -> pa.Table:
    """Convert records to a typed Arrow table. Dates may be ISO strings, and missing columns are null."""

    def cast_value(value, data_type):
        if isinstance(data_type, DateType) and isinstance(value, str):
            return day(value)
        return (
            Decimal(str(value))
            if isinstance(data_type, DecimalType) and value is not None
            else value
        )

    rows = [
        {
            field.name: cast_value(record.get(field.name), field.dataType)
            for field in schema
        }
        for record in records
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, ddl: str, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        arrow_table(schema, (dict(zip(schema.names, row)) for row in rows))
    )


def make_feed_df(spark, feed, records):
    """Create a DataFrame with the feed's schema. Columns omitted from a record are null."""
    return spark.createDataFrame(arrow_table(feed.schema, records))


def write_extracts(
    output_dir: Path, employees=(), payroll=(), attendance=(), holidays=()
) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    records_by_feed = {
        EMPLOYEE_FEED: employees,
        PAYROLL_FEED: payroll,
        ATTENDANCE_FEED: attendance,
        HOLIDAY_FEED: holidays,
    }
    for feed, records in records_by_feed.items():
        pq.write_table(
            arrow_table(feed.schema, records), output_dir / f"{feed.name}.parquet"
        )
    return str(output_dir)


def csv_line(feed, record) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        record.get(name) for name in feed.columns
    )
    return buffer.getvalue()


def write_csv(path: Path, feed, records, extra_lines=()) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [
        ",".join(feed.columns),
        *(csv_line(feed, record) for record in records),
        *extra_lines,
    ]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


def run_sql(data_dir, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(query).to_arrow_table()


def rows_of(table, *columns) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    if not isinstance(table, pa.Table):
        table = (table.select(*columns) if columns else table).toArrow()

    def sort_key(row):
        return [
            (
                (0,)
                if value is None
                else (1, round(value, 5) if isinstance(value, float) else value)
            )
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    def values_match(left, right):
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not all(map(values_match, left, right))
    ]
    assert not mismatches, f"first of {len(mismatches)} differing rows: {mismatches[0]}"
    assert [len(row) for row in actual] == [len(row) for row in expected]


def executed_plan(df) -> str:
    """Return the physical plan, which is the final adaptive (AQE) plan if the DataFrame has been executed."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_before_commit(monkeypatch, should_stop):
    """Simulate a crash after a load writes its files but before it commits. `should_stop` receives the table name."""
    original_add = MetadataLog.add

    def add_or_stop(metadata_log, record):
        if should_stop(Path(metadata_log._folder.path).parent.name):
            raise Stopped
        original_add(metadata_log, record)

    with monkeypatch.context() as patch:
        patch.setattr(MetadataLog, "add", add_or_stop)
        yield
