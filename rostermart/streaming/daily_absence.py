"""Daily absence counts per department, with each day finalized after two weeks."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, expr
from pyspark.sql.types import StructType

from rostermart.functions.arithmetic import safe_divide
from rostermart.functions.records import ABSENT, ON_LEAVE, has_attendance_code
from rostermart.operators.latest import record_grouping_keys, get_latest_records
from rostermart.schemas import (
    ATTENDANCE_FEED,
    BIGINT,
    DATE,
    TEXT,
    Field,
    to_struct_type,
)
from rostermart.session import run_concurrently
from rostermart.sources.tables import Table
from rostermart.streaming.runner import MicroBatch, StreamingLoad
from rostermart.warehouse.store import Warehouse

ALLOWED_LATENESS_DAYS = 14

_COLUMNS = (
    "attendance_id",
    "attendance_date",
    "attendance_code",
    "department",
    "load_date",
)
_RECORD_SCHEMA = StructType([ATTENDANCE_FEED.schema[name] for name in _COLUMNS])
_COUNTS_SCHEMA = to_struct_type(
    (
        Field("attendance_date", DATE),
        Field("department", TEXT),
        Field("record_count", BIGINT),
        Field("absent_count", BIGINT),
        Field("leave_count", BIGINT),
    )
)


def daily_absence(warehouse: Warehouse) -> DataFrame:
    """Return daily counts and absence rates, including days that are not yet finalized."""
    return (
        _open_counts_table(warehouse)
        .read()
        .withColumn("absence_rate", safe_divide("absent_count", "record_count"))
    )


def open_rejected_records_table(warehouse: Warehouse) -> Table:
    """Open the table of records rejected as undated, future-dated or too late."""
    return warehouse.open("daily_absence_untimely", _RECORD_SCHEMA)


def open_pending_records_table(warehouse: Warehouse) -> Table:
    """Open the table of records for days not yet finalized. Only these can still be corrected."""
    return warehouse.open("daily_absence_open", _RECORD_SCHEMA)


def update_daily_absence(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Recompute counts for open days with the batch's on-time rows, then finalize days past the allowed lateness.

    The watermark is the latest delivery date. Pending records are committed last, so a
    replayed batch starts from the same state as its first attempt.
    """
    counts = _open_counts_table(warehouse)
    rejected = open_rejected_records_table(warehouse)
    pending = open_pending_records_table(warehouse)
    if not batch.is_new_to(pending):
        return
    cutoff_date = date.fromisoformat(
        pending.notes.get("open_from", date.min.isoformat())
    )
    is_open = expr(f"attendance_date >= DATE '{cutoff_date}'")
    is_on_time = (
        is_open
        & datediff("load_date", "attendance_date").between(0, ALLOWED_LATENESS_DAYS)
    ).eqNullSafe(True)
    on_time_df = batch.rows.where(is_on_time)
    candidates_df = pending.read().unionByName(on_time_df)

    def write_rejected_records() -> None:
        if batch.is_new_to(rejected):
            rejected.append(batch.rows.where(~is_on_time), batch.notes)

    latest_df, watermark, _ = run_concurrently(
        warehouse.spark,
        lambda: pending.draft(
            get_latest_records(
                candidates_df, *record_grouping_keys("attendance_id"), "attendance_date"
            )
        ).rows,
        lambda: on_time_df.agg(F.max("load_date")).collect()[0][0],
        write_rejected_records,
    )
    if watermark:
        cutoff_date = max(
            cutoff_date, watermark - timedelta(days=ALLOWED_LATENESS_DAYS)
        )

    def update_counts() -> None:
        if batch.is_new_to(counts):
            counts.overwrite(
                counts.read()
                .where(~is_open)
                .unionByName(_aggregate_daily_counts(latest_df)),
                batch.notes,
            )

    pending_df = latest_df.where(f"attendance_date >= DATE '{cutoff_date}'")
    pending_draft, _ = run_concurrently(
        warehouse.spark, lambda: pending.draft(pending_df), update_counts
    )
    pending.overwrite(
        pending_draft, batch.notes | {"open_from": cutoff_date.isoformat()}
    )
    pending.remove_own_unused_files()


def _aggregate_daily_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("attendance_date", "department").agg(
        count("*").alias("record_count"),
        count_if(has_attendance_code(ABSENT)).alias("absent_count"),
        count_if(has_attendance_code(ON_LEAVE)).alias("leave_count"),
    )


def _open_counts_table(warehouse: Warehouse) -> Table:
    return warehouse.open("daily_absence", _COUNTS_SCHEMA)


DAILY_ABSENCE = StreamingLoad(
    "daily_absence", ATTENDANCE_FEED, _COLUMNS, update_daily_absence
)
