"""Repeated-absence alerts that later corrections can update or retract."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    sequence,
    trunc,
    unix_date,
    when,
)

from rostermart.functions.dates import month_key
from rostermart.functions.records import ABSENT, has_attendance_code
from rostermart.schemas import (
    ATTENDANCE_FEED,
    BIGINT,
    DATE,
    INT,
    MONTH_KEY,
    TEXT,
    Field,
    to_struct_type,
)
from rostermart.sources.tables import Table
from rostermart.streaming.journal import read_batch_entries, append_to_journal
from rostermart.streaming.runner import MicroBatch, StreamingLoad
from rostermart.warehouse.store import Warehouse

# An alert is raised for each absent day that is at least the fifth in a rolling 30-day window.
ALERT_THRESHOLD_DAYS = 5
WINDOW_DAYS = 30

_ALERT_SCHEMA = to_struct_type(
    (
        Field("employee_id", TEXT),
        Field("alert_date", DATE),
        Field("absent_days_30", BIGINT),
        Field("first_absent_date", DATE),
        Field(MONTH_KEY, INT),
    )
)
_ABSENCE_SCHEMA = to_struct_type(
    (
        Field("employee_id", TEXT),
        Field("absent_date", DATE),
        Field("sign", INT),
        Field(MONTH_KEY, INT),
    )
)


def open_alerts_table(warehouse: Warehouse) -> Table:
    """Open the table of active alerts, partitioned by alert month."""
    return warehouse.open("absence_alerts", _ALERT_SCHEMA, MONTH_KEY)


def standing_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the active alerts as of the latest batch."""
    return open_alerts_table(warehouse).read().drop(MONTH_KEY)


def compute_alerts(absences_df: DataFrame) -> DataFrame:
    """Compute alerts from distinct (`employee_id`, `absent_date`) pairs."""
    window = (
        Window.partitionBy("employee_id")
        .orderBy(unix_date("absent_date"))
        .rangeBetween(1 - WINDOW_DAYS, 0)
    )
    return absences_df.select(
        "employee_id",
        col("absent_date").alias("alert_date"),
        count("*").over(window).alias("absent_days_30"),
        F.min("absent_date").over(window).alias("first_absent_date"),
    ).where(col("absent_days_30") >= ALERT_THRESHOLD_DAYS)


def update_alerts(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Recompute alerts for employees whose absences the batch adds or retracts.

    Only month partitions within the rolling window of a changed date are read and rewritten.
    """
    alerts = open_alerts_table(warehouse)
    absences = warehouse.open("absence_entries", _ABSENCE_SCHEMA, MONTH_KEY)
    if not batch.is_new_to(alerts):
        return
    # Non-absence records keep only their ID and load date, to supersede an older absence that arrives late.
    records_df = batch.rows.select(
        "attendance_id",
        "load_date",
        when(has_attendance_code(ABSENT), col("employee_id")).alias("employee_id"),
        when(has_attendance_code(ABSENT), col("attendance_date")).alias("absent_date"),
    )
    journal = append_to_journal(warehouse, batch, records_df, "attendance_id")
    changes_df = read_batch_entries(journal, batch).dropna(
        subset=["employee_id", "absent_date"]
    )
    if batch.is_new_to(absences):
        absences.append(
            absences.draft(
                changes_df.withColumn(MONTH_KEY, month_key("absent_date")), writers=1
            ),
            batch.notes,
        )

    rewrite_months, read_months = _get_affected_months(changes_df)
    affected_ids_df = changes_df.select("employee_id").distinct()
    absences_df = (
        absences.read_folders(absences.folders_of(read_months))
        .groupBy("employee_id", "absent_date")
        .agg(F.sum("sign").alias("standing"))
        .where("standing > 0")
        .join(affected_ids_df, "employee_id", "left_semi")
    )
    recomputed_df = compute_alerts(absences_df).withColumn(
        MONTH_KEY, month_key("alert_date")
    )
    unaffected_df = alerts.read_folders(alerts.folders_of(rewrite_months)).join(
        affected_ids_df, "employee_id", "left_anti"
    )
    updated_df = unaffected_df.unionByName(
        recomputed_df.where(col(MONTH_KEY).isin(rewrite_months))
    )
    alerts.append(
        alerts.draft(updated_df, writers=1), batch.notes, replacing=rewrite_months
    )


def _get_affected_months(changes_df: DataFrame) -> tuple[list[int], list[int]]:
    """Return the months whose alerts may change, and the months of absences needed to recompute them."""

    def explode_months(start: Column, end: Column) -> Column:
        return explode(sequence(trunc(start, "month"), end, expr("INTERVAL 1 MONTH")))

    absent_date = col("absent_date")
    alert_month = col("redone")
    return (
        changes_df.select(absent_date)
        .distinct()
        .select(
            explode_months(absent_date, absent_date + (WINDOW_DAYS - 1)).alias("redone")
        )
        .withColumn(
            "needed", explode_months(alert_month - (WINDOW_DAYS - 1), alert_month)
        )
        .agg(collect_set(month_key("redone")), collect_set(month_key("needed")))
        .collect()[0]
    )


ABSENCE_ALERTS = StreamingLoad(
    "absence_alerts",
    ATTENDANCE_FEED,
    ("attendance_id", "employee_id", "attendance_date", "attendance_code", "load_date"),
    update_alerts,
)
