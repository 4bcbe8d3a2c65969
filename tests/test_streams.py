"""Tests for streaming loads with split deliveries, out-of-order data (where supported) and mid-batch failures."""

import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rostermart.plans.plain_sql import load_sql_queries
from rostermart.schemas import (
    ATTENDANCE_FEED,
    DIM_EMPLOYEE,
    EMPLOYEE_FEED,
    FACT_ATTENDANCE,
    PAYROLL_FEED,
)
from rostermart.sources.extracts import Extracts
from rostermart.streaming import journal
from rostermart.streaming.absence_alerts import (
    ABSENCE_ALERTS,
    open_alerts_table,
    standing_alerts,
)
from rostermart.streaming.daily_absence import (
    DAILY_ABSENCE,
    daily_absence,
    open_pending_records_table,
    open_rejected_records_table,
)
from rostermart.streaming.payroll_totals import PAYROLL_TOTALS, payroll_totals
from rostermart.streaming.runner import MicroBatch
from rostermart.streaming.star_loads import ATTENDANCE_FACTS, EMPLOYEE_HISTORY
from rostermart.warehouse.corrections import match_existing_records
from rostermart.warehouse.dimension_loads import load_dimensions
from rostermart.warehouse.fact_loads import (
    append_pending_deliveries,
    build_delivery_ledger,
)
from rostermart.warehouse.store import Warehouse
from tests.five_employees import ATTENDANCE, EMPLOYEES, PAYROLL, TRANSFER
from tests.support import (
    Stopped,
    arrow_table,
    assert_same_rows,
    day,
    executed_plan,
    make_feed_df,
    rows_of,
    run_sql,
    stopping_before_commit,
)


class StreamHarness:
    """Write input files and run a streaming load on them. Each run restarts from persisted state only."""

    def __init__(self, spark, load, folder):
        self.spark = spark
        self.load = load
        self.folder = folder
        self.files = 0
        (folder / "inbox").mkdir()

    @property
    def warehouse(self):
        return Warehouse(self.spark, str(self.folder / "warehouse"))

    def add(self, rows):
        self.files += 1
        table = (
            arrow_table(self.load.feed.schema, rows) if isinstance(rows, list) else rows
        )
        pq.write_table(table, self.folder / "arriving.parquet")
        (self.folder / "arriving.parquet").rename(
            self.folder / "inbox" / f"{self.files}.parquet"
        )

    def run(self, *files):
        for rows in files:
            self.add(rows)
        self.load.start(self.warehouse, str(self.folder / "inbox")).awaitTermination()
        return self.warehouse


def apply_batch(load, warehouse, batch_id, records):
    batch_df = make_feed_df(warehouse.spark, load.feed, records).select(*load.columns)
    load.apply(warehouse, MicroBatch(load.name, batch_id, batch_df))


def streamed_facts(warehouse):
    facts_df = warehouse.star().join(FACT_ATTENDANCE, ["effective_start_date"])
    return facts_df.selectExpr(
        "attendance_id",
        "effective_start_date AS version_start",
        "date_sk",
        "hours_worked",
    )


def streamed_history(warehouse):
    return (
        warehouse.table(DIM_EMPLOYEE)
        .read()
        .drop("employee_sk", "first_name", "last_name")
    )


@pytest.mark.parametrize(
    ("load", "read", "in_order", "stop_before"),
    [
        (ATTENDANCE_FACTS, streamed_facts, False, FACT_ATTENDANCE.name),
        (EMPLOYEE_HISTORY, streamed_history, False, DIM_EMPLOYEE.name),
        (PAYROLL_TOTALS, payroll_totals, False, "payroll_totals"),
        (DAILY_ABSENCE, daily_absence, True, "daily_absence_open"),
        (ABSENCE_ALERTS, standing_alerts, False, "absence_alerts"),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_output_is_unaffected_by_failures_and_batch_boundaries(
    spark, messy_dir, tmp_path, monkeypatch, load, read, in_order, stop_before
):
    rows = pq.read_table(f"{messy_dir}/{load.feed.name}.parquet")
    rows = rows.take(random.Random(1).sample(range(len(rows)), len(rows)))
    rows, batch_size = rows.sort_by("load_date") if in_order else rows, len(rows) // 3
    harness = StreamHarness(spark, load, tmp_path)
    if load is ATTENDANCE_FACTS:
        load_dimensions(harness.warehouse, Extracts(spark, messy_dir).employees)

    harness.run(rows[:batch_size])
    with stopping_before_commit(monkeypatch, stop_before.__eq__), pytest.raises(
        StreamingQueryException
    ):
        harness.run(rows[batch_size : 2 * batch_size])

    def apply_then_fail(warehouse, batch):
        load.apply(warehouse, batch)
        raise Stopped

    harness.load = replace(load, apply=apply_then_fail)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        harness.run()
    harness.load = load
    actual_df = read(harness.run(rows[2 * batch_size :]))
    expected = run_sql(messy_dir, load_sql_queries()[f"stream_{load.name}"]).select(
        actual_df.columns
    )
    assert expected.num_rows
    assert_same_rows(rows_of(actual_df), rows_of(expected))


def test_backfill_is_idempotent_as_history_grows(spark, messy_dir):
    warehouse = Warehouse(spark)
    extracts = Extracts(spark, messy_dir)
    load_dimensions(warehouse, extracts.employees)
    for cutoff_date in ("2024-06-30", "2024-12-31", "2024-12-31"):
        ATTENDANCE_FACTS.backfill(
            warehouse,
            extracts.attendance.where(f"load_date <= '{cutoff_date}'"),
            batches=1,
        )
    actual_df = streamed_facts(warehouse)
    expected = run_sql(messy_dir, load_sql_queries()["stream_attendance_facts"]).select(
        actual_df.columns
    )
    assert rows_of(actual_df) == rows_of(expected)


def test_backfill_loads_older_deliveries_and_late_part_files(spark):
    warehouse = Warehouse(spark)
    for payments in (PAYROLL[4:6], PAYROLL):
        PAYROLL_TOTALS.backfill(
            warehouse, make_feed_df(spark, PAYROLL_FEED, payments), batches=1
        )
    assert rows_of(
        payroll_totals(warehouse).selectExpr("sum(payment_count)", "sum(total_net)")
    ) == [(7, 32750)]


def test_stream_completes_delivery_partially_loaded_by_batch_job(spark):
    warehouse = Warehouse(spark)
    load_dimensions(warehouse, make_feed_df(spark, EMPLOYEE_FEED, EMPLOYEES))
    append_pending_deliveries(
        warehouse, FACT_ATTENDANCE, make_feed_df(spark, ATTENDANCE_FEED, ATTENDANCE[:2])
    )
    for batch_id, records in enumerate([ATTENDANCE, ATTENDANCE[4:]]):
        apply_batch(ATTENDANCE_FACTS, warehouse, batch_id, records)
    assert [
        key % 100
        for (key,) in rows_of(warehouse.table(FACT_ATTENDANCE).read(), "date_sk")
    ] == [1, 2, 3, 4, 5, 5]


def test_batch_and_stream_loads_of_same_feed_do_not_duplicate_rows(spark, messy_dir):
    warehouse = Warehouse(spark)
    extracts = Extracts(spark, messy_dir)
    load_dimensions(warehouse, extracts.employees)
    append_pending_deliveries(
        warehouse, FACT_ATTENDANCE, extracts.attendance, until=day("2024-06-30")
    )
    ATTENDANCE_FACTS.backfill(warehouse, extracts.attendance, batches=1)
    assert (
        append_pending_deliveries(warehouse, FACT_ATTENDANCE, extracts.attendance) == []
    )
    expected_count = run_sql(
        messy_dir, load_sql_queries()["stream_attendance_facts"]
    ).num_rows
    ledger_df = build_delivery_ledger(warehouse, FACT_ATTENDANCE).selectExpr(
        "sum(source_rows)", "sum(loaded_rows)"
    )
    assert rows_of(ledger_df) == [(extracts.attendance.count(), expected_count)]
    assert warehouse.table(FACT_ATTENDANCE).read().count() == expected_count


def test_running_stream_picks_up_employee_versions_added_by_another_job(
    spark, tmp_path
):
    harness = StreamHarness(spark, ATTENDANCE_FACTS, tmp_path)
    query = ATTENDANCE_FACTS.start(
        harness.warehouse, str(tmp_path / "inbox"), every="1 second"
    )
    try:
        for employee in (EMPLOYEES[0], TRANSFER):
            load_dimensions(
                harness.warehouse, make_feed_df(spark, EMPLOYEE_FEED, [employee])
            )
            harness.add([{**ATTENDANCE[0], "attendance_date": employee["load_date"]}])
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(streamed_facts(harness.warehouse), "version_start") == [
        (day("1900-01-01"),),
        (day("2024-06-30"),),
    ]


def test_correction_moves_payment_between_groups_and_can_leave_null_sum(
    spark, tmp_path
):
    harness = StreamHarness(spark, PAYROLL_TOTALS, tmp_path)
    january = day("2024-01-01")
    payment = {
        "payroll_id": "P1",
        "pay_date": january,
        "department": "Risk",
        "net_pay_usd": 5,
        "load_date": "2024-02-01",
    }
    initial_warehouse = harness.run(
        [payment, {**payment, "payroll_id": "P2", "net_pay_usd": None}]
    )
    assert rows_of(payroll_totals(initial_warehouse)) == [(january, "Risk", 2, None, 5)]
    corrected_warehouse = harness.run(
        [{**payment, "department": None, "load_date": "2024-03-01"}]
    )
    assert rows_of(payroll_totals(corrected_warehouse)) == [
        (january, None, 1, None, 5),
        (january, "Risk", 1, None, None),
    ]


def make_absence_record(event_date, load_date, **overrides):
    record = {
        "attendance_id": event_date,
        "employee_id": "E1",
        "attendance_date": event_date,
        "attendance_code": "A",
    }
    return {**record, "load_date": load_date, **overrides}


def test_alert_is_raised_updated_and_retracted(spark, tmp_path):
    harness = StreamHarness(spark, ABSENCE_ALERTS, tmp_path)

    def load_and_get_alerts(*records):
        return rows_of(
            open_alerts_table(harness.run(list(records))).read(),
            "alert_date",
            "absent_days_30",
        )

    dates = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04", "2024-01-30"]
    assert load_and_get_alerts(
        *(make_absence_record(date, "2024-02-01") for date in dates)
    ) == [(day("2024-01-30"), 5)]
    assert load_and_get_alerts(make_absence_record("2024-01-05", "2024-02-02")) == [
        (day("2024-01-05"), 5),
        (day("2024-01-30"), 6),
    ]
    assert (
        load_and_get_alerts(
            *(
                make_absence_record(date, "2024-02-03", attendance_code="P")
                for date in dates[:2]
            )
        )
        == []
    )


def test_single_absence_does_not_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    dates = [
        f"2024-{month:02}-0{day_of_month}"
        for month in (1, 6, 11)
        for day_of_month in range(1, 6)
    ]
    apply_batch(
        ABSENCE_ALERTS,
        warehouse,
        0,
        [make_absence_record(date, "2024-12-01") for date in dates],
    )
    unaffected_folders = open_alerts_table(warehouse).folders_of([202401, 202411])
    # Deliberately corrupt the files in the unaffected partitions so that any attempt to read them fails.
    for month in (202401, 202411):
        for file in tmp_path.glob(f"absence_*/*/month_key={month}/*.parquet"):
            file.write_bytes(b"unreadable")
    apply_batch(
        ABSENCE_ALERTS, warehouse, 1, [make_absence_record("2024-05-31", "2024-12-02")]
    )
    june_alerts_df = open_alerts_table(warehouse).read().where("month_key = 202406")
    assert rows_of(june_alerts_df, "alert_date", "absent_days_30") == [
        (day("2024-06-04"), 5),
        (day("2024-06-05"), 6),
    ]
    assert (
        open_alerts_table(warehouse).folders_of([202401, 202411])
        == unaffected_folders
        != []
    )


def test_batch_without_changes_does_not_rewrite_history(spark):
    warehouse = Warehouse(spark)
    apply_batch(EMPLOYEE_HISTORY, warehouse, 0, EMPLOYEES)
    folders_before = warehouse.table(DIM_EMPLOYEE).folders
    apply_batch(
        EMPLOYEE_HISTORY, warehouse, 1, [{**EMPLOYEES[0], "load_date": "2024-02-01"}]
    )
    assert warehouse.table(DIM_EMPLOYEE).folders == folders_before


def test_journal_compacts_folders_and_pushes_down_id_lookups(spark, monkeypatch):
    monkeypatch.setattr(journal, "MERGE_FOLDERS", 2)
    warehouse = Warehouse(spark)
    correction = {**PAYROLL[0], "net_pay_usd": 500, "load_date": "2024-12-31"}
    for batch_id, payment in enumerate([*PAYROLL[:4], correction]):
        apply_batch(PAYROLL_TOTALS, warehouse, batch_id, [payment])
    assert rows_of(
        payroll_totals(warehouse).selectExpr("sum(payment_count)", "sum(total_net)")
    ) == [(4, 11000)]
    journal_table = warehouse.open("payroll_totals_journal", PAYROLL_FEED.schema)
    assert len(journal_table.folders) == 2
    matched_df = match_existing_records(
        journal_table, make_feed_df(spark, PAYROLL_FEED, [correction]), "payroll_id"
    ).rows
    assert "EqualTo(payroll_id,P0)" in executed_plan(matched_df)


def test_day_is_finalized_after_two_weeks_and_its_records_are_dropped(spark, tmp_path):
    harness = StreamHarness(spark, DAILY_ABSENCE, tmp_path)
    harness.run(
        [
            make_absence_record("2024-01-01", "2024-01-02"),
            make_absence_record("2024-01-02", "2024-01-16"),
        ]
    )
    late_records = [
        make_absence_record("2024-01-01", load_date, attendance_code="P")
        for load_date in ("2024-01-03", "2024-01-16")
    ]
    warehouse = harness.run(
        [
            *late_records,
            make_absence_record("2024-01-02", "2024-01-16", attendance_id="other"),
        ]
    )
    assert rows_of(daily_absence(warehouse), "attendance_date", "absent_count") == [
        (day("2024-01-01"), 1),
        (day("2024-01-02"), 2),
    ]
    assert (
        rows_of(open_pending_records_table(warehouse).read(), "attendance_date")
        == [(day("2024-01-02"),)] * 2
    )
    assert open_rejected_records_table(warehouse).read().count() == 2
