"""Later loads into an existing warehouse give what one fresh load would, whatever comes late or twice."""

from shutil import copy

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from rostermart.errors import LoadError
from rostermart.operators.holidays import build_holiday_table
from rostermart.plans.headcount.summaries import kpi_summary
from rostermart.plans.loading.deliveries import (
    load_holiday_delivery,
    roll_headcount_snapshot,
)
from rostermart.plans.loading.facts import (
    load_fact_attendance,
    load_fact_payroll,
    retry_dropped_facts,
)
from rostermart.plans.plain_sql import load_sql_queries
from rostermart.plans.predictions.risk_scores import (
    attrition_risk_profile,
    warehouse_risk_drillthrough,
)
from rostermart.plans.quality.loaded_star import (
    reconcile_csv_delivery,
    reconcile_row_counts,
)
from rostermart.schemas import (
    DIM_DATE,
    DIM_EMPLOYEE,
    EMPLOYEE_FEED,
    FACT_ATTENDANCE,
    FACT_HEADCOUNT,
    FACT_PAYROLL,
    HOLIDAY_FEED,
    PAYROLL_FEED,
)
from rostermart.warehouse.build import build, deliver, merge_extracts
from rostermart.warehouse.deliveries import load_delivery
from rostermart.warehouse.dimension_loads import load_dimensions
from rostermart.warehouse.fact_loads import (
    append_pending_deliveries,
    catch_up_facts,
    build_delivery_ledger,
    restate_payroll,
)
from rostermart.warehouse.store import Warehouse
from tests.five_employees import ATTENDANCE, EMPLOYEES, PAYROLL, TRANSFER
from tests.support import (
    Stopped,
    arrow_table,
    day,
    make_feed_df,
    rows_of,
    run_sql,
    stopping_before_commit,
    write_csv,
    write_extracts,
)


@pytest.fixture
def warehouse(spark):
    warehouse = Warehouse(spark)
    load_dimensions(warehouse, make_feed_df(spark, EMPLOYEE_FEED, EMPLOYEES))
    return warehouse


def test_late_parts_and_older_deliveries_load_once(spark, tmp_path):
    extracts = write_extracts(tmp_path / "extracts", EMPLOYEES)
    path = str(tmp_path / "late-parts")
    parts = tmp_path / "extracts" / f"{PAYROLL_FEED.name}.parquet"
    parts.unlink()
    parts.mkdir()

    def net_pay_after(name, payments):
        pq.write_table(
            arrow_table(PAYROLL_FEED.schema, payments), parts / f"{name}.parquet"
        )
        return [
            amount
            for (amount,) in rows_of(
                load_fact_payroll(spark, extracts, path), "net_pay"
            )
        ]

    assert net_pay_after("february", PAYROLL[4:6]) == [5500, 6000]
    assert net_pay_after("late part with a copy", PAYROLL[5:]) == [
        4250,
        5500,
        5500,
        6000,
    ]
    everything = [4000, 4250, 5500, 5500, 5500, 6000, 6500]
    assert net_pay_after("february", PAYROLL[:6]) == everything
    assert net_pay_after("february", PAYROLL[5::-1]) == everything
    ledger = build_delivery_ledger(build(spark, extracts, path), FACT_PAYROLL)
    assert rows_of(ledger, "delivery", "source_rows", "loaded_rows") == [
        (20240131, 4, 3),
        (20240229, 4, 4),
    ]


def test_a_late_part_does_not_bring_back_restated_payments(spark, warehouse):
    delivered = [
        PAYROLL[0],
        {**PAYROLL[0], "net_pay_usd": 7, "load_date": "2024-03-31"},
    ]
    append_pending_deliveries(
        warehouse, FACT_PAYROLL, make_feed_df(spark, PAYROLL_FEED, delivered)
    )
    restate_payroll(
        warehouse, make_feed_df(spark, PAYROLL_FEED, delivered), day("2024-01-01"), 1
    )
    append_pending_deliveries(
        warehouse,
        FACT_PAYROLL,
        make_feed_df(spark, PAYROLL_FEED, [*delivered, PAYROLL[1]]),
    )
    assert rows_of(warehouse.table(FACT_PAYROLL).read(), "net_pay") == [(7,), (5500,)]


def test_a_csv_file_that_joins_a_folder_doubles_no_other(warehouse, tmp_path):
    for number, (payments, expected) in enumerate(
        [(PAYROLL[:3], 3), (PAYROLL[4:], 6), ([], 6)]
    ):
        write_csv(tmp_path / f"payroll_{number}.csv", PAYROLL_FEED, payments)
        load_delivery(warehouse, str(tmp_path), snapshots=False)
        assert warehouse.table(FACT_PAYROLL).read().count() == expected


def test_an_overflowing_payment_fails_only_when_it_becomes_a_fact(spark, warehouse):
    huge = {**PAYROLL[3], "monthly_salary_usd": "9999999999.99", "overtime_pay_usd": 1}
    append_pending_deliveries(
        warehouse, FACT_PAYROLL, make_feed_df(spark, PAYROLL_FEED, [huge, PAYROLL[0]])
    )
    assert warehouse.table(FACT_PAYROLL).read().count() == 1
    load_dimensions(
        warehouse,
        make_feed_df(
            spark, EMPLOYEE_FEED, [{"employee_id": "E9", "load_date": "2024-12-31"}]
        ),
    )
    with pytest.raises(Exception, match="gross_pay does not fit"):
        catch_up_facts(warehouse, FACT_PAYROLL)


def test_facts_loaded_ahead_of_their_extracts_end_on_the_same_versions(
    spark, messy_dir, tmp_path, monkeypatch
):
    def before_attendance_moves(table):
        return (
            table == FACT_ATTENDANCE.name
            and Warehouse(spark, str(tmp_path)).table(FACT_ATTENDANCE).folders
        )

    with stopping_before_commit(monkeypatch, before_attendance_moves), pytest.raises(
        Stopped
    ):
        retry_dropped_facts(spark, messy_dir, str(tmp_path))
    for job in (load_fact_payroll, load_fact_attendance):
        expected = run_sql(messy_dir, load_sql_queries()[job.__name__])
        assert rows_of(job(spark, messy_dir, str(tmp_path))) == rows_of(expected)


def test_a_late_extract_moves_facts_and_leaves_other_months_alone(
    spark, tmp_path, monkeypatch
):
    july = {**PAYROLL[0], "payroll_id": "July", "pay_date": "2024-07-31"}
    warehouse = build(
        spark,
        write_extracts(tmp_path, [*EMPLOYEES, TRANSFER], [*PAYROLL, july], ATTENDANCE),
        None,
    )
    payroll = warehouse.table(FACT_PAYROLL)
    versions = warehouse.table(DIM_EMPLOYEE)
    january, [(first_key,), _] = payroll.folders_of(
        [202401]
    ), surrogate_keys_by_start_date(versions)
    late = make_feed_df(
        spark,
        EMPLOYEE_FEED,
        [{**TRANSFER, "load_date": "2024-02-29", "gender": "outdated"}],
    )

    for stop in (DIM_EMPLOYEE.name, FACT_PAYROLL.name):
        with stopping_before_commit(monkeypatch, stop.__eq__), pytest.raises(Stopped):
            merge_extracts(Warehouse(spark, warehouse.root.path), late)
    for _ in range(2):
        warehouse.refresh()
        merge_extracts(warehouse, late)
        assert surrogate_keys_by_start_date(versions) == [(first_key,), (7,)]
        for fact, counts in {
            FACT_PAYROLL: [1, 2],
            FACT_ATTENDANCE: [5],
            FACT_HEADCOUNT: [1, 11],
        }.items():
            facts = warehouse.star().join(fact, ["gender"], {"employee_id": "E1"})
            expected = [
                (key, "Male", count) for key, count in zip((first_key, 7), counts)
            ]
            assert rows_of(facts.groupBy("employee_sk", "gender").count()) == expected
        assert payroll.folders_of([202401]) == january


def surrogate_keys_by_start_date(versions):
    return (
        versions.read()
        .where("employee_id = 'E1'")
        .orderBy("effective_start_date")
        .select("employee_sk")
        .collect()
    )


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    """The folders of extracts, of a made-up CSV delivery with a corrupted line, and of a warehouse that has both."""
    root = tmp_path_factory.mktemp("delivered")
    joiner = {
        **EMPLOYEES[0],
        "employee_id": "E9",
        "hire_date": "2024-12-02",
        "attrition_risk_score": 90,
    }
    employees = [
        {**row, "load_date": "2025-01-31"}
        for row in (joiner, {**EMPLOYEES[1], "attrition_risk_score": 10})
    ]
    paid = {**PAYROLL[0], "employee_id": "E9", "pay_date": "2025-01-31"}
    write_csv(root / "csv" / "employee.csv", EMPLOYEE_FEED, employees)
    write_csv(
        root / "csv" / "payroll.csv",
        PAYROLL_FEED,
        [paid, {**paid, "job_grade": "G0"}],
        ["too,short"],
    )
    holiday = {
        "holiday_date": "2025-03-03",
        "is_holiday_uk": True,
        "holiday_name": "Founders' Day",
    }
    write_csv(root / "csv" / "holidays.csv", HOLIDAY_FEED, [holiday])
    extracts = write_extracts(root / "extracts", EMPLOYEES, PAYROLL)
    path = str(root / "with-csv")
    build(spark, extracts, path)
    deliver(spark, str(root / "csv"), path)
    build(spark, extracts, path)
    return extracts, str(root / "csv"), path


def test_reconciliation_adds_up_after_a_csv_delivery(spark, delivered):
    extracts, delivery, path = delivered
    counts = ("source_rows", "lost_grade", "loaded_rows")
    assert rows_of(reconcile_row_counts(spark, extracts, path), *counts) == [
        (0, 0, 0),
        (9, 1, 8),
        (48, 0, 48),
    ]
    by_file = reconcile_csv_delivery(spark, extracts, path, delivery)
    assert rows_of(by_file, "file_name", "rejected_rows", *counts) == [
        (None, 0, 0, 0, 0),
        (None, 0, 7, 0, 7),
        ("payroll.csv", 1, 3, 1, 1),
    ]


def test_facts_of_no_known_delivery_fail_the_reconciliation(spark, warehouse, tmp_path):
    append_pending_deliveries(
        warehouse, FACT_PAYROLL, make_feed_df(spark, PAYROLL_FEED, PAYROLL[:1])
    )
    table = warehouse.table(FACT_PAYROLL)
    table.append(table.read().withColumn("delivery", lit(10**9)))
    with pytest.raises(LoadError, match="holds 2 rows, but its deliveries explain 1"):
        reconcile_csv_delivery(spark, write_extracts(tmp_path), warehouse.root.path)


def test_risk_reports_show_the_delivered_employees(spark, delivered):
    *_, path = delivered
    ranked = warehouse_risk_drillthrough(spark, path).dropna(subset="risk_rank")
    assert rows_of(ranked, "employee_id", "gross_pay", "risk_rank") == [
        ("E2", 7000, 2),
        ("E9", 8500, 1),
    ]
    assert rows_of(ranked.where("risk_rank = 1"), "avg_tenure_days") == [
        ((29 + 60) / 2,)
    ]
    assert ("E9", "Treasury", "G4", 90, 100_000, 29, 1) in rows_of(
        attrition_risk_profile(spark, path)
    )


def test_a_delivered_holiday_reaches_the_calendar_and_outlasts_a_build(
    spark, delivered
):
    holidays = (
        Warehouse(spark, delivered[-1]).table(DIM_DATE).read().where("is_holiday")
    )
    assert rows_of(holidays, "date_sk", *HOLIDAY_FEED.columns[1:]) == [
        (20250303, None, True, "Founders' Day")
    ]


def test_a_report_gets_months_that_the_warehouse_does_not_store(spark, delivered):
    assert rows_of(
        kpi_summary(spark, delivered[-1], day("2023-06-30")), "active_headcount"
    ) == [(2,)]


def test_a_holiday_list_overwrites_its_days_and_keeps_the_others(
    spark, data_root, tmp_path
):
    source = copy(data_root / "sf0.001" / f"{HOLIDAY_FEED.name}.parquet", tmp_path)
    listed = {row[0]: row[1:] for row in rows_of(pq.read_table(source))}
    by_rule = {
        row[0]: row[1:3] for row in rows_of(build_holiday_table(spark, 2015, 2030))
    }

    def expected(on):
        if on in listed:
            return on, True, *listed[on], "overwritten" if on in by_rule else "added"
        return (
            (on, True, *by_rule[on], None, "kept")
            if on in by_rule
            else (on, False, False, False, None, "none")
        )

    first, again = (
        rows_of(load_holiday_delivery(spark, str(tmp_path), str(tmp_path / "w")))
        for _ in range(2)
    )
    assert len(first) == 5844 and first == [expected(row[0]) for row in first]
    assert [row[:-1] for row in again] == [row[:-1] for row in first]
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    assert warehouse.table(DIM_DATE).notes["counts"]["total_holiday_flags"] == sum(
        row[1] for row in first
    )
    assert not warehouse.staging(HOLIDAY_FEED).folders


def test_rolling_the_snapshots_twice_changes_nothing(spark, tmp_path):
    folder = write_extracts(tmp_path / "data", EMPLOYEES[:1])
    path = str(tmp_path / "w")
    write_csv(
        tmp_path / "data" / "employee.csv",
        EMPLOYEE_FEED,
        [{**EMPLOYEES[0], "termination_date": "2024-12-15"}],
    )
    first, again = (
        rows_of(roll_headcount_snapshot(spark, folder, path)) for _ in range(2)
    )
    assert [row[2:] for row in first[-3:]] == [
        (1, 1, 0, 1, 1, 0),
        (1, 1, 0, 1, 0, 1),
        (0, 0, 0, 1, 0, 0),
    ]
    assert again == [(*row[:2], *row[5:], *row[5:]) for row in first]
