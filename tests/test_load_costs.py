"""Tests for the scan and shuffle costs of loads. All IDs and amounts are synthetic."""

import re
from contextlib import contextmanager
from datetime import date, timedelta

import pytest

from rostermart.errors import LoadError
from rostermart.operators.facts import payroll_events, resolve_keys
from rostermart.plans.loading.whole_star import build_warehouse, merge_late_extract
from rostermart.plans.plain_sql import load_sql_queries
from rostermart.schemas import (
    DIM_DEPARTMENT,
    DIM_EMPLOYEE,
    DIM_JOB_GRADE,
    FACT_PAYROLL,
    PAYROLL_FEED,
)
from rostermart.sources.extracts import Extracts
from rostermart.warehouse.dimension_loads import merge_employee_history
from rostermart.warehouse.fact_loads import append_pending_deliveries
from rostermart.warehouse.store import Warehouse
from tests.support import (
    executed_plan,
    make_feed_df,
    make_df,
    rows_of,
    run_sql,
    write_extracts,
)

PEOPLE, DAYS = 100, 90
RECORD_COUNT = PEOPLE * DAYS

HISTORY_SCHEMA = "employee_sk long, employee_id string, effective_start_date date, effective_end_date date, is_current boolean"
VERSION_ROW = (1, "E1", "1900-01-01", "9999-12-31", True)


def employee(employee_id, load_date, manager_id="M1", **overrides):
    row = {
        "department": "Risk",
        "job_grade": "G1",
        "hire_date": "2020-01-01",
        **overrides,
    }
    return row | {
        "employee_id": employee_id,
        "manager_id": manager_id,
        "load_date": load_date,
    }


def record(employee_id, event_date, **overrides):
    """Build a row that is valid for both the payroll and attendance feeds."""
    record_ids = dict.fromkeys(
        ("payroll_id", "attendance_id"), f"{employee_id}-{event_date}"
    )
    row = {
        "department": "Risk",
        "job_grade": "G1",
        "load_date": "2024-12-31",
        **overrides,
    }
    return (
        row
        | record_ids
        | {
            "employee_id": employee_id,
            "pay_date": event_date,
            "attendance_date": event_date,
        }
    )


@pytest.fixture(scope="module")
def firm(tmp_path_factory) -> str:
    """Write extracts with one quarter of daily attendance and one manager change just before the quarter starts."""
    employee_ids = [f"E{i}" for i in range(PEOPLE)]
    employees = [
        *(employee(emp_id, "2023-01-01") for emp_id in employee_ids),
        employee("E0", "2023-12-31", "M2"),
    ]
    records = [
        record(emp_id, date(2024, 1, 1) + timedelta(offset))
        for emp_id in employee_ids
        for offset in range(DAYS)
    ]
    return write_extracts(
        tmp_path_factory.mktemp("firm"), employees, attendance=records
    )


@pytest.fixture(scope="module")
def odd_firm(tmp_path_factory) -> str:
    """Write extracts with duplicates, nulls and unknown keys.

    The 2023-12-31 extract adds and removes employee versions and shifts their effective dates.
    """
    employees = [
        *(
            employee(emp_id, "2023-01-01")
            for emp_id in ("moves sooner", "moves back", "stays")
        ),
        *(
            employee(emp_id, "2023-12-31", "M2")
            for emp_id in ("moves sooner", "moves back", "starts sooner", "moves back")
        ),
        employee("moves sooner", "2024-02-15", "M2"),
        *(employee(emp_id, "2024-02-15") for emp_id in ("moves back", "starts sooner")),
        employee("joins", "2023-12-31", None, department="Audit"),
        employee("", "2023-01-01", None, department=None, job_grade=None),
        employee("", "2023-12-31", "", department=None, job_grade=None),
    ]
    employee_ids = [
        *dict.fromkeys(row["employee_id"] for row in employees),
        "unknown",
        None,
    ]
    event_dates = (
        None,
        "1899-12-31",
        "2023-12-30",
        "2023-12-31",
        "2024-02-14",
        "2024-02-15",
        "2024-02-15",
        "9999-12-31",
    )
    records = [
        record(
            emp_id,
            event_date,
            department=department,
            monthly_salary_usd=10,
            overtime_pay_usd=overtime,
            load_date=load_date,
        )
        for emp_id in employee_ids
        for event_date in event_dates
        for department, overtime, load_date in [
            ("Risk", 1, "2024-10-31"),
            ("Audit", None, "2024-11-30"),
            (None, 2, "2024-12-31"),
        ]
    ]
    return write_extracts(
        tmp_path_factory.mktemp("odd-firm"), employees, records, records
    )


@contextmanager
def plan_counts(spark, node_name: str, metric: str):
    """Yield a list, populated on exit with (description, `metric` value) for each `node_name` node run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_next_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId() + 1
            if status_store.executionsCount()
            else 0
        )

    first_execution_id = get_next_execution_id()
    node_metrics = []
    yield node_metrics
    for execution_id in range(first_execution_id, get_next_execution_id()):
        dot_graph = status_store.planGraph(execution_id).makeDotFile(
            status_store.executionMetrics(execution_id)
        )
        for count, description in re.findall(
            rf'<b>{node_name}.*{metric}: ([\d,]+).*tooltip="(.*)"', dot_graph
        ):
            node_metrics.append((description, int(count.replace(",", ""))))


def resolve_payment_keys(spark, payments_df):
    dimensions = {
        DIM_EMPLOYEE: make_df(spark, HISTORY_SCHEMA, [VERSION_ROW]),
        DIM_DEPARTMENT: make_df(
            spark, "department_sk long, department_id string", [(1, "Risk")]
        ),
        DIM_JOB_GRADE: make_df(
            spark, "job_grade_sk long, job_grade_id string", [(1, "G1")]
        ),
    }
    return resolve_keys(payroll_events(payments_df), FACT_PAYROLL, dimensions)


def run_reference_query(extracts_dir, job):
    return rows_of(run_sql(extracts_dir, load_sql_queries()[job.__name__]))


def test_rekeyed_facts_are_counted_without_shuffling_by_date(spark, firm):
    versions_df = merge_late_extract(spark, firm)
    assert rows_of(versions_df) == run_reference_query(firm, merge_late_extract)
    assert not re.search(r"hashpartitioning\([^)]*date_sk", executed_plan(versions_df))


def test_late_merge_attributes_edge_case_facts_to_correct_versions(
    spark, without_broadcast, odd_firm
):
    versions = rows_of(merge_late_extract(spark, odd_firm))
    assert versions == run_reference_query(odd_firm, merge_late_extract)
    assert [(row[0], row[-1]) for row in versions if row[-1]] == [
        ("moves back", 4),
        ("moves back", 6),
        ("moves sooner", 10),
        ("starts sooner", 6),
    ]


def test_no_facts_are_rekeyed_without_late_extract(spark, tmp_path):
    extracts_dir = write_extracts(
        tmp_path, [employee("E1", "2024-01-01")], [record("E1", "2024-01-31")]
    )
    assert rows_of(
        merge_late_extract(spark, extracts_dir),
        "payroll_rows",
        "attendance_rows",
        "moved_rows",
    ) == [(1, 0, 0)]


def test_build_scans_stored_facts_only_for_statistics(spark, firm):
    with plan_counts(spark, "Scan parquet", "number of output rows") as scans:
        table_sizes = rows_of(build_warehouse(spark, firm))
    assert table_sizes == run_reference_query(firm, build_warehouse)
    assert (
        sum(
            row_count
            for scan, row_count in scans
            if "month_key" in scan and row_count >= RECORD_COUNT
        )
        == RECORD_COUNT
    )


def test_build_counts_include_duplicates_and_exclude_held_rows_across_reruns(
    spark, odd_firm, tmp_path
):
    for _ in range(2):
        table_sizes_df = build_warehouse(spark, odd_firm, str(tmp_path / "odd-sizes"))
        assert rows_of(table_sizes_df) == run_reference_query(odd_firm, build_warehouse)


def test_load_with_join_fanout_is_not_committed(spark):
    warehouse = Warehouse(spark)
    payments_df = make_feed_df(spark, PAYROLL_FEED, [record("E1", "2024-01-31")])
    warehouse.table(DIM_EMPLOYEE).append(
        make_df(spark, HISTORY_SCHEMA, [VERSION_ROW, VERSION_ROW])
    )
    with pytest.raises(LoadError, match="the source should give"):
        append_pending_deliveries(warehouse, FACT_PAYROLL, payments_df)
    assert not warehouse.table(FACT_PAYROLL).folders


def test_date_keys_and_gross_pay_are_derived_after_employee_shuffle(
    spark, without_broadcast, odd_firm
):
    plan = executed_plan(resolve_payment_keys(spark, Extracts(spark, odd_firm).payroll))
    shuffle_subplan = plan.partition("Exchange hashpartitioning(employee_id")[2]
    assert "event_date" in shuffle_subplan and not re.search(
        "date_sk|month_key|gross_pay|greatest", shuffle_subplan
    )


def test_edge_case_payments_have_expected_date_keys_gross_pay_and_load_status(
    spark, without_broadcast
):
    payment = record("E1", "2024-02-29", monthly_salary_usd=10, overtime_pay_usd=1)
    edge_cases = [
        {},
        {},
        {"overtime_pay_usd": None},
        {"employee_id": None},
        {"pay_date": None},
        {"pay_date": "1899-12-31"},
    ]
    resolved_df = resolve_payment_keys(
        spark,
        make_feed_df(
            spark, PAYROLL_FEED, [payment | overrides for overrides in edge_cases]
        ),
    )
    assert rows_of(
        resolved_df, "fate", "employee_sk", "date_sk", "month_key", "gross_pay"
    ) == [
        ("loaded_rows", 1, 20240229, 202402, None),
        ("loaded_rows", 1, 20240229, 202402, 11),
        ("loaded_rows", 1, 20240229, 202402, 11),
        ("lost_date", 1, None, None, 11),
        ("lost_date", 1, 18991231, 189912, 11),
        ("lost_employee", None, 20240229, 202402, 11),
    ]


def test_merge_deduplicates_employee_rows_only_once(spark, odd_firm):
    warehouse = Warehouse(spark)
    with plan_counts(spark, "Exchange", "shuffle records written") as shuffles:
        merge_employee_history(warehouse, Extracts(spark, odd_firm).employees)
    assert sum("manager_id" in shuffle for shuffle, _ in shuffles) == 1
    versions = rows_of(
        warehouse.table(DIM_EMPLOYEE).read(), "employee_id", "effective_start_date"
    )
    assert versions == [
        row[:2] for row in run_reference_query(odd_firm, merge_late_extract)
    ]
