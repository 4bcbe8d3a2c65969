"""Compare each job with its reference SQL query, on both ordinary and very dirty data."""

from concurrent.futures import ThreadPoolExecutor
from inspect import getsource

import pytest
from pyspark.sql import DataFrameWriter

from rostermart.plans.catalog import find_jobs
from rostermart.plans.plain_sql import load_sql_queries
from rostermart.warehouse.build import build
from tests.support import (
    assert_same_rows,
    executed_plan,
    rows_of,
    run_sql,
    write_extracts,
)

JOBS = find_jobs()
REFERENCE_QUERIES = load_sql_queries()

# These jobs have no exact reference query. Other modules test them against bounds or brute-force results.
TESTED_ELSEWHERE = {
    "adjusted_pay_gap",
    "approx_distinct_employees",
    "approx_pay_percentiles",
    "attendance_segments",
    "attrition_prediction",
    "derive_bank_holidays",
    "load_holiday_delivery",
    "payroll_audit_sample",
    "refresh_statistics",
}

STAR_REPORTS = sorted(name for name in JOBS if "open_star(" in getsource(JOBS[name]))

SLOW_OPERATORS = (
    "EvalPython",
    "InPandas",
    "InArrow",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)


@pytest.fixture(scope="module", params=["ordinary", "messy"])
def data_dir(request, data_root, messy_dir):
    return str(data_root / "sf0.001") if request.param == "ordinary" else messy_dir


def find_slow_operators(df) -> list[str]:
    plan = executed_plan(df)
    return [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    """Fail Parquet writes that use slow operators, since a load job's returned plan only reads its output back."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **options):
        assert not find_slow_operators(writer._df)
        original_write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures of (rows, slow operators) per selected job, run concurrently as one job leaves most cores idle."""

    def run_job(name):
        df = JOBS[name](spark, data_dir)
        return df.toArrow(), find_slow_operators(df)

    selected = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


def test_every_job_has_reference_query_or_is_tested_elsewhere():
    assert set(JOBS) == set(REFERENCE_QUERIES) | TESTED_ELSEWHERE


def assert_matches_reference_query(actual, data_dir, name):
    expected = run_sql(data_dir, REFERENCE_QUERIES[name])
    first_column = actual.column_names[0]
    if first_column.endswith("_sk") and first_column not in expected.column_names:
        assert sorted(actual[first_column].to_pylist()) == list(
            range(1, actual.num_rows + 1)
        )
        actual = actual.drop_columns(first_column)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(rows_of(actual), rows_of(expected))


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_query(results, data_dir, name):
    actual, _ = results[name].result()
    assert_matches_reference_query(actual, data_dir, name)


@pytest.mark.parametrize("name", JOBS)
def test_job_avoids_python_workers_and_cross_joins(results, name):
    _, slow_operators = results[name].result()
    assert not slow_operators


@pytest.fixture(scope="module")
def messy_warehouse(spark, messy_dir):
    return build(spark, messy_dir, None).root.path


@pytest.mark.parametrize("name", STAR_REPORTS)
def test_report_from_stored_warehouse_matches_reference_query(
    spark, messy_dir, messy_warehouse, name
):
    assert_matches_reference_query(
        JOBS[name](spark, messy_warehouse).toArrow(), messy_dir, name
    )


@pytest.mark.parametrize(
    "name",
    [
        "load_fact_attendance",
        "upsert_attendance_corrections",
        "sliced_scorecard",
        "payroll_measures",
        "roster_as_of",
        "salary_band_position",
        "reporting_chains",
    ],
)
def test_job_matches_reference_query_with_broadcast_disabled(
    spark, messy_dir, without_broadcast, name
):
    assert_matches_reference_query(
        JOBS[name](spark, messy_dir).toArrow(), messy_dir, name
    )


@pytest.mark.parametrize(
    "name",
    [
        "build_warehouse",
        "upsert_attendance_corrections",
        "stream_attendance_facts",
        "kpi_summary",
    ],
)
def test_job_handles_empty_extracts(spark, tmp_path, name):
    empty_extracts_dir = write_extracts(tmp_path)
    assert_matches_reference_query(
        JOBS[name](spark, empty_extracts_dir).toArrow(), empty_extracts_dir, name
    )
