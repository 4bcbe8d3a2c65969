"""Tests that driver and per-task memory stay bounded as tables grow. All IDs and amounts are synthetic."""

import re
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rostermart.operators import skew
from rostermart.operators.skew import fits_broadcast
from rostermart.plans.loading.streams import stream_payroll_totals
from rostermart.plans.loading.whole_star import merge_late_extract
from rostermart.plans.payroll.costs import payroll_measures
from rostermart.plans.plain_sql import load_sql_queries
from rostermart.plans.quality.source_data import asof_join_audit, delivery_profile
from rostermart.schemas import (
    ATTENDANCE_FEED,
    EMPLOYEE_FEED,
    HOLIDAY_FEED,
    PAYROLL_FEED,
)
from rostermart.sources.scratch import materialize
from rostermart.sources.tables import conform_to_schema
from tests.support import (
    assert_same_rows,
    configured,
    executed_plan,
    rows_of,
    run_sql,
    write_extracts,
)

EMPLOYEE_COUNT = 20_000
DAYS = ("2023-06-01", "2023-09-01", "2024-11-01")


@pytest.fixture(scope="module")
def firm(spark, tmp_path_factory) -> str:
    """Write three deliveries, each with a new manager, a payment and an attendance record for every employee."""
    extracts_dir = tmp_path_factory.mktemp("firm")
    df = spark.range(len(DAYS) * EMPLOYEE_COUNT).selectExpr(
        "format_string('E%08d', id DIV 3) AS employee_id",
        "'M' || id % 3 AS manager_id",
        "'Risk' AS department",
        "'G1' AS job_grade",
        "DATE '2020-01-01' AS hire_date",
        *(
            f"format_string('R%010d', id) AS {name}"
            for name in ("payroll_id", "attendance_id")
        ),
        *(
            f"date(array{DAYS}[int(id % 3)]) AS {name}"
            for name in ("load_date", "pay_date", "attendance_date")
        ),
        *(
            f"id % 7 AS {name}"
            for name in ("monthly_salary_usd", "overtime_pay_usd", "net_pay_usd")
        ),
    )
    for feed in (EMPLOYEE_FEED, PAYROLL_FEED, ATTENDANCE_FEED, HOLIDAY_FEED):
        table = conform_to_schema(
            df.limit(0) if feed is HOLIDAY_FEED else df, feed.schema
        ).toArrow()
        pq.write_table(table, extracts_dir / f"{feed.name}.parquet", compression="zstd")
    return str(extracts_dir)


@contextmanager
def rows_broadcast(spark):
    """Yield a list, populated on exit with the row count of each broadcast run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_java(status_store.executionsList())
        }

    previous_ids, row_counts = get_execution_ids(), []
    yield row_counts
    for execution_id in get_execution_ids() - previous_ids:
        metric_values = {
            pair._1(): pair._2()
            for pair in as_java(status_store.executionMetrics(execution_id).toSeq())
        }
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name() == "BroadcastExchange":
                rows_metric = next(
                    metric
                    for metric in as_java(node.metrics())
                    if metric.name() == "number of output rows"
                )
                row_counts.append(
                    int(
                        metric_values.get(rows_metric.accumulatorId(), "0").replace(
                            ",", ""
                        )
                    )
                )


def check_job_with_small_tasks(spark, monkeypatch, job, extracts_dir) -> str:
    """Verify a job's output with the task size set to 1/40 of the payroll file, and return the executed plan."""
    monkeypatch.setattr(
        skew,
        "TASK_BYTES",
        Path(extracts_dir, "stg_payroll.parquet").stat().st_size // 40,
    )
    result_df = job(spark, extracts_dir)
    assert_matches_reference_query(rows_of(result_df), extracts_dir, job)
    return executed_plan(result_df).partition("== Initial Plan ==")[0]


def get_fixed_partition_counts(plan: str, key: str) -> list[int]:
    """Return the partition count of each shuffle on `key` that AQE cannot coalesce."""
    return [
        int(count)
        for count in re.findall(
            rf"hashpartitioning\(\w*{key}#.*, (\d+)\), REPARTITION_BY_NUM", plan
        )
    ]


def assert_matches_reference_query(actual, extracts_dir, job):
    assert_same_rows(
        actual, rows_of(run_sql(extracts_dir, load_sql_queries()[job.__name__]))
    )


def test_fits_broadcast_uses_uncompressed_size(spark):
    df = materialize(
        spark.range(0, 5000, numPartitions=1).selectExpr(
            "id", "repeat('x', 200) AS note"
        )
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        assert not fits_broadcast(df)
        assert fits_broadcast(df.where("id < 100"))


def test_stream_does_not_broadcast_ids_of_large_batch(spark, firm):
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "300k"}
    ), rows_broadcast(spark) as row_counts:
        totals = rows_of(stream_payroll_totals(spark, firm))
    assert max(row_counts, default=0) < EMPLOYEE_COUNT / 2
    assert_matches_reference_query(totals, firm, stream_payroll_totals)


def test_late_merge_does_not_broadcast_large_history(spark, firm):
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "300k"}
    ), rows_broadcast(spark) as row_counts:
        versions = rows_of(merge_late_extract(spark, firm))
    assert 0 < max(row_counts) < EMPLOYEE_COUNT / 2
    assert_matches_reference_query(versions, firm, merge_late_extract)


def test_delivery_profile_aggregates_only_in_bounded_partitions(
    spark, monkeypatch, firm
):
    plan = check_job_with_small_tasks(spark, monkeypatch, delivery_profile, firm)
    assert [
        num_partitions > 40
        for num_partitions in get_fixed_partition_counts(plan, "record_id")
    ] == [True]
    assert "Aggregate" not in plan.partition("REPARTITION_BY_NUM")[2]


def test_delivery_profile_preaggregates_skewed_duplicates_before_shuffle(
    spark, monkeypatch, tmp_path
):
    payroll_ids = [*(f"P{i}" for i in range(1000)), *["P0", "P1"] * 1000]
    payroll = [
        {"payroll_id": payroll_id, "pay_date": DAYS[0], "load_date": DAYS[i % 3]}
        for i, payroll_id in enumerate(payroll_ids)
    ]
    plan = check_job_with_small_tasks(
        spark, monkeypatch, delivery_profile, write_extracts(tmp_path, payroll=payroll)
    )
    assert "partial_sum" in plan.partition("REPARTITION_BY_NUM")[2]


def test_payments_join_employee_versions_in_bounded_partitions(
    spark, monkeypatch, without_broadcast, firm
):
    plan = check_job_with_small_tasks(spark, monkeypatch, payroll_measures, firm)
    assert [
        num_partitions > 40
        for num_partitions in get_fixed_partition_counts(plan, "employee_id")
    ] == [True, True]


def test_asof_audit_uses_shuffled_hash_join_with_bounded_partitions(
    spark, monkeypatch, without_broadcast, firm
):
    plan = check_job_with_small_tasks(spark, monkeypatch, asof_join_audit, firm)
    assert [
        num_partitions > 40
        for num_partitions in get_fixed_partition_counts(plan, "employee_id")
    ] == [True, True]
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
