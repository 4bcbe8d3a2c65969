import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from rostermart.operators.facts import resolve_keys
from rostermart.operators.joins import (
    asof_join,
    expand_month_ends,
    lookup_join,
    lookup_surrogate_keys,
    update_from,
)
from rostermart.operators.keys import assign_surrogate_keys
from rostermart.schemas import EMPLOYEE_FEED, FACT_ATTENDANCE
from rostermart.warehouse.dimension_loads import load_dimensions
from rostermart.warehouse.store import Warehouse
from tests.five_employees import EMPLOYEES
from tests.support import configured, day, executed_plan, make_feed_df, make_df, rows_of

VERSION_SCHEMA = "id string, sk int, effective_start_date date, effective_end_date date, is_current boolean"


@pytest.mark.parametrize(
    ("bounds", "on_change_day"), [("half_open", [2]), ("closed", [1, 2])]
)
def test_asof_join_matches_version_effective_on_event_date(
    spark, bounds, on_change_day
):
    versions = make_df(
        spark,
        VERSION_SCHEMA,
        [
            ("a", 1, "1900-01-01", "2024-06-30", False),
            ("a", 2, "2024-06-30", "9999-12-31", True),
        ],
    )
    event_dates = [
        None,
        "1899-12-31",
        "1900-01-01",
        "2024-06-29",
        "2024-06-30",
        "9999-12-31",
    ]
    facts = make_df(
        spark,
        "id string, day date",
        [(key, d) for key in ("a", "b", None) for d in event_dates],
    )
    assert rows_of(asof_join(facts, versions, "id", "day", ["sk"], bounds)) == [
        ("a", day("1900-01-01"), 1),
        ("a", day("2024-06-29"), 1),
        *(("a", day("2024-06-30"), key) for key in on_change_day),
        ("a", day("9999-12-31"), 2),
    ]


def test_surrogate_key_lookup_drops_unmatched_and_null_keys(spark):
    dim_df = make_df(spark, "name string, sk int", [("Risk", 1), ("", 2), (None, 3)])
    df = make_df(spark, "name string", [("Risk",), ("risk",), ("",), (None,)])
    assert rows_of(lookup_surrogate_keys(df, dim_df, "name", "sk")) == [
        ("", 2),
        ("Risk", 1),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, without_broadcast, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(0, 9000, numPartitions=6).selectExpr(key_expr, "id")
    lookup_df = spark.range(4000).selectExpr("id DIV 2 AS key", "id AS value")
    salted_df = lookup_join(df, lookup_df, "key", how)
    assert "_salt" in executed_plan(salted_df) and "Broadcast" not in executed_plan(
        salted_df
    )
    assert rows_of(salted_df) == rows_of(df.join(lookup_df, "key", how))


def test_identical_hot_key_rows_are_spread_across_partitions(spark, without_broadcast):
    df = spark.range(0, 90_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(90_000).selectExpr("id AS key", "id AS value")
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        partition_counts = (
            lookup_join(df, lookup_df, "key")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert sum(row["count"] for row in partition_counts) == 90_000
    assert max(row["count"] for row in partition_counts) < 9_000


def test_update_from_overwrites_matched_rows_even_with_null(spark):
    target = make_df(
        spark, "id int, value string", [(1, "old"), (2, "old"), (3, "old")]
    )
    source = make_df(
        spark, "id int, value string", [(1, "new"), (2, None), (4, "unused")]
    )
    updated = update_from(target, source, "id", {"value": "value", "added": lit(True)})
    assert rows_of(updated) == [(1, "new", True), (2, None, True), (3, "old", None)]


def test_expand_month_ends_starts_at_hire_month(spark):
    hires = make_df(
        spark,
        "id int, hired date",
        [(1, "2024-01-31"), (2, "2024-02-01"), (3, "2024-03-01"), (4, None)],
    )
    expanded = rows_of(
        expand_month_ends(hires, "hired", day("2024-01-01"), 2), "id", "snapshot_date"
    )
    assert expanded == [
        (1, day("2024-01-31")),
        (1, day("2024-02-29")),
        (2, day("2024-02-29")),
    ]


def test_surrogate_keys_are_dense_and_independent_of_partitioning(spark):
    new_df = spark.range(5000)
    existing_df = make_df(spark, "sk bigint", [(3,), (10,)])
    baseline, repartitioned = (
        rows_of(assign_surrogate_keys(df, existing_df, "sk", ["id"]))
        for df in (
            new_df.coalesce(1),
            new_df.repartition(7).sortWithinPartitions(desc("id")),
        )
    )
    assert baseline == repartitioned
    assert [key for key, _ in baseline] == list(range(11, 5011))


def test_aqe_splits_skewed_employee_id_partition_in_fact_load(spark, without_broadcast):
    warehouse = Warehouse(spark)
    load_dimensions(warehouse, make_feed_df(spark, EMPLOYEE_FEED, EMPLOYEES))
    key_expr = "if(id % 3 = 0, 'E1', 'X' || id) AS employee_id"
    events = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", key_expr, "DATE '2024-01-02' AS event_date"
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": "40",
    }
    with configured(spark, skew_conf):
        df = resolve_keys(
            events.withColumn("department_id", lit("Risk")),
            FACT_ATTENDANCE,
            warehouse.dimensions(),
        )
        assert df.toArrow()["employee_sk"].null_count == 40_000
    assert "Join(skew=true) [employee_id" in executed_plan(df)
