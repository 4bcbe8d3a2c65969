"""End-to-end warehouse load tests: idempotency, recovery from interruption and validation of stored data."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit, nullif

from rostermart.errors import LoadError
from rostermart.operators.facts import build_headcount_events, resolve_keys
from rostermart.plans.loading.whole_star import (
    refresh_statistics,
    get_or_build_warehouse,
)
from rostermart.schemas import (
    ATTENDANCE_FEED,
    CSV_FEEDS,
    DIM_DATE,
    DIM_DEPARTMENT,
    DIM_EMPLOYEE,
    EMPLOYEE_FEED,
    FACT_ATTENDANCE,
    FACT_HEADCOUNT,
    FACT_PAYROLL,
    FACTS,
    PAYROLL_FEED,
    STAR_TABLES,
)
from rostermart.settings import Settings
from rostermart.sources.extracts import Extracts
from rostermart.star import Star
from rostermart.warehouse.build import attach_warehouse, build, deliver, maintain
from rostermart.warehouse.catalog import analyze_tables, get_qualified_name
from rostermart.warehouse.checks import (
    find_key_violations,
    count_orphaned_facts,
    count_table_rows,
)
from rostermart.warehouse.corrections import (
    open_current_attendance_table,
    upsert_attendance,
)
from rostermart.warehouse.deliveries import load_delivery, quarantine_table
from rostermart.warehouse.dimension_loads import load_dimensions
from rostermart.warehouse.fact_loads import (
    append_pending_deliveries,
    catch_up_facts,
    build_delivery_ledger,
    restate_payroll,
)
from rostermart.warehouse.reconciliation import reconcile
from rostermart.warehouse.statistics import read_column_statistics
from rostermart.warehouse.store import Warehouse
from rostermart.warehouse.views import register_views
from tests.five_employees import ATTENDANCE, EMPLOYEES, PAYROLL, TRANSFER
from tests.support import (
    Stopped,
    configured,
    day,
    make_feed_df,
    rows_of,
    stopping_before_commit,
    write_csv,
    write_extracts,
)


@pytest.fixture(scope="module")
def extracts_dir(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("extracts"), [*EMPLOYEES, TRANSFER], PAYROLL, ATTENDANCE
    )


@pytest.fixture(scope="module")
def built(spark, extracts_dir):
    """Return a shared warehouse built in one uninterrupted run. Tests must not modify it."""
    return build(spark, extracts_dir, None)


@pytest.fixture
def with_dimensions(spark, extracts_dir):
    warehouse = Warehouse(spark)
    load_dimensions(warehouse, Extracts(spark, extracts_dir).employees)
    return warehouse


def collect_star_rows(warehouse):
    star = Warehouse(warehouse.spark, warehouse.root.path).star()
    return {layout.name: rows_of(star.table(layout)) for layout in STAR_TABLES}


def make_modified_star(warehouse, transforms):
    tables = {layout: warehouse.table(layout).read() for layout in STAR_TABLES}
    return Star(
        tables
        | {
            layout: transform(tables[layout])
            for layout, transform in transforms.items()
        }
    )


def test_build_populates_star_schema_and_clears_staging(built):
    assert dict(rows_of(count_table_rows(built.star()))) == {
        "dim_date": 5844,
        "dim_department": 2,
        "dim_job_grade": 3,
        "dim_employee": 6,
        "fact_payroll_monthly": 6,
        "fact_attendance_daily": 5,
        "fact_headcount_snapshot": 47,
    }
    assert not any(
        built.staging(feed).folders or built.staging(feed).unused_loads()
        for feed in CSV_FEEDS
    )
    ledger = rows_of(
        build_delivery_ledger(built, FACT_PAYROLL),
        "delivery",
        "source_rows",
        "lost_employee",
        "loaded_rows",
    )
    assert ledger == [(20240131, 4, 1, 3), (20240229, 3, 0, 3)]


def test_tables_and_views_can_be_queried_by_name(spark, built):
    for name, expected in collect_star_rows(built).items():
        assert (
            rows_of(spark.table(get_qualified_name(built, name)).drop("load_id"))
            == expected
        )
    for name, expected in register_views(built.star()).items():
        assert (
            rows_of(spark.table(get_qualified_name(built, name)))
            == rows_of(expected)
            == rows_of(spark.table(name))
        )


def test_attach_warehouse_rejects_conflicting_namespace(spark, built, tmp_path):
    with pytest.raises(LoadError, match="exists, but not for"):
        attach_warehouse(spark, str(tmp_path / built.namespace))


def test_closed_bounds_duplicate_snapshot_row_on_version_boundary(built):
    events_df = build_headcount_events(built.roster.read(), day("2024-01-01"), 12)
    assert (
        resolve_keys(
            events_df, FACT_HEADCOUNT, built.dimensions(), bounds="closed"
        ).count()
        == 48
    )


def test_repeatedly_interrupted_build_matches_uninterrupted_build(
    spark, extracts_dir, built, monkeypatch
):
    path = Warehouse(spark).root.path
    attach_warehouse(spark, path)

    def is_payroll_staging_cleanup(table_name):
        return (
            table_name == PAYROLL_FEED.name
            and Warehouse(spark, path).table(FACT_PAYROLL).folders
        )

    for should_stop in (
        DIM_EMPLOYEE.name.__eq__,
        lambda name: name.startswith("fact"),
        is_payroll_staging_cleanup,
    ):
        with stopping_before_commit(monkeypatch, should_stop), pytest.raises(Stopped):
            build(spark, extracts_dir, path)
    for _ in range(2):
        assert collect_star_rows(build(spark, extracts_dir, path)) == collect_star_rows(
            built
        )


def test_incremental_build_loads_only_new_deliveries_and_preserves_settings(
    spark, tmp_path
):
    initial_dir = write_extracts(tmp_path / "first", EMPLOYEES, PAYROLL[:4], ATTENDANCE)
    path = build(spark, initial_dir, None, Settings(snapshot_months=7)).root.path
    warehouse = build(
        spark, write_extracts(tmp_path / "second", [TRANSFER], PAYROLL), path
    )
    row_counts = {
        layout: spark.table(get_qualified_name(warehouse, layout.name)).count()
        for layout in (DIM_EMPLOYEE, *FACTS)
    }
    assert row_counts == {
        DIM_EMPLOYEE: 6,
        FACT_PAYROLL: 6,
        FACT_ATTENDANCE: 5,
        FACT_HEADCOUNT: 27,
    }
    assert warehouse.table(DIM_EMPLOYEE).read().where("gender IS NULL").isEmpty()

    statistics_df = read_column_statistics(warehouse).where(
        "column_name IN ('gross_pay', 'effective_end_date')"
    )
    assert rows_of(statistics_df) == [
        (
            DIM_EMPLOYEE.name,
            "effective_end_date",
            6,
            0,
            None,
            None,
            day("2024-06-30"),
            day("9999-12-31"),
            2,
        ),
        (FACT_PAYROLL.name, "gross_pay", 6, 1, 5250, 8500, None, None, 4),
    ]


def test_new_settings_apply_without_a_new_extract(spark, extracts_dir):
    path = build(spark, extracts_dir, None).root.path
    warehouse = build(
        spark, extracts_dir, path, Settings(snapshot_months=13, fiscal_start_month=4)
    )
    assert (
        warehouse.table(FACT_HEADCOUNT).read().where("date_sk = 20250131").count() == 5
    )
    assert rows_of(
        warehouse.table(DIM_DATE).read().where("date_sk = 20250131"), "fiscal_year"
    ) == [(2024,)]


def test_payments_for_late_arriving_employee_load_with_next_extract(spark, tmp_path):
    path = build(
        spark, write_extracts(tmp_path / "first", EMPLOYEES, PAYROLL), None
    ).root.path
    payroll_table = Warehouse(spark, path).table(FACT_PAYROLL)
    assert rows_of(payroll_table.held(), "fate", "employee_id", "net_pay") == [
        ("lost_employee", "E9", 1000)
    ]

    late_employee = {**EMPLOYEES[2], "employee_id": "E9", "load_date": "2024-03-01"}
    warehouse = build(spark, write_extracts(tmp_path / "second", [late_employee]), path)
    assert rows_of(
        warehouse.star().join(FACT_PAYROLL, [], {"employee_id": "E9"}),
        "date_sk",
        "net_pay",
    ) == [(20240131, 1000)]
    assert rows_of(
        build_delivery_ledger(warehouse, FACT_PAYROLL), "source_rows", "loaded_rows"
    ) == [(3, 3), (4, 4)]


def test_csv_only_load_builds_star_schema_and_maintenance_preserves_rows(
    spark, tmp_path
):
    write_csv(tmp_path / "first" / "employee.csv", EMPLOYEE_FEED, EMPLOYEES)
    write_csv(tmp_path / "first" / "payroll.csv", PAYROLL_FEED, PAYROLL[:5])
    write_csv(tmp_path / "second" / "payroll.csv", PAYROLL_FEED, PAYROLL[5:])
    warehouse = deliver(spark, str(tmp_path / "first"), str(tmp_path / "from-csv"))
    load_delivery(warehouse, str(tmp_path / "second"))
    loaded_rows = collect_star_rows(warehouse)
    assert [len(loaded_rows[layout.name]) for layout in STAR_TABLES] == [
        5844,
        2,
        3,
        5,
        6,
        0,
        47,
    ]
    assert warehouse.table(DIM_DATE).read().where("is_holiday").count() == 252
    assert len(warehouse.table(FACT_PAYROLL).folders_of([202402])) == 2

    maintained = maintain(spark, warehouse.root.path)
    assert collect_star_rows(maintained) == loaded_rows
    assert len(maintained.table(FACT_PAYROLL).folders_of([202402])) == 1
    assert spark.table(get_qualified_name(maintained, FACT_PAYROLL.name)).count() == 6


def write_delivery(folder):
    """Write synthetic CSV files with duplicates, conflicting rows, a missing ID and deliberately malformed lines."""
    new_employee = {**EMPLOYEES[0], "employee_id": "E6", "department": "Audit"}
    employees = [
        new_employee,
        new_employee,
        EMPLOYEES[1],
        {**EMPLOYEES[1], "job_grade": "G9"},
        {"department": "Nowhere"},
    ]
    write_csv(folder / "employee_1.csv", EMPLOYEE_FEED, employees, ['"unclosed', ""])
    write_csv(
        folder / "payroll_1.csv",
        PAYROLL_FEED,
        [{**PAYROLL[0], "employee_id": "E6", "department": "Audit"}] * 2,
    )
    write_csv(
        folder / "attendance_1.csv",
        ATTENDANCE_FEED,
        [ATTENDANCE[0], {**ATTENDANCE[1], "hours_worked": "N/A"}],
    )
    return str(folder)


def test_csv_delivery_load_is_idempotent(spark, with_dimensions, tmp_path, monkeypatch):
    path = with_dimensions.root.path
    delivery_dir = write_delivery(tmp_path / "delivery")
    with stopping_before_commit(
        monkeypatch, FACT_ATTENDANCE.name.__eq__
    ), pytest.raises(Stopped):
        load_delivery(with_dimensions, delivery_dir)
    warehouse = deliver(spark, delivery_dir, path)
    loaded_rows = collect_star_rows(warehouse)
    row_counts = [
        len(loaded_rows[layout.name])
        for layout in (DIM_DEPARTMENT, DIM_EMPLOYEE, FACT_PAYROLL, FACT_ATTENDANCE)
    ]
    assert row_counts == [3, 7, 2, 1]

    warehouse = Warehouse(spark, path)
    load_delivery(warehouse, write_delivery(tmp_path / "sent again"))
    assert collect_star_rows(warehouse) == loaded_rows
    assert rows_of(
        quarantine_table(warehouse, EMPLOYEE_FEED).read(), "line_no", "reason"
    ) == [
        (4, "conflicting_rows"),
        (5, "conflicting_rows"),
        (6, "missing_id"),
        (7, "bad_shape"),
    ]
    quarantined_df = quarantine_table(warehouse, ATTENDANCE_FEED).read()
    assert rows_of(quarantined_df, "file_name", "line_no", "reason") == [
        ("attendance_1.csv", 3, "bad_value")
    ]
    assert len(list((tmp_path / "delivery").iterdir())) == 3


def test_restatement_is_rejected_if_it_would_drop_csv_payments(
    spark, with_dimensions, tmp_path
):
    write_csv(tmp_path / "payroll.csv", PAYROLL_FEED, PAYROLL[:1])
    load_delivery(with_dimensions, str(tmp_path), snapshots=False)
    february_df = make_feed_df(spark, PAYROLL_FEED, PAYROLL[4:])
    with pytest.raises(LoadError, match="CSV files"):
        restate_payroll(with_dimensions, february_df, day("2024-01-01"), 2)
    restate_payroll(with_dimensions, february_df, day("2024-02-01"), 1)
    assert with_dimensions.table(FACT_PAYROLL).read().count() == 4


def test_delivery_append_is_atomic(spark, with_dimensions, monkeypatch):
    payroll_df = make_feed_df(spark, PAYROLL_FEED, PAYROLL)

    def run_load(**kwargs):
        return append_pending_deliveries(
            Warehouse(spark, with_dimensions.root.path),
            FACT_PAYROLL,
            payroll_df,
            **kwargs,
        )

    assert run_load(until=day("2024-01-31")) == [day("2024-01-31")]
    with stopping_before_commit(monkeypatch, FACT_PAYROLL.name.__eq__), pytest.raises(
        Stopped
    ):
        run_load()
    assert len(collect_star_rows(with_dimensions)[FACT_PAYROLL.name]) == 3
    assert (run_load(), run_load()) == ([day("2024-02-29")], [])
    assert len(collect_star_rows(with_dimensions)[FACT_PAYROLL.name]) == 6


def test_join_fan_out_fails_row_count_audit(spark, with_dimensions):
    employee_table = with_dimensions.table(DIM_EMPLOYEE)
    employee_table.append(employee_table.read())
    with pytest.raises(LoadError, match="wrote 12 rows, but the source should give 6"):
        append_pending_deliveries(
            with_dimensions, FACT_PAYROLL, make_feed_df(spark, PAYROLL_FEED, PAYROLL)
        )
    assert not with_dimensions.table(FACT_PAYROLL).folders


def test_load_fails_on_gross_pay_overflow(spark, with_dimensions):
    overflow_df = make_feed_df(
        spark, PAYROLL_FEED, [{**PAYROLL[0], "monthly_salary_usd": "9999999999.99"}]
    )
    with pytest.raises(Exception, match="gross_pay does not fit"):
        append_pending_deliveries(with_dimensions, FACT_PAYROLL, overflow_df)


def test_restatement_rewrites_only_target_months_and_is_idempotent(
    spark, with_dimensions
):
    corrections = [
        {**payment, "pay_date": "2024-03-01", "load_date": "2024-03-31"}
        for payment in PAYROLL[4:]
    ]
    payroll_df = make_feed_df(spark, PAYROLL_FEED, PAYROLL + corrections * 2)
    table = with_dimensions.table(FACT_PAYROLL)
    append_pending_deliveries(with_dimensions, FACT_PAYROLL, payroll_df)
    (january_folder,) = table.folders_of([202401])
    for _ in range(2):
        restate_payroll(with_dimensions, payroll_df, day("2024-02-01"), 2)
        assert rows_of(table.read().groupBy("month_key").count()) == [
            (202401, 3),
            (202403, 3),
        ]
        assert table.folders_of([202401]) == [january_folder]


def test_retry_skips_held_payment_superseded_by_restatement(spark, with_dimensions):
    unmatched = [
        PAYROLL[3],
        {**PAYROLL[3], "payroll_id": "other month", "pay_date": "2024-02-29"},
    ]
    payroll_df = make_feed_df(
        spark,
        PAYROLL_FEED,
        [*unmatched, {**unmatched[0], "net_pay_usd": 7, "load_date": "2024-03-31"}],
    )
    append_pending_deliveries(with_dimensions, FACT_PAYROLL, payroll_df)
    restate_payroll(with_dimensions, payroll_df, day("2024-01-01"), 1)
    late_employee = {"employee_id": "E9", "load_date": "2024-12-31"}
    load_dimensions(
        with_dimensions, make_feed_df(spark, EMPLOYEE_FEED, [late_employee])
    )
    for _ in range(2):
        catch_up_facts(with_dimensions, FACT_PAYROLL)
        stored_rows = rows_of(
            with_dimensions.table(FACT_PAYROLL).read(), "month_key", "net_pay"
        )
        assert stored_rows == [(202401, 7), (202402, 1000)]


def test_upsert_rewrites_only_partitions_with_corrected_records(spark):
    def make_batch(*records):
        return make_feed_df(
            spark,
            ATTENDANCE_FEED,
            [{"attendance_id": key, "load_date": date} for key, date in records],
        )

    warehouse = Warehouse(spark)
    table = open_current_attendance_table(warehouse)
    upsert_attendance(
        warehouse,
        make_batch(("A1", "2024-01-08"), ("A3", "2024-01-15"), ("A4", "2024-01-15")),
    )
    [(shard,)] = rows_of(table.read().where("first_load_date = '2024-01-08'"), "shard")
    (first_week_folder,) = table.folders_of([shard])
    upsert_attendance(
        warehouse,
        make_batch(("", "2024-03-04"), ("A4", "2024-03-04"), ("A5", "2024-03-04")),
    )
    upsert_attendance(warehouse, make_batch())
    stored_rows = rows_of(table.read(), "attendance_id", "corrections")
    assert stored_rows == [("", 0), ("A1", 0), ("A3", 0), ("A4", 1), ("A5", 0)]
    assert table.folders_of([shard]) == [first_week_folder]


def test_single_correction_rewrites_one_bucket_even_if_bucket_count_changes(spark):
    delivery = [
        {"attendance_id": f"A{i}", "hours_worked": 8, "load_date": "2024-01-08"}
        for i in range(200)
    ]
    warehouse = Warehouse(spark)
    table = open_current_attendance_table(warehouse)
    upsert_attendance(
        warehouse, make_feed_df(spark, ATTENDANCE_FEED, delivery), buckets=4
    )
    original_folders = set(table.folders)
    correction = {**delivery[7], "hours_worked": 3, "load_date": "2024-03-04"}
    upsert_attendance(
        warehouse, make_feed_df(spark, ATTENDANCE_FEED, [correction]), buckets=7
    )
    assert (len(original_folders), len(original_folders - set(table.folders))) == (4, 1)
    assert rows_of(table.read().groupBy("hours_worked", "corrections").count()) == [
        (3, 1, 1),
        (8, 0, 199),
    ]


def test_upsert_counts_distinct_corrections_across_hundreds_of_deliveries(spark):
    load_dates = [day("2024-01-01") + timedelta(days=offset) for offset in range(200)]
    records = [
        {"attendance_id": f"every {step}", "load_date": date}
        for step in (1, 64, 199)
        for date in load_dates[::step] * 2
    ]
    warehouse = Warehouse(spark)
    upsert_attendance(warehouse, make_feed_df(spark, ATTENDANCE_FEED, records))
    assert rows_of(open_current_attendance_table(warehouse).read(), "corrections") == [
        (1,),
        (3,),
        (199,),
    ]


def test_upsert_is_order_independent_and_idempotent(spark, messy_dir):
    attendance_df = Extracts(spark, messy_dir).attendance
    single_batch = Warehouse(spark)
    incremental = Warehouse(spark)
    upsert_attendance(single_batch, attendance_df)
    for predicate in (
        "load_date > '2024-07-20'",
        "hours_worked > 7",
        "load_date < '2024-07-30'",
        "hours_worked > 7",
    ):
        upsert_attendance(incremental, attendance_df.where(predicate))
    assert rows_of(open_current_attendance_table(incremental).read()) == rows_of(
        open_current_attendance_table(single_batch).read()
    )


def test_valid_star_schema_passes_key_checks(built):
    assert find_key_violations(built.star()).isEmpty()
    assert rows_of(count_orphaned_facts(built.star()), "orphan_rows") == [(0,)] * 11


def test_checks_detect_key_violations_and_orphaned_facts(built):
    invalid_star = make_modified_star(
        built,
        {
            DIM_DEPARTMENT: lambda df: df.withColumn(
                "department_sk", lit(9).cast("bigint")
            ),
            DIM_EMPLOYEE: lambda df: df.withColumn(
                "is_current", nullif("is_current", lit(False))
            ),
            FACT_HEADCOUNT: lambda df: df.union(
                df.where("is_new_hire AND is_termination")
            ),
        },
    )
    assert rows_of(
        find_key_violations(invalid_star),
        "table_name",
        "problem",
        "member",
        "period_start",
        "row_count",
    ) == [
        ("dim_department", "repeated_key", "9", None, 2),
        ("dim_employee", "null_in_required_column", None, None, 1),
        ("fact_headcount_snapshot", "broken_grain", "E4", day("2024-02-01"), 2),
    ]
    assert rows_of(
        count_orphaned_facts(invalid_star).where("orphan_rows > 0"),
        "column_name",
        "orphan_rows",
        "orphan_keys",
    ) == [
        ("department_sk", 5, 1),
        ("department_sk", 6, 2),
        ("department_sk", 48, 2),
    ]


def test_reconciliation_uses_actual_table_row_counts(spark, extracts_dir):
    warehouse = get_or_build_warehouse(spark, extracts_dir, None)
    warehouse.table(FACT_ATTENDANCE).overwrite(
        warehouse.table(FACT_ATTENDANCE).read().where("NOT is_absent")
    )
    counts = rows_of(
        reconcile(warehouse, Extracts(spark, extracts_dir)),
        "source_rows",
        "loaded_rows",
        "is_match",
    )
    assert counts == [(5, 4, False), (7, 6, False), (47, 47, True)]


def test_orphan_check_raises_on_join_key_type_mismatch(built):
    mismatched_star = make_modified_star(
        built,
        {
            FACT_PAYROLL: lambda df: df.withColumn(
                "employee_sk", df.employee_sk.cast("int")
            )
        },
    )
    with pytest.raises(TypeError, match="employee_sk"):
        count_orphaned_facts(mismatched_star)


def test_every_column_has_statistics(built):
    expected = sorted(
        (layout.name, column) for layout in STAR_TABLES for column in layout.columns
    )
    assert (
        rows_of(read_column_statistics(built), "table_name", "column_name") == expected
    )


def test_analyze_tables_computes_column_statistics_when_cbo_is_enabled(spark, built):
    with configured(spark, {"spark.sql.cbo.enabled": "true"}):
        analyze_tables(built)
    column_info = dict(
        spark.sql(
            f"DESCRIBE EXTENDED {get_qualified_name(built, FACT_PAYROLL.name)} gross_pay"
        ).collect()
    )
    assert (column_info["num_nulls"], column_info["distinct_count"]) == ("1", "4")


def test_statistics_match_exact_counts(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    warehouse = build(spark, input_dir, None)
    statistics = refresh_statistics(spark, input_dir, warehouse.root.path).collect()
    facts = {fact.name: warehouse.table(fact).read().toArrow() for fact in FACTS}
    assert len(statistics) == 17
    for table, column, row_count, null_count, approx_distinct in statistics:
        values = facts[table][column]
        exact_distinct = len(values.drop_null().unique())
        assert (row_count, null_count) == (len(values), values.null_count)
        assert abs(approx_distinct - exact_distinct) <= max(2, 0.2 * exact_distinct)
