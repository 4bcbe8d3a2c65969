from rostermart.operators.dimensions import (
    EMPLOYEE_SCD2_CONFIG,
    conform_employees,
    build_employee_versions,
)
from rostermart.operators.history import (
    SCD2_VIOLATION_CONDITIONS,
    Scd2Config,
    detect_changes,
    count_scd2_violations,
    scd2_merge,
)
from rostermart.operators.latest import load_dates
from rostermart.schemas import (
    DIM_DEPARTMENT,
    DIM_EMPLOYEE,
    DIM_JOB_GRADE,
    EMPLOYEE_FEED,
)
from rostermart.sources.extracts import Extracts
from rostermart.warehouse.dimension_loads import (
    extend_employees,
    load_dimensions,
    merge_employee_history,
    update_roster,
    update_salary_bands,
)
from rostermart.warehouse.store import Warehouse
from tests.support import day, make_feed_df, make_df, rows_of


def make_employee_extract(spark, load_date, **employees):
    records = [
        {"employee_id": emp_id, "load_date": load_date, **attrs}
        for emp_id, attrs in employees.items()
    ]
    return make_feed_df(spark, EMPLOYEE_FEED, records)


def test_only_tracked_column_changes_create_new_versions(spark):
    warehouse = Warehouse(spark)
    base = {"department": "Risk", "last_name": "Old"}
    merge_employee_history(
        warehouse,
        make_employee_extract(
            spark, "2024-01-01", moved=base, renamed=base, blank=base, missing=base
        ),
    )
    changes = {
        "moved": {"department": "Audit"},
        "renamed": {"last_name": "New"},
        "blank": {"manager_id": ""},
        "new": {},
    }
    merge_employee_history(
        warehouse,
        make_employee_extract(
            spark,
            "2024-06-30",
            **{emp_id: base | attrs for emp_id, attrs in changes.items()}
        ),
    )

    start = day("1900-01-01")
    change_date = day("2024-06-30")
    end = day("9999-12-31")
    columns = (
        "employee_id",
        "effective_start_date",
        "effective_end_date",
        "is_current",
        "department_id",
        "last_name",
    )
    assert rows_of(warehouse.table(DIM_EMPLOYEE).read(), *columns) == [
        ("blank", start, end, True, "Risk", "Old"),
        ("missing", start, end, True, "Risk", "Old"),
        ("moved", start, change_date, False, "Risk", "Old"),
        ("moved", change_date, end, True, "Audit", "Old"),
        ("new", start, end, True, "Risk", "Old"),
        ("renamed", start, end, True, "Risk", "Old"),
    ]


def test_incremental_merge_preserves_keys_and_matches_full_load(spark, messy_dir):
    warehouse = Warehouse(spark)
    employees = Extracts(spark, messy_dir).employees
    table, keys = warehouse.table(DIM_EMPLOYEE), set()
    for load_date in load_dates(employees):
        merge_employee_history(
            warehouse, employees.where(employees.load_date == load_date)
        )
        previous_keys, keys = keys, set(
            rows_of(table.read(), "employee_sk", "employee_id", "effective_start_date")
        )
        assert previous_keys < keys and len({key for key, *_ in keys}) == len(keys)
    assert rows_of(table.read().drop("employee_sk")) == rows_of(
        build_employee_versions(employees)
    )
    assert rows_of(
        scd2_merge(table.read(), conform_employees(employees), EMPLOYEE_SCD2_CONFIG)
    ) == rows_of(table.read())


def test_late_arriving_extracts_add_and_remove_versions_without_reusing_keys(spark):
    warehouse = Warehouse(spark)

    def merge_and_read(load_date, department):
        merge_employee_history(
            warehouse,
            make_employee_extract(spark, load_date, a={"department": department}),
        )
        stored = rows_of(
            warehouse.table(DIM_EMPLOYEE).read(),
            "effective_start_date",
            "department_id",
            "employee_sk",
        )
        return [(start.month, department, key) for start, department, key in stored]

    assert merge_and_read("2024-06-30", "Risk") == [(1, "Risk", 1)]
    assert merge_and_read("2024-09-30", "Risk") == [(1, "Risk", 1)]
    assert merge_and_read("2024-02-01", "Audit") == [(1, "Audit", 1), (6, "Risk", 2)]
    assert merge_and_read("2024-04-01", "Risk") == [(1, "Audit", 1), (4, "Risk", 3)]
    *unchanged, (_, late_dept, late_key), (month, current_dept, current_key) = (
        merge_and_read("2024-08-01", "Tax")
    )
    assert unchanged == [(1, "Audit", 1), (4, "Risk", 3)]
    assert (late_dept, month, current_dept, {late_key, current_key}) == (
        "Tax",
        9,
        "Risk",
        {4, 5},
    )


def test_change_detection_distinguishes_null_from_zero(spark):
    amounts = [
        ("a", "2024-01-01", None),
        ("a", "2024-01-02", None),
        ("a", "2024-01-03", 0),
        ("a", "2024-01-04", None),
    ]
    snapshots = make_df(spark, "id string, load_date date, n int", amounts)
    changes = detect_changes(None, snapshots, Scd2Config("sk", "id", ("n",)))
    assert [change_date.day for (change_date,) in rows_of(changes, "load_date")] == [
        1,
        3,
        4,
    ]


def test_detects_each_scd2_violation(spark):
    min_date, max_date = "1900-01-01", "9999-12-31"
    versions = [
        ("sound", 1, min_date, "2024-01-01", False),
        ("sound", 2, "2024-01-01", max_date, True),
        ("late", 1, "2024-01-01", max_date, True),
        ("gap", 1, min_date, "2024-01-01", False),
        ("gap", 2, "2024-01-02", max_date, True),
        ("twice current", 1, min_date, max_date, True),
        ("twice current", 1, "2024-01-01", max_date, True),
        ("closed", 1, min_date, min_date, False),
    ]
    schema = "id string, n int, effective_start_date date, effective_end_date date, is_current boolean"
    violations = count_scd2_violations(
        make_df(spark, schema, versions), Scd2Config("sk", "id", ("n",))
    )
    assert rows_of(violations) == [
        (name, 8, 1) for name in sorted(SCD2_VIOLATION_CONDITIONS)
    ]


def test_dimension_keys_are_stable_and_salary_bands_change_only_on_refresh(spark):
    warehouse = Warehouse(spark)
    grade_columns = ("job_grade_sk", "job_grade_id", "salary_band_max")
    later_extract = make_employee_extract(
        spark,
        "2024-06-30",
        a={"department": "Audit", "job_grade": "G2", "base_salary_usd": 70},
        b={"department": "Audit", "job_grade": "G1", "base_salary_usd": 30},
    )
    load_dimensions(
        warehouse,
        make_employee_extract(
            spark, "2024-01-01", a={"department": "Risk", "job_grade": "G2"}
        ),
    )
    for _ in range(2):
        load_dimensions(warehouse, later_extract)
        departments = warehouse.table(DIM_DEPARTMENT).read()
        assert rows_of(departments, "department_sk", "department_id") == [
            (1, "Risk"),
            (2, "Audit"),
        ]
        assert rows_of(warehouse.table(DIM_JOB_GRADE).read(), *grade_columns) == [
            (1, "G2", None),
            (2, "G1", 30),
        ]
    update_salary_bands(warehouse, later_extract.where("employee_id = 'a'"))
    assert rows_of(warehouse.table(DIM_JOB_GRADE).read(), *grade_columns) == [
        (1, "G2", 70),
        (2, "G1", 30),
    ]


def test_extend_employees_preserves_versions_and_is_idempotent(spark, messy_dir):
    warehouse = Warehouse(spark)
    employees = Extracts(spark, messy_dir).employees
    table = warehouse.table(DIM_EMPLOYEE)
    merge_employee_history(warehouse, employees)
    versions = table.read()
    extend_employees(warehouse, update_roster(warehouse, employees))
    extended = table.read()
    assert (len(versions.columns), len(extended.columns)) == (11, 20)
    assert rows_of(extended, *versions.columns) == rows_of(versions)

    extend_employees(
        warehouse, update_roster(warehouse, employees.where("load_date < '2024-01-01'"))
    )
    assert rows_of(table.read()) == rows_of(extended)
