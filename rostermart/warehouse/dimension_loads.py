"""Load the four dimensions. Each load commits atomically and is idempotent."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rostermart.operators.calendar import (
    apply_holidays,
    build_calendar,
    overlay_holidays,
)
from rostermart.operators.dimensions import (
    EMPLOYEE_SCD2_CONFIG,
    backfill_employee_attributes,
    conform_employees,
    department_members,
    grade_members,
    find_new_members,
    with_bands_of,
)
from rostermart.operators.history import (
    detect_changes,
    scd2_extend,
    scd2_replace,
    find_shortened_versions,
    build_versions,
)
from rostermart.operators.holidays import build_holiday_table
from rostermart.operators.joins import lookup_join, new_members
from rostermart.operators.latest import get_current_employees, load_dates
from rostermart.schemas import (
    BIGINT,
    DATE,
    DIM_DATE,
    DIM_DEPARTMENT,
    DIM_EMPLOYEE,
    DIM_JOB_GRADE,
    HOLIDAY_FEED,
    TEXT,
    Dimension,
    Field,
    to_struct_type,
)
from rostermart.session import run_concurrently
from rostermart.sources.scratch import materialized
from rostermart.sources.tables import Table, conform_to_schema, create_empty_df
from rostermart.warehouse.store import Warehouse

# Metadata key for the number of extract archive loads already merged into the employee dimension.
ARCHIVED_LOADS = "archived_loads"

# Metadata key for an offset into the key change log: the number of loads written by the employee
# dimension, or the number applied to a fact table.
KEY_CHANGES = "key_changes"

_KEY_CHANGE_SCHEMA = to_struct_type(
    (Field(DIM_EMPLOYEE.key, BIGINT), Field("employee_id", TEXT), Field("since", DATE))
)


def load_calendar(warehouse: Warehouse, holidays: DataFrame) -> None:
    """Build the calendar if it is missing or the settings have changed, and apply `holidays` to it.

    Existing holidays that are not in `holidays` are preserved.
    """
    settings = warehouse.settings
    table = warehouse.table(DIM_DATE)
    calendar_df = existing_df = table.read()
    if not warehouse.follows_settings(DIM_DATE):
        date_range = (settings.calendar_start, settings.calendar_end)
        calendar_df = table.draft(
            build_calendar(warehouse.spark, *date_range, settings.fiscal_start_month)
        ).rows
    table.overwrite(
        apply_holidays(calendar_df, overlay_holidays(existing_df, holidays)),
        warehouse.settings_note,
    )


def ensure_calendar(warehouse: Warehouse) -> None:
    """Create or rebuild the calendar to match the settings. The initial load uses the rule-based holidays."""
    spark = warehouse.spark
    settings = warehouse.settings
    if not warehouse.table(DIM_DATE).folders:
        load_calendar(
            warehouse,
            build_holiday_table(
                spark, settings.calendar_start.year, settings.calendar_end.year
            ),
        )
    elif not warehouse.follows_settings(DIM_DATE):
        load_calendar(warehouse, create_empty_df(spark, HOLIDAY_FEED.schema))


def insert_departments(warehouse: Warehouse, extracts_df: DataFrame) -> None:
    """Insert new departments. Existing ones keep their keys, even if absent from the extracts."""
    _insert_new_members(warehouse, DIM_DEPARTMENT, department_members(extracts_df))


def insert_grades(warehouse: Warehouse, extracts_df: DataFrame) -> None:
    """Insert new grades. Existing ones keep their keys and salary bands."""
    _insert_new_members(warehouse, DIM_JOB_GRADE, grade_members(extracts_df))


def update_salary_bands(warehouse: Warehouse, extract_df: DataFrame) -> None:
    """Update the existing grades found in a single extract with the salary bands observed in it."""
    table = warehouse.table(DIM_JOB_GRADE)
    table.overwrite(with_bands_of(table.read(), extract_df))


def get_merged_extract_dates(warehouse: Warehouse) -> list[date]:
    """Return the load dates of the extracts merged into the employee history, oldest first."""
    return [
        date.fromisoformat(day)
        for day in warehouse.table(DIM_EMPLOYEE).notes.get("extracts", [])
    ]


def key_change_log(warehouse: Warehouse) -> Table:
    """Open the log of employee versions that each merge closed, shortened or removed, used to re-key facts."""
    return warehouse.open("employee_key_changes", _KEY_CHANGE_SCHEMA)


def merge_employee_history(warehouse: Warehouse, extracts_df: DataFrame) -> None:
    """Merge new extract rows into the SCD2 employee history, regardless of their dates.

    Every row is archived first, even if unchanged, since a late-arriving earlier extract can turn it
    into a change. In-order rows only extend the history. If a row is older than an already merged
    extract, the affected employees' histories are rebuilt from the archive.
    """
    table = warehouse.table(DIM_EMPLOYEE)
    states_df = conform_employees(extracts_df)
    archive = warehouse.open("employee_states", states_df.schema)
    _archive_employee_states(archive, states_df)
    archive_offset = table.notes.get(ARCHIVED_LOADS, 0)
    merged_dates = table.notes.get("extracts", [])
    pending_dates = [
        day for dates in archive.notes.get("days", [])[archive_offset:] for day in dates
    ]
    if not pending_dates:
        return
    pending_df = archive.read_folders(archive.folders[archive_offset:])
    metadata = {
        ARCHIVED_LOADS: len(archive.folders),
        "extracts": sorted({*merged_dates, *pending_dates}),
    }
    if merged_dates and min(pending_dates) < merged_dates[-1]:
        affected_ids_df = pending_df.select("employee_id").distinct()
        affected_states_df = lookup_join(
            archive.read(), affected_ids_df, "employee_id", "left_semi", skewed=False
        )
        _write_employee_versions(
            warehouse,
            detect_changes(None, affected_states_df, EMPLOYEE_SCD2_CONFIG),
            scd2_replace,
            metadata,
        )
    else:
        changes_df = detect_changes(
            table.read(), pending_df, EMPLOYEE_SCD2_CONFIG, has_copies=False
        )
        _write_employee_versions(warehouse, changes_df, scd2_extend, metadata)


def load_dimensions(warehouse: Warehouse, extracts_df: DataFrame) -> None:
    """Load the dimensions needed to resolve fact keys: departments, grades and employee history."""
    run_concurrently(
        warehouse.spark,
        lambda: merge_employee_history(warehouse, extracts_df),
        lambda: insert_departments(warehouse, extracts_df),
        lambda: insert_grades(warehouse, extracts_df),
    )


def update_roster(warehouse: Warehouse, extracts_df: DataFrame) -> DataFrame:
    """Merge the extracts into the roster table and return the updated roster."""
    table = warehouse.roster
    table.overwrite(
        get_current_employees(
            table.read().unionByName(conform_to_schema(extracts_df, table.schema))
        )
    )
    return table.read()


def load_roster_and_dimensions(
    warehouse: Warehouse, extracts_df: DataFrame
) -> DataFrame:
    """Load the dimensions and update the roster concurrently, and return the roster."""
    roster_df, _ = run_concurrently(
        warehouse.spark,
        lambda: update_roster(warehouse, extracts_df),
        lambda: load_dimensions(warehouse, extracts_df),
    )
    return roster_df


def extend_employees(warehouse: Warehouse, roster: DataFrame) -> None:
    """Add any missing profile columns, and overwrite them on every employee version from `roster`."""
    table = warehouse.table(DIM_EMPLOYEE)
    table.add_columns(DIM_EMPLOYEE.schema)
    backfilled_df = backfill_employee_attributes(
        table.read(), roster, warehouse.settings.ages_on
    )
    table.overwrite(backfilled_df, warehouse.settings_note)


def _archive_employee_states(archive: Table, states_df: DataFrame) -> None:
    """Append the employee states not yet archived, and record each load's dates in the table metadata."""
    dates_by_load, incoming_dates, states_df = (
        archive.notes.get("days", []),
        load_dates(states_df),
        states_df.distinct(),
    )
    archived_dates = {day for dates in dates_by_load for day in dates}
    if overlapping_dates := [
        day for day in incoming_dates if day.isoformat() in archived_dates
    ]:
        existing_df = archive.read().where(col("load_date").isin(overlapping_dates))
        states_df = new_members(states_df, existing_df, ["employee_id", "load_date"])
        incoming_dates = load_dates(states_df)
    if incoming_dates:
        archive.append(
            states_df,
            {"days": [*dates_by_load, [day.isoformat() for day in incoming_dates]]},
        )


def _write_employee_versions(
    warehouse: Warehouse,
    changes_df: DataFrame,
    merge_fn: Callable[..., DataFrame],
    metadata: dict,
) -> None:
    """Rewrite the dimension if there are new versions. Keys of removed versions stay in the log and are not reused."""
    table = warehouse.table(DIM_EMPLOYEE)
    change_log = key_change_log(warehouse)
    key = DIM_EMPLOYEE.key
    existing_df = table.read()
    with materialized(
        build_versions(changes_df, EMPLOYEE_SCD2_CONFIG), "versions"
    ) as versions_df:
        if versions_df.isEmpty():
            table.note(metadata)
            return
        used_keys_df = existing_df.select(key).union(change_log.read().select(key))
        draft = table.draft(
            merge_fn(existing_df, versions_df, EMPLOYEE_SCD2_CONFIG, used_keys_df)
        )
    if table.folders:
        change_log.append(
            find_shortened_versions(existing_df, draft.rows, EMPLOYEE_SCD2_CONFIG)
        )
    table.overwrite(draft, metadata | {KEY_CHANGES: len(change_log.folders)})


def _insert_new_members(
    warehouse: Warehouse, dimension: Dimension, members_df: DataFrame
) -> None:
    table = warehouse.table(dimension)
    existing_df = table.read()
    table.overwrite(
        existing_df.unionByName(find_new_members(members_df, existing_df, dimension))
    )
