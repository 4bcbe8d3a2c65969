"""Streaming loads that write to star schema tables."""

from rostermart.schemas import ATTENDANCE_FEED, EMPLOYEE_FEED, FACT_ATTENDANCE
from rostermart.streaming.runner import MicroBatch, StreamingLoad
from rostermart.warehouse.dimension_loads import merge_employee_history
from rostermart.warehouse.fact_loads import append_streamed_rows
from rostermart.warehouse.fact_table import FactTable
from rostermart.warehouse.store import Warehouse


def open_attendance_fact_with_id(warehouse: Warehouse) -> FactTable:
    """Open the attendance fact table and add `attendance_id`, since a delivery may span several micro-batches."""
    table = warehouse.table(FACT_ATTENDANCE)
    table.add_columns([ATTENDANCE_FEED.schema["attendance_id"]])
    return table


def append_attendance(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Append a batch's attendance facts, each keyed to the employee version in effect on its date.

    Late rows are always accepted. Rows that arrive before their employee record are held for retry.
    """
    if batch.is_new_to(open_attendance_fact_with_id(warehouse)):
        append_streamed_rows(warehouse, FACT_ATTENDANCE, batch.rows, batch.notes)


def merge_employees(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Merge a batch into the employee history. The merge is idempotent and handles out-of-order rows."""
    merge_employee_history(warehouse, batch.rows)


ATTENDANCE_FACTS = StreamingLoad(
    "attendance_facts",
    ATTENDANCE_FEED,
    (
        "attendance_id",
        "employee_id",
        "attendance_date",
        "attendance_code",
        "hours_worked",
        "department",
        "load_date",
    ),
    append_attendance,
)

EMPLOYEE_HISTORY = StreamingLoad(
    "employee_history",
    EMPLOYEE_FEED,
    (
        "employee_id",
        "first_name",
        "last_name",
        "department",
        "job_grade",
        "manager_id",
        "region_name",
        "load_date",
    ),
    merge_employees,
)
