"""Attendance measures."""

from pyspark.sql import Column

from rostermart.functions.arithmetic import safe_divide
from rostermart.measures.scope import Scope
from rostermart.schemas import FACT_ATTENDANCE, HOURS_TOTAL


def record_count(scope: Scope) -> Column:
    """Number of attendance records."""
    return scope.total(FACT_ATTENDANCE, "1")


def absent_count(scope: Scope) -> Column:
    """Number of unplanned absence records."""
    return scope.total(FACT_ATTENDANCE, "int(is_absent)")


def leave_count(scope: Scope) -> Column:
    """Number of leave records."""
    return scope.total(FACT_ATTENDANCE, "int(leave_type IS NOT NULL)")


def total_hours(scope: Scope) -> Column:
    """Total recorded hours worked, including implausible values."""
    return scope.total(FACT_ATTENDANCE, "hours_worked").cast(HOURS_TOTAL)


def absence_rate(scope: Scope) -> Column:
    """Unplanned absences as a fraction of all attendance records."""
    return safe_divide(scope.value(absent_count), scope.value(record_count))
