"""Headcount, tenure and attrition measures. Zero counts are returned as null, and rates are fractions."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from rostermart.functions.arithmetic import (
    null_safe_subtract,
    null_if_zero,
    safe_divide,
)
from rostermart.measures.periods import trailing_12_months, year_to_date
from rostermart.measures.scope import Scope
from rostermart.schemas import DIM_EMPLOYEE, FACT_HEADCOUNT

DAYS_PER_YEAR = 365


def _snapshots(scope: Scope, condition: str) -> Column:
    """Count the snapshots matching `condition`, returning null if there are none."""
    return null_if_zero(scope.total(FACT_HEADCOUNT, f"int({condition})"))


def _count_active(scope: Scope, identity: str) -> Column:
    """Count distinct active employees.

    Snapshots are unique per employee and month, so within a month a plain count is enough
    and avoids shuffling employee keys.
    """
    if scope.within_month:
        return _snapshots(scope, "is_active")
    return scope.people(FACT_HEADCOUNT, "is_active", identity)


def active_headcount(scope: Scope) -> Column:
    """Number of employees active at any month end in scope."""
    return _count_active(scope, scope.identity)


def active_employees(scope: Scope) -> Column:
    """Like `active_headcount`, but always counts each employee once across dimension versions."""
    return _count_active(scope, "employee_id")


def new_hires_mtd(scope: Scope) -> Column:
    """Number of employees hired during a month in scope and still active at that month's end.

    Snapshots are derived from one hire date and one exit date per employee, so there is no double counting.
    """
    return _snapshots(scope, "is_active AND is_new_hire")


def terminations_mtd(scope: Scope) -> Column:
    """Number of employees who left during a month in scope. They are inactive at that month's end."""
    return _snapshots(scope, "is_termination")


def net_headcount_change(scope: Scope) -> Column:
    """New hires minus terminations."""
    return null_safe_subtract(scope.value(new_hires_mtd), scope.value(terminations_mtd))


def attrition_rate_pct(scope: Scope) -> Column:
    """Terminations divided by active headcount."""
    return safe_divide(scope.value(terminations_mtd), scope.value(active_headcount))


def avg_tenure_years(scope: Scope) -> Column:
    """Average tenure in years across active snapshots."""
    total_tenure_days = scope.total(FACT_HEADCOUNT, "if(is_active, tenure_days, NULL)")
    return (
        safe_divide(total_tenure_days, _snapshots(scope, "is_active")) / DAYS_PER_YEAR
    )


def avg_tenure_days(scope: Scope) -> Column:
    """Average tenure in days across all snapshots, including terminated employees."""
    return safe_divide(
        scope.total(FACT_HEADCOUNT, "tenure_days"), _snapshots(scope, "true")
    )


def avg_active_headcount(scope: Scope) -> Column:
    """Average month-end active headcount, excluding months with no active employees."""
    return scope.across("full_date", active_headcount)


def avg_active_headcount_12m(scope: Scope) -> Column:
    """Average active headcount over the trailing 12 months, as of the period end."""
    return scope.over(trailing_12_months, avg_active_headcount)


def terminations_12m(scope: Scope) -> Column:
    """Terminations in the trailing 12 months, as of the period end."""
    return scope.over(trailing_12_months, terminations_mtd)


def attrition_rate_12m_pct(scope: Scope) -> Column:
    """Trailing 12-month terminations divided by average headcount; not annualized if months are missing."""
    return safe_divide(
        scope.value(terminations_12m), scope.value(avg_active_headcount_12m)
    )


def terminations_ytd(scope: Scope) -> Column:
    """Terminations from 1 January to the period end."""
    return scope.over(year_to_date, terminations_mtd)


def attrition_count(scope: Scope) -> Column:
    """Number of employees in the employee dimension. Group by exit reason or category to count terminations."""
    if scope.identity == DIM_EMPLOYEE.key:
        return scope.aggregate(DIM_EMPLOYEE, "nullif(count(*), 0)")
    return scope.aggregate(DIM_EMPLOYEE, f"nullif(count(DISTINCT {scope.identity}), 0)")


def employee_count(scope: Scope) -> Column:
    """Like `attrition_count`, but always counts each employee once."""
    return scope.aggregate(DIM_EMPLOYEE, "nullif(count(DISTINCT employee_id), 0)")


def headcount_signed(scope: Scope) -> Column:
    """Active headcount, negated when the only gender in scope is male, for the left side of a pyramid chart."""
    headcount = scope.value(active_headcount)
    return when(scope.only_value("gender") == "Male", -headcount).otherwise(headcount)
