"""Transform staged rows into fact rows.

Staged rows first become *events*: measures with natural keys and an `event_date`. Dimension
lookups then add each event's surrogate keys, or a reject reason if they cannot be resolved.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    greatest,
    isnotnull,
    isnull,
    last_day,
    least,
    lit,
    month,
    when,
    year,
)

from rostermart.functions.dates import date_key, month_ends, month_key
from rostermart.functions.people import is_employed_on
from rostermart.functions.records import (
    ABSENT,
    ON_LEAVE,
    gross_pay,
    has_attendance_code,
)
from rostermart.operators.joins import (
    VALIDITY_COLUMNS,
    Bounds,
    asof_join,
    expand_month_ends,
    lookup_join,
    lookup_surrogate_keys,
    is_effective_on,
)
from rostermart.schemas import (
    MIN_EFFECTIVE_DATE,
    DIM_DEPARTMENT,
    DIM_EMPLOYEE,
    DIM_JOB_GRADE,
    MONEY,
    MONTH_KEY,
    Dimension,
    Fact,
)

# Load outcome of an event. Reject reasons are listed in the order in which they are checked.
LOAD_OUTCOME = "fate"
REJECT_REASONS = ("lost_employee", "lost_date", "lost_department", "lost_grade")
LOADED = "loaded_rows"
LOAD_OUTCOMES = (*REJECT_REASONS, LOADED)

# Measures derived from other fact columns. They can overflow even when their inputs fit.
DERIVED_MEASURES = {"gross_pay": "base_pay + overtime_pay"}

_NATURAL_KEYS = {"department": "department_id", "job_grade": "job_grade_id"}


def add_payroll_amounts(payroll: DataFrame) -> DataFrame:
    """Add the payroll measures. Net pay is copied, not derived, and the feed has no bonus."""
    return payroll.withColumns(
        {
            "base_pay": col("monthly_salary_usd"),
            "bonus": lit(None).cast(MONEY),
            "overtime_pay": col("overtime_pay_usd"),
            "deductions": col("deductions_usd"),
            "gross_pay": gross_pay(),
            "net_pay": col("net_pay_usd"),
        }
    )


def add_attendance_flags(attendance: DataFrame) -> DataFrame:
    """Add the attendance flags. `is_late` is always false because the feed does not record lateness."""
    return attendance.withColumns(
        {
            "is_absent": has_attendance_code(ABSENT),
            "is_late": lit(False),
            "leave_type": when(has_attendance_code(ON_LEAVE), "On Leave"),
        }
    )


def add_lifecycle_flags(
    employees_df: DataFrame, month_end_col: str = "snapshot_date"
) -> DataFrame:
    """Add employment status flags and tenure as of month end. Tenure is not capped at termination."""
    month_end = col(month_end_col)
    return employees_df.withColumns(
        {
            "is_active": is_employed_on(month_end),
            "is_new_hire": last_day("hire_date").eqNullSafe(month_end),
            "is_termination": last_day("termination_date").eqNullSafe(month_end),
            "tenure_days": datediff(month_end, "hire_date"),
        }
    )


def payroll_events(payroll: DataFrame) -> DataFrame:
    """Build one event per staged payment, regardless of status."""
    return _to_events(add_payroll_amounts(payroll), "pay_date")


def attendance_events(attendance: DataFrame) -> DataFrame:
    """Build one event per staged attendance record."""
    return _to_events(add_attendance_flags(attendance), "attendance_date")


def build_headcount_events(
    roster_df: DataFrame, first_month: date, num_months: int
) -> DataFrame:
    """Build one event per employee and month end from the hire date onwards, even after termination."""
    snapshots_df = expand_month_ends(roster_df, "hire_date", first_month, num_months)
    return _to_events(add_lifecycle_flags(snapshots_df), "snapshot_date")


def count_eligible_months(
    roster_df: DataFrame, first_month: date, num_months: int
) -> DataFrame:
    """Return each employee's last snapshot, with their snapshot count in `events`.

    The count uses date arithmetic so that it can independently validate `build_headcount_events`.
    """
    last_month_end = month_ends(first_month, num_months)[-1]
    months_since_hire = (
        (last_month_end.year - year("hire_date")) * 12
        + last_month_end.month
        - month("hire_date")
        + 1
    )
    eligible_df = roster_df.where(col("hire_date") <= last_month_end).withColumns(
        {
            "snapshot_date": lit(last_month_end),
            "events": least(months_since_hire, lit(num_months)),
        }
    )
    return _to_events(eligible_df, "snapshot_date")


def resolve_keys(
    events_df: DataFrame,
    fact: Fact,
    dimensions: Mapping[Dimension, DataFrame],
    bounds: Bounds = "half_open",
) -> DataFrame:
    """Add the surrogate keys and load outcome, using the employee version as of the event date.

    The date key is computed, not looked up, so an event outside the calendar still loads. Date keys
    and derived measures are computed after the joins to keep them out of the shuffle.
    """
    # Null or too-early dates match the first version, which distinguishes invalid dates from unknown employees.
    as_of_date = greatest("event_date", lit(MIN_EFFECTIVE_DATE))
    versions_df = dimensions[DIM_EMPLOYEE]
    df = asof_join(
        events_df,
        versions_df,
        "employee_id",
        as_of_date,
        [DIM_EMPLOYEE.key],
        bounds,
        how="left",
        skewed=False,
    )
    df = _add_load_outcome(
        df,
        fact,
        dimensions,
        isnotnull(DIM_EMPLOYEE.key),
        col("event_date").eqNullSafe(as_of_date),
    )
    derived_measures = {
        name: expr(sql)
        for name, sql in DERIVED_MEASURES.items()
        if name in events_df.columns
    }
    return add_date_keys(df, "event_date").withColumns(derived_measures)


def build_snapshot_facts(
    roster_df: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    first_month: date,
    num_months: int,
) -> DataFrame:
    """Build the headcount events with their surrogate keys.

    Employees are joined to the dimensions before being expanded into monthly rows, so the
    snapshots themselves are never shuffled.
    """
    versions_df = dimensions[DIM_EMPLOYEE].select(
        "employee_id", DIM_EMPLOYEE.key, *VALIDITY_COLUMNS
    )
    df = roster_df.withColumnsRenamed(_NATURAL_KEYS)
    for dimension in (DIM_DEPARTMENT, DIM_JOB_GRADE):
        df = lookup_surrogate_keys(
            df, dimensions[dimension], dimension.natural_key, dimension.key
        )
    df = lookup_join(df, versions_df, "employee_id", skewed=False)
    return build_headcount_events(df, first_month, num_months).where(
        is_effective_on("event_date")
    )


def unversioned_dimensions(fact: Fact) -> list[Dimension]:
    """Return the fact's simple lookup dimensions, which have no dates or SCD2 versions."""
    return [
        dimension
        for dimension in (DIM_DEPARTMENT, DIM_JOB_GRADE)
        if dimension in fact.dimensions
    ]


def count_load_outcomes(
    events_df: DataFrame,
    fact: Fact,
    dimensions: Mapping[Dimension, DataFrame],
    weight: str = "1",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count `source_rows` and each load outcome per `by` group, without loading any rows.

    Each row counts as `weight` events. Events are pre-aggregated by natural key before the joins,
    so even a hot key such as a shared employee id produces only a few rows.
    """
    has_valid_date = (
        (col("event_date") >= MIN_EFFECTIVE_DATE).eqNullSafe(True).alias("is_dated")
    )
    natural_keys = [
        "employee_id",
        *(dimension.natural_key for dimension in unversioned_dimensions(fact)),
    ]
    employees_df = (
        dimensions[DIM_EMPLOYEE].where("is_current").select("employee_id", "is_current")
    )
    counts_df = events_df.groupBy(*by, *natural_keys, has_valid_date).agg(
        expr(f"sum({weight}) AS events")
    )
    counts_df = lookup_join(
        counts_df, employees_df, "employee_id", "left", skewed=False
    )
    outcomes_df = _add_load_outcome(
        counts_df, fact, dimensions, isnotnull("is_current"), col("is_dated")
    )
    return outcomes_df.groupBy(*by).agg(
        expr("coalesce(sum(events), 0) AS source_rows"),
        *(
            expr(
                f"coalesce(sum(events) FILTER (WHERE {LOAD_OUTCOME} = '{name}'), 0) AS {name}"
            )
            for name in LOAD_OUTCOMES
        ),
    )


def add_date_keys(df: DataFrame, date_col: str) -> DataFrame:
    """Copy `date_col` to `event_date` and add its date key and month key."""
    return df.withColumns(
        {
            "event_date": col(date_col),
            "date_sk": date_key(date_col),
            MONTH_KEY: month_key(date_col),
        }
    )


def _add_load_outcome(
    df: DataFrame,
    fact: Fact,
    dimensions: Mapping[Dimension, DataFrame],
    is_known_employee: Column,
    has_valid_date: Column,
) -> DataFrame:
    """Look up the department and grade keys, and set the outcome to the first reject reason or `LOADED`."""
    outcome = when(~is_known_employee, "lost_employee").when(
        ~has_valid_date, "lost_date"
    )
    for dimension, reject_reason in zip(
        unversioned_dimensions(fact), ("lost_department", "lost_grade")
    ):
        lookup_df = dimensions[dimension].select(dimension.natural_key, dimension.key)
        df = lookup_join(df, lookup_df, dimension.natural_key, "left")
        outcome = outcome.when(isnull(dimension.key), reject_reason)
    return df.withColumn(LOAD_OUTCOME, outcome.otherwise(LOADED))


def _to_events(df: DataFrame, date_col: str) -> DataFrame:
    return add_date_keys(df.withColumnsRenamed(_NATURAL_KEYS), date_col)
