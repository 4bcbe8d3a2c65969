"""Star schema query interface that joins facts to the dimension attributes a report needs.

`Star` reads loaded tables. `ExtractStar` runs the same queries directly on the extracts
without persisting anything, which suits one-off reports. Reports accept either.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, concat_ws, lit

from rostermart.functions.dates import key_of_month, last_day_of
from rostermart.operators.calendar import (
    apply_holidays,
    build_calendar,
    require_no_gaps,
)
from rostermart.operators.dimensions import (
    backfill_employee_attributes,
    department_members,
    employee_profile,
    build_employee_versions,
    grade_members,
)
from rostermart.operators.facts import (
    attendance_events,
    build_headcount_events,
    payroll_events,
)
from rostermart.operators.joins import asof_join, lookup_join
from rostermart.operators.latest import get_current_employees
from rostermart.operators.skew import materialize_if_large
from rostermart.operators.slicers import Slicers, apply_slicers, select_slicers
from rostermart.schemas import (
    MIN_EFFECTIVE_DATE,
    DIM_DATE,
    DIM_DEPARTMENT,
    DIM_EMPLOYEE,
    DIM_JOB_GRADE,
    DIMENSIONS,
    EMPLOYEE_PROFILE_FIELDS,
    FACT_HEADCOUNT,
    FACT_PAYROLL,
    MONTH_KEY,
    Dimension,
    Fact,
    TableSpec,
)
from rostermart.settings import DEFAULT_SETTINGS, Settings
from rostermart.sources.extracts import Extracts

# Derived attributes that each dimension exposes in addition to its stored columns.
COMPUTED_ATTRIBUTES = {
    DIM_DATE: {
        MONTH_KEY: "year * 100 + month",
        "month_start": "trunc(full_date, 'month')",
        "month_end": "last_day(full_date)",
        "quarter_start": "trunc(full_date, 'quarter')",
        "year_start": "trunc(full_date, 'year')",
        "day_type": "CASE WHEN is_holiday THEN 'holiday' WHEN is_weekend THEN 'weekend' ELSE 'workday' END",
    },
    DIM_EMPLOYEE: {
        "employee_department": "department_id",
        "employee_grade": "job_grade_id",
    },
}

# A name shared by two dimensions resolves to the first: `department_id` is the fact's own
# department, while `employee_department` is the department on the employee version.
_DIMENSION_BY_ATTRIBUTE = {
    name: dimension
    for dimension in reversed(DIMENSIONS)
    for name in (*dimension.columns, *COMPUTED_ATTRIBUTES.get(dimension, ()))
}
_PROFILE_COLUMNS = {field.name for field in EMPLOYEE_PROFILE_FIELDS}

# Keys for counting distinct people, finest grain first: employee version, then employee.
EMPLOYEE_KEY_COLUMNS = ("employee_sk", "employee_id")

# Flags rows whose employee lookup has been deferred.
_UNCHECKED_EMPLOYEE_COLUMN = "_unchecked_employee"


def get_dimension_for_attribute(attribute: str) -> Dimension:
    """Return the dimension that provides the attribute."""
    if attribute not in _DIMENSION_BY_ATTRIBUTE:
        raise ValueError(
            f"No dimension has the attribute {attribute!r}; there are {sorted(_DIMENSION_BY_ATTRIBUTE)}"
        )
    return _DIMENSION_BY_ATTRIBUTE[attribute]


def select_dimension_attributes(
    dimension: Dimension, attributes: Iterable[str]
) -> list[str]:
    """Return the given attributes that belong to the dimension, without duplicates."""
    return [
        name
        for name in dict.fromkeys(attributes)
        if get_dimension_for_attribute(name) is dimension
    ]


class Star:
    """A star schema of four dimensions and three fact tables joined on surrogate keys."""

    identity_columns = {
        "employee_sk": ("employee_sk",),
        "employee_id": ("employee_id",),
    }

    def __init__(self, tables: Mapping[TableSpec, DataFrame]):
        self._tables = dict(tables)

    def table(self, table_spec: TableSpec) -> DataFrame:
        """Return a table with its stored columns."""
        return self._tables[table_spec]

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return a dimension with its stored and computed attributes."""
        return _with_computed_attributes(self.table(dimension), dimension)

    @cached_property
    def calendar_span(self) -> tuple[date, date]:
        """The calendar's first and last date. Raises on gaps, which would silently drop days from periods."""
        return require_no_gaps(self.table(DIM_DATE))

    def join(
        self,
        fact: Fact,
        attributes: Iterable[str],
        where: Slicers | None = None,
        months: Sequence[date] | None = None,
        defer_employee_check: bool = False,
    ) -> DataFrame:
        """Return fact rows with the requested attributes, joining only the dimensions that provide them.

        `months` limits the scan. Only the employee join may need a shuffle, so filtered dimensions
        are joined before it to reduce the row count, and the rest after it to keep rows narrow.
        With `defer_employee_check`, the result must go through `partial_sums`, which may drop more rows.
        """
        where = where or {}
        attributes = [*attributes, *where]
        df = self._fact_rows(fact, attributes, months)
        other_dims = [
            dimension for dimension in fact.dimensions if dimension is not DIM_EMPLOYEE
        ]
        filtered_dims = [
            dimension
            for dimension in other_dims
            if select_dimension_attributes(dimension, where)
        ]
        for dimension in dict.fromkeys([*filtered_dims, DIM_EMPLOYEE, *other_dims]):
            dim_attributes = select_dimension_attributes(dimension, attributes)
            missing = [name for name in dim_attributes if name not in df.columns]
            if (
                defer_employee_check
                and dimension is DIM_EMPLOYEE
                and not missing
                and self._may_lack_employees(fact)
            ):
                df = df.withColumn(_UNCHECKED_EMPLOYEE_COLUMN, lit(True))
            else:
                df = self._with_attributes(df, fact, dimension, missing)
            df = apply_slicers(df, select_slicers(where, dim_attributes))
        return df

    def partial_sums(
        self, df: DataFrame, keys: Iterable[str], sum_exprs: Sequence[Column]
    ) -> DataFrame:
        """Prepare rows for aggregating `sum_exprs` by `keys`. Loaded facts need no preparation."""
        return df

    def _may_lack_employees(self, fact: Fact) -> bool:
        return False

    def _fact_rows(
        self, fact: Fact, attributes: list[str], months: Sequence[date] | None
    ) -> DataFrame:
        return _filter_by_months(self.table(fact), months)

    def _with_attributes(
        self, df: DataFrame, fact: Fact, dimension: Dimension, attributes: list[str]
    ) -> DataFrame:
        if not attributes:
            return df
        dim_df = self.dimension(dimension)
        if dimension is DIM_DATE:
            # One row per day. Adding the month to the join keys lets later date filters prune partitions.
            join_keys = [dimension.key, MONTH_KEY]
            return df.join(broadcast(dim_df.select(*join_keys, *attributes)), join_keys)
        has_uniform_keys = fact is FACT_HEADCOUNT and dimension is DIM_EMPLOYEE
        return lookup_join(
            df,
            dim_df.select(dimension.key, *attributes),
            dimension.key,
            skewed=not has_uniform_keys,
        )


class ExtractStar(Star):
    """A star schema derived lazily from the extracts, using natural keys in place of surrogate keys.

    Its facts have the same rows as the loaded tables, but employee versions are computed only
    when a report requests a versioned attribute, such as `employee_sk` or `location`.
    """

    # Grouping by these columns avoids a shuffle when rows are already partitioned by employee.
    identity_columns = {
        "employee_sk": ("employee_id", "effective_start_date"),
        "employee_id": ("employee_id",),
    }

    def __init__(self, extracts: Extracts, settings: Settings = DEFAULT_SETTINGS):
        super().__init__({})
        self._extracts = extracts
        self._employees = extracts.employees
        self._settings = settings

    def table(self, table_spec: TableSpec) -> DataFrame:
        if table_spec not in self._tables:
            self._tables[table_spec] = self._derive(table_spec)
        return self._tables[table_spec]

    @cached_property
    def calendar_span(self) -> tuple[date, date]:
        return self._settings.calendar_start, self._settings.calendar_end

    def partial_sums(
        self, df: DataFrame, keys: Iterable[str], sum_exprs: Sequence[Column]
    ) -> DataFrame:
        """Pre-aggregate by employee before dropping unknown employees, to avoid shuffling raw rows for that check.

        Department and grade are always part of the grain. A report's totals over them then share
        their first shuffle with its detail rows, so Spark scans the facts once for both.
        """
        if _UNCHECKED_EMPLOYEE_COLUMN not in df.columns:
            return df
        org_columns = {"department_name", "grade_name"}.intersection(df.columns)
        agg_df = df.groupBy(*sorted({*keys, "employee_id", *org_columns})).agg(
            *sum_exprs
        )
        return lookup_join(
            agg_df,
            self._employees.select("employee_id").distinct(),
            "employee_id",
            skewed=False,
        )

    def _may_lack_employees(self, fact: Fact) -> bool:
        return fact is not FACT_HEADCOUNT

    @cached_property
    def _roster(self) -> DataFrame:
        return get_current_employees(self._employees)

    @cached_property
    def _profiles(self) -> DataFrame:
        return self._roster.withColumns(employee_profile(self._settings.ages_on))

    @cached_property
    def _versions(self) -> DataFrame:
        version_key = concat_ws("@", "employee_id", "effective_start_date")
        return build_employee_versions(self._employees).withColumn(
            DIM_EMPLOYEE.key, version_key
        )

    def _fact_rows(
        self, fact: Fact, attributes: list[str], months: Sequence[date] | None
    ) -> DataFrame:
        if fact is FACT_HEADCOUNT:
            return _filter_by_months(
                self._snapshots(sorted(_PROFILE_COLUMNS.intersection(attributes))),
                months,
            )
        if fact is FACT_PAYROLL:
            events_df = payroll_events(self._extracts.payroll)
        else:
            events_df = attendance_events(self._extracts.attendance)
        events_df = events_df.where(col("event_date") >= MIN_EFFECTIVE_DATE)
        if months:
            # Extracts have no month column, but a date range predicate lets the scan skip row groups.
            events_df = events_df.where(
                col("event_date").between(min(months), last_day_of(max(months)))
            )
        return _filter_by_months(_select_fact_columns(events_df, fact), months)

    def _snapshots(self, profile_columns: list[str]) -> DataFrame:
        df = (self._profiles if profile_columns else self._roster).dropna(
            subset=["department", "job_grade"]
        )
        events_df = build_headcount_events(
            df, self._settings.first_snapshot_month, self._settings.snapshot_months
        )
        return _select_fact_columns(events_df, FACT_HEADCOUNT, profile_columns)

    def _with_attributes(
        self, df: DataFrame, fact: Fact, dimension: Dimension, attributes: list[str]
    ) -> DataFrame:
        """Join payroll and attendance even if no attributes are requested, to drop the rows a load would drop."""
        is_feed_fact = fact is not FACT_HEADCOUNT
        if dimension is DIM_DATE or not (attributes or is_feed_fact):
            return super()._with_attributes(df, fact, dimension, attributes)
        if dimension is not DIM_EMPLOYEE:
            dim_df = self.table(dimension)
        elif not attributes:
            dim_df = self._employees.select("employee_id").distinct()
        elif _PROFILE_COLUMNS.issuperset(attributes):
            dim_df = self._profiles
        else:
            versions_df = (
                self.table(DIM_EMPLOYEE)
                if _PROFILE_COLUMNS.intersection(attributes)
                else self._versions
            )
            versions_df = _with_computed_attributes(versions_df, DIM_EMPLOYEE)
            return asof_join(
                df,
                versions_df,
                "employee_id",
                "event_date",
                attributes,
                skewed=is_feed_fact,
            )
        return lookup_join(
            df, dim_df.select(dimension.natural_key, *attributes), dimension.natural_key
        )

    def _derive(self, table_spec: TableSpec) -> DataFrame:
        settings = self._settings
        if table_spec is DIM_DATE:
            calendar_df = build_calendar(
                self._extracts.spark,
                settings.calendar_start,
                settings.calendar_end,
                settings.fiscal_start_month,
            )
            return apply_holidays(calendar_df, self._extracts.holidays)
        if table_spec is DIM_EMPLOYEE:
            return backfill_employee_attributes(
                self._versions, self._roster, settings.ages_on
            )
        if table_spec in (DIM_DEPARTMENT, DIM_JOB_GRADE):
            build_dim = (
                department_members if table_spec is DIM_DEPARTMENT else grade_members
            )
            return materialize_if_large(build_dim(self._employees)).withColumn(
                table_spec.key, col(table_spec.natural_key)
            )
        fact_df = self.join(
            table_spec, [dimension.key for dimension in table_spec.dimensions]
        )
        return fact_df.select(
            *(name for name in table_spec.columns if name in fact_df.columns)
        )


def _with_computed_attributes(df: DataFrame, dimension: Dimension) -> DataFrame:
    expressions = COMPUTED_ATTRIBUTES.get(dimension, {})
    return df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in expressions.items())
    )


def _filter_by_months(df: DataFrame, months: Sequence[date] | None) -> DataFrame:
    return (
        df
        if months is None
        else df.where(col(MONTH_KEY).isin(sorted(map(key_of_month, months))))
    )


def _select_fact_columns(
    events_df: DataFrame, fact: Fact, extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Select the fact's columns and natural keys. Department and grade keys are also used as their names."""
    key_exprs = [
        "employee_id",
        "event_date",
        "department_id",
        "department_id AS department_name",
    ]
    if DIM_JOB_GRADE in fact.dimensions:
        key_exprs += ["job_grade_id", "job_grade_id AS grade_name"]
    return events_df.selectExpr(
        *key_exprs,
        *(name for name in fact.columns if name in events_df.columns),
        *extra_columns,
    )
