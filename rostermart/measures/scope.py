"""Evaluate measures for a given grouping and set of slicers.

A measure's formula registers the aggregates it needs with its `Scope` and combines the returned
columns. The scope aggregates each table once and joins the results on their grouping keys, so
fact tables are always aggregated first and never joined to each other directly.

Slicers and groupings propagate only from a dimension to the facts that reference it: a grade
slicer does not filter attendance, and date filters do not apply to employee dimension measures.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, least, lit

from rostermart.functions.arithmetic import null_if_zero
from rostermart.measures.periods import EACH_DAY, DateWindow, Periods, stack_windows
from rostermart.measures.results import Result, join_results
from rostermart.operators.slicers import Slicers, apply_slicers, select_slicers
from rostermart.schemas import DIM_DATE, Dimension, Fact
from rostermart.star import (
    EMPLOYEE_KEY_COLUMNS,
    Star,
    select_dimension_attributes,
    get_dimension_for_attribute,
)

Formula = Callable[["Scope"], Column]
Reducer = Callable[[str], Column]


class _AggregateRequest(NamedTuple):
    """An expression and its required attributes. `once_per` is the employee key for a distinct count."""

    expression: Column
    needs: Sequence[str]
    once_per: str | None = None


def _requests_field():
    return field(default_factory=lambda: defaultdict(dict), init=False)


@dataclass
class Scope:
    """Evaluation context for one grouping and set of slicers. Date attributes are stored in `periods`.

    `identity` determines whether employees are counted by SCD2 version or by employee id.
    """

    star: Star
    by: tuple[str, ...]
    where: Slicers
    periods: Periods | None
    identity: str
    _values: dict[Formula, Column] = field(default_factory=dict, init=False)
    _numbers: Iterator[int] = field(default_factory=count, init=False)
    _sums: dict[Fact, dict[str, _AggregateRequest]] = _requests_field()
    _aggregates: dict[Fact | Dimension, dict[str, _AggregateRequest]] = (
        _requests_field()
    )
    _reductions: dict[str, dict[str, tuple[Formula, Reducer]]] = _requests_field()
    _unsliced: dict[str, dict[str, Formula]] = _requests_field()
    _windows: dict[Formula, dict[DateWindow, str]] = _requests_field()

    @classmethod
    def of(
        cls, star: Star, group_by: Sequence[str], slicers: Slicers, identity: str
    ) -> Scope:
        """Create a report's scope. Without a date attribute, facts outside the calendar are included."""
        if identity not in EMPLOYEE_KEY_COLUMNS:
            raise ValueError(
                f"identity must be one of {EMPLOYEE_KEY_COLUMNS}, not {identity!r}"
            )
        date_attrs = select_dimension_attributes(DIM_DATE, [*group_by, *slicers])
        periods = (
            Periods.of(
                star,
                select_dimension_attributes(DIM_DATE, group_by),
                select_slicers(slicers, date_attrs),
            )
            if date_attrs
            else None
        )
        return cls(
            star,
            _exclude_names(group_by, *date_attrs),
            select_slicers(slicers, _exclude_names(slicers, *date_attrs)),
            periods,
            identity,
        )

    @property
    def within_month(self) -> bool:
        """Whether every group falls within one month, and therefore one headcount snapshot."""
        return self.periods is not None and self.periods.within_month

    def value(self, measure: Formula) -> Column:
        """Return a measure's column in this scope, memoized so that it is computed only once."""
        if measure not in self._values:
            self._values[measure] = measure(self)
        return self._values[measure]

    def total(
        self, fact: Fact, amount: Column | str, required_attrs: Sequence[str] = ()
    ) -> Column:
        """Sum `amount` over the fact's rows. `required_attrs` lists the attributes it references.

        Overlapping periods are pre-aggregated by day to avoid fanning out the fact rows.
        """
        if self.periods and self.periods.may_overlap:
            return self.across(
                "full_date",
                lambda day_scope: day_scope.total(fact, amount, required_attrs),
                F.sum,
            )
        return self._ask(
            self._sums[fact],
            _AggregateRequest(_parse_expression(amount), required_attrs),
        )

    def people(
        self, fact: Fact, condition: str = "true", identity: str | None = None
    ) -> Column:
        """Count distinct employees with a fact row matching a SQL condition; null if there are none."""
        identity = identity or self.identity
        request = _AggregateRequest(
            expr(f"if({condition}, 1, 0)"),
            self.star.identity_columns[identity],
            identity,
        )
        return null_if_zero(self._ask(self._sums[fact], request))

    def aggregate(
        self,
        table: Fact | Dimension,
        expression: Column | str,
        required_attrs: Sequence[str] = (),
    ) -> Column:
        """Apply an arbitrary aggregate to a table. `required_attrs` lists the attributes it references."""
        return self._ask(
            self._aggregates[table],
            _AggregateRequest(_parse_expression(expression), required_attrs),
        )

    def across(
        self, attribute: str, measure: Formula, reducer: Reducer = avg
    ) -> Column:
        """Evaluate the measure per attribute value and aggregate with `reducer`, ignoring nulls."""
        if (
            get_dimension_for_attribute(attribute) is DIM_DATE
            and attribute != "full_date"
        ):
            raise ValueError(
                "Of the date attributes, only full_date can be reduced across"
            )
        if attribute in self.by and reducer is avg:
            return self.value(measure)
        return self._ask(self._reductions[attribute], (measure, reducer))

    def ignoring(self, attribute: str, measure: Formula) -> Column:
        """Evaluate the measure with a non-date attribute removed from the grouping and slicers."""
        if get_dimension_for_attribute(attribute) is DIM_DATE:
            raise ValueError("Use a date window to look beyond a period")
        if attribute not in (*self.by, *self.where):
            return self.value(measure)
        return self._ask(self._unsliced[attribute], measure)

    def over(self, window: DateWindow, measure: Formula) -> Column:
        """Evaluate the measure over the dates that `window` maps each period to."""
        return col(self._windows[measure].setdefault(window, self._new_name()))

    def only_value(self, attribute: str) -> Column:
        """Return a non-date attribute's value if exactly one is in scope, otherwise null."""
        if attribute in self.by:
            return col(attribute)
        has_single_value = (
            f"count({attribute}) = count(*) AND min({attribute}) = max({attribute})"
        )
        return self.aggregate(
            get_dimension_for_attribute(attribute),
            f"if({has_single_value}, min({attribute}), NULL)",
        )

    def evaluate(self, measures: Mapping[str, Formula]) -> Result:
        """Return one row per group with one column per measure. Call only once per scope."""
        columns = [
            self.value(measure).alias(name) for name, measure in measures.items()
        ]
        measures_by_windows = defaultdict(list)
        for measure, windows in self._windows.items():
            measures_by_windows[tuple(windows)].append(measure)
        df, keys = join_results(
            [self._summed(*request) for request in self._sums.items()]
            + [self._aggregated(*request) for request in self._aggregates.items()]
            + [self._reduced(*request) for request in self._reductions.items()]
            + [
                self._without(attribute).evaluate(requests)
                for attribute, requests in self._unsliced.items()
            ]
            + [self._windowed(*request) for request in measures_by_windows.items()]
        )
        return Result(df.select(*keys, *columns), keys)

    def _new_name(self) -> str:
        return f"_value_{next(self._numbers)}"

    def _ask(self, requests: dict, request: object) -> Column:
        """Register a request and return the placeholder column that `evaluate` will populate."""
        name = self._new_name()
        requests[name] = request
        return col(name)

    def _dated(self) -> Periods:
        return self.periods or Periods.of(self.star, [], {})

    def _without(self, attribute: str) -> Scope:
        slicers = select_slicers(self.where, _exclude_names(self.where, attribute))
        return replace(self, by=_exclude_names(self.by, attribute), where=slicers)

    def _rows_of(
        self,
        table: Fact | Dimension,
        requests: Iterable[_AggregateRequest],
        for_sums: bool = False,
    ) -> Result:
        """Return a table's filtered, unaggregated rows and the grouping keys that apply to it."""
        is_fact = isinstance(table, Fact)
        dimensions = table.dimensions if is_fact else (table,)
        keys = tuple(
            name for name in self.by if get_dimension_for_attribute(name) in dimensions
        )
        slicers = select_slicers(
            self.where,
            (
                name
                for name in self.where
                if get_dimension_for_attribute(name) in dimensions
            ),
        )
        periods = self.periods if DIM_DATE in dimensions else None
        if is_fact:
            required_attrs = [name for request in requests for name in request.needs]
            df = self.star.join(
                table,
                [*keys, *required_attrs],
                slicers,
                periods and periods.months,
                for_sums,
            )
        else:
            df = apply_slicers(self.star.dimension(table), slicers)
        return (
            Result(periods.assign(df), periods.keys + keys)
            if periods
            else Result(df, keys)
        )

    def _summed(self, fact: Fact, requests: Mapping[str, _AggregateRequest]) -> Result:
        """Sum by version, then by employee, then by group, skipping levels that no request needs.

        Distinct employee counts are capped at 1 at the grain of their identity key. This avoids
        the row expansion caused by multiple distinct counts in a single aggregation.
        """
        df, keys = self._rows_of(fact, requests.values(), for_sums=True)
        df = df.withColumns(
            {name: request.expression for name, request in requests.items()}
        )
        sum_exprs = [F.sum(name).alias(name) for name in requests]
        count_requests = {
            name: request for name, request in requests.items() if request.once_per
        }
        identity_cols = [
            column for request in count_requests.values() for column in request.needs
        ]
        df = self.star.partial_sums(df, [*keys, *identity_cols], sum_exprs)
        for identity in EMPLOYEE_KEY_COLUMNS:
            if capped_cols := [
                name
                for name, request in count_requests.items()
                if request.once_per == identity
            ]:
                grain = dict.fromkeys(
                    [
                        *keys,
                        *(
                            column
                            for request in count_requests.values()
                            for column in request.needs
                        ),
                    ]
                )
                df = (
                    df.groupBy(*grain)
                    .agg(*sum_exprs)
                    .withColumns({name: least(name, lit(1)) for name in capped_cols})
                )
                count_requests = {
                    name: count_requests[name]
                    for name in _exclude_names(count_requests, *capped_cols)
                }
        return Result(df.groupBy(*keys).agg(*sum_exprs), keys)

    def _aggregated(
        self, table: Fact | Dimension, requests: Mapping[str, _AggregateRequest]
    ) -> Result:
        df, keys = self._rows_of(table, requests.values())
        agg_exprs = [
            request.expression.alias(name) for name, request in requests.items()
        ]
        return Result(df.groupBy(*keys).agg(*agg_exprs), keys)

    def _reduced(
        self, attribute: str, requests: Mapping[str, tuple[Formula, Reducer]]
    ) -> Result:
        measures = {name: measure for name, (measure, _) in requests.items()}
        if attribute == "full_date":
            df, keys = self._day_by_day(measures)
        else:
            df, keys = replace(
                self, by=(*_exclude_names(self.by, attribute), attribute)
            ).evaluate(measures)
            keys = keys if attribute in self.by else _exclude_names(keys, attribute)
        agg_exprs = [
            reducer(name).alias(name) for name, (_, reducer) in requests.items()
        ]
        return Result(df.groupBy(*keys).agg(*agg_exprs), keys)

    def _day_by_day(self, measures: Mapping[str, Formula]) -> Result:
        """Return one row per period and day. Each day is computed once, even if periods overlap."""
        periods = self._dated()
        df, keys = replace(self, periods=periods.day_by_day()).evaluate(measures)
        if EACH_DAY not in keys:
            return Result(df, keys)
        return Result(
            periods.assign(df, EACH_DAY), periods.keys + _exclude_names(keys, EACH_DAY)
        )

    def _windowed(
        self, windows: Sequence[DateWindow], measures: Sequence[Formula]
    ) -> Result:
        """Evaluate the measures once over all windows, then pivot the windows into columns."""
        periods = self._dated()
        window_col = f"_window_{len(periods.keys)}"
        measures_by_alias = {
            self._windows[measure][windows[0]]: measure for measure in measures
        }
        df, keys = replace(
            self, periods=stack_windows(periods, windows, window_col)
        ).evaluate(measures_by_alias)
        if len(windows) == 1:
            return Result(df.drop(window_col), _exclude_names(keys, window_col))
        agg_exprs = []
        for name, measure in measures_by_alias.items():
            for index, window in enumerate(windows):
                value_sql = (
                    f"if({window_col} = {index}, {name}, NULL)"
                    if window_col in keys
                    else name
                )
                agg_exprs.append(
                    expr(f"max({value_sql}) AS {self._windows[measure][window]}")
                )
        return Result(
            df.groupBy(*_exclude_names(keys, window_col)).agg(*agg_exprs),
            _exclude_names(keys, window_col),
        )


def _parse_expression(expression: Column | str) -> Column:
    return expr(expression) if isinstance(expression, str) else expression


def _exclude_names(names: Iterable[str], *excluded: str) -> tuple[str, ...]:
    return tuple(name for name in names if name not in excluded)
