"""Defining measures and turning them into report tables."""

from collections.abc import Collection, Sequence
from functools import update_wrapper

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from rostermart.measures.scope import Formula, Scope
from rostermart.operators.joins import union_by_name
from rostermart.operators.slicers import Slicers
from rostermart.schemas import Dimension, Fact
from rostermart.star import Star

# A measure is a function from a Scope to a Column. Its name becomes the result's column.
Measure = Formula


def alias_measure(name: str, measure: Measure) -> Measure:
    """The same measure under another column name."""

    def renamed(scope: Scope) -> Column:
        return scope.value(measure)

    update_wrapper(renamed, measure)
    renamed.__name__ = name
    return renamed


def sum_measure(
    name: str, fact: Fact, amount: Column | str, needs: Sequence[str] = ()
) -> Measure:
    """A measure that adds up an amount over a fact; `needs` are the attributes that it reads."""
    return alias_measure(name, lambda scope: scope.total(fact, amount, needs))


def aggregate_measure(
    name: str,
    table: Fact | Dimension,
    expression: Column | str,
    needs: Sequence[str] = (),
) -> Measure:
    """A measure that is any one aggregate over a table. A sum is cheaper as a `sum_measure`."""
    return alias_measure(name, lambda scope: scope.aggregate(table, expression, needs))


def evaluate_measures(
    star: Star,
    measures: Sequence[Measure],
    by: Sequence[str] = (),
    where: Slicers | None = None,
    *,
    keep_blank: bool = False,
    identity: str = "employee_sk",
) -> DataFrame:
    """Compute any measures, from any of the facts, per group of dimension attributes.

    `where` maps an attribute to a value, a collection of values or a predicate. Groups whose
    measures are all null are left out, unless `keep_blank` asks for every group that has facts.
    People are counted by version, so a transfer counts twice in a long period;
    `identity="employee_id"` counts each person once.
    """
    by_name = {measure.__name__: measure for measure in measures}
    if not measures or len({*by, *by_name}) != len(by) + len(measures):
        raise ValueError(
            "A report needs at least one measure, and a different name for each column"
        )
    rows, keys = Scope.of(star, by, where or {}, identity).evaluate(by_name)
    if unreached := [name for name in by if name not in keys]:
        raise ValueError(f"None of {list(by_name)} can be grouped by {unreached}")
    rows = rows.select(*by, *by_name)
    return rows if keep_blank else rows.dropna(how="all", subset=list(by_name))


def measure_totals(
    star: Star,
    measures: Sequence[Measure],
    by: Sequence[str],
    where: Slicers | None = None,
    *,
    totals: Sequence[Sequence[str]] = ((),),
    hide: Collection[Measure] = (),
    keep_blank: bool = False,
    identity: str = "employee_sk",
) -> DataFrame:
    """The report with total rows, one set for each coarser grouping in `totals`.

    Totals are computed from the facts again, because distinct counts and means don't add up.
    They have `is_total` true, and null for the totalled attributes and the measures in `hide`.
    """
    if any(not set(level) < set(by) for level in totals):
        raise ValueError(
            "A total must be grouped by some, but not all, of the report's attributes"
        )

    def level_rows(level: Sequence[str], shown: Sequence[Measure]) -> DataFrame:
        rows = evaluate_measures(
            star, shown, level, where, keep_blank=keep_blank, identity=identity
        )
        return rows.select(lit(len(level) < len(by)).alias("is_total"), "*")

    on_totals = [measure for measure in measures if measure not in hide]
    return union_by_name(
        [level_rows(by, measures), *(level_rows(level, on_totals) for level in totals)]
    )
