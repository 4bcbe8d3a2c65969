"""Period-over-period comparisons. Each wraps a measure in a new one named after the comparison.

Date slicers select the reported periods; prior-period data is read even if the slicers exclude it.
All comparisons of one measure in a report share a single scan of its facts.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from rostermart.functions.arithmetic import null_safe_subtract, safe_divide
from rostermart.measures.evaluation import Measure, evaluate_measures, alias_measure
from rostermart.measures.periods import (
    DateWindow,
    month_before,
    same_days,
    year_earlier,
)
from rostermart.measures.scope import Scope
from rostermart.operators.slicers import Slicers
from rostermart.star import Star

Comparison = Callable[[Measure], Measure]

# A missing prior value either makes the change null or is treated as zero.
MissingPrior = Literal["null", "zero"]

# Maps each grain to the date attribute that identifies its periods.
GRAINS = {
    "day": "full_date",
    "month": "month_start",
    "quarter": "quarter_start",
    "year": "year_start",
}


def current_period(measure: Measure) -> Measure:
    """Value of the measure in the current period."""
    return alias_measure("current_period", lambda scope: scope.over(same_days, measure))


def prior_period(measure: Measure) -> Measure:
    """Value of the measure in the same period of the prior year."""
    return alias_measure(
        "prior_period", lambda scope: scope.over(year_earlier, measure)
    )


def yoy_change(measure: Measure, missing_prior: MissingPrior = "null") -> Measure:
    """Year-over-year change. A missing current value is treated as 0."""
    return alias_measure(
        "yoy_change", lambda scope: _change(scope, measure, year_earlier, missing_prior)
    )


def yoy_change_pct(measure: Measure) -> Measure:
    """Year-over-year change as a fraction of the prior value."""
    return alias_measure(
        "yoy_change_pct", lambda scope: _relative_change(scope, measure, year_earlier)
    )


def prior_month(measure: Measure) -> Measure:
    """Value of the measure in the calendar month before the period, with no fallback to earlier months."""
    return alias_measure("prior_month", lambda scope: scope.over(month_before, measure))


def mom_change(measure: Measure, missing_prior: MissingPrior = "null") -> Measure:
    """Month-over-month change. A missing current value is treated as 0."""
    return alias_measure(
        "mom_change", lambda scope: _change(scope, measure, month_before, missing_prior)
    )


def mom_change_pct(measure: Measure) -> Measure:
    """Month-over-month change as a fraction of the prior value."""
    return alias_measure(
        "mom_change_pct", lambda scope: _relative_change(scope, measure, month_before)
    )


YEAR_OVER_YEAR = (current_period, prior_period, yoy_change, yoy_change_pct)
MONTH_OVER_MONTH = (current_period, prior_month, mom_change, mom_change_pct)
ALL_COMPARISONS = YEAR_OVER_YEAR + MONTH_OVER_MONTH[1:]


def compare_periods(
    star: Star,
    measure: Measure,
    comparisons: Sequence[Comparison] = ALL_COMPARISONS,
    grain: str = "month",
    by: Sequence[str] = (),
    where: Slicers | None = None,
    *,
    keep_blank: bool = False,
) -> DataFrame:
    """Evaluate several comparisons of one measure, grouped by the time grain and the `by` attributes."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {list(GRAINS)}, not {grain!r}")
    comparison_measures = [comparison(measure) for comparison in comparisons]
    return evaluate_measures(
        star, comparison_measures, [GRAINS[grain], *by], where, keep_blank=keep_blank
    )


def _change(
    scope: Scope, measure: Measure, window: DateWindow, missing_prior: MissingPrior
) -> Column:
    if missing_prior not in ("null", "zero"):
        raise ValueError(
            f"missing_prior must be 'null' or 'zero', not {missing_prior!r}"
        )
    current = scope.over(same_days, measure)
    prior = scope.over(window, measure)
    change = null_safe_subtract(current, prior)
    return change if missing_prior == "zero" else when(prior.isNotNull(), change)


def _relative_change(scope: Scope, measure: Measure, window: DateWindow) -> Column:
    return safe_divide(
        _change(scope, measure, window, "null"), scope.over(window, measure)
    )
