"""Registry of built-in measures and comparisons for lookup by name."""

from inspect import getmembers, isfunction

from rostermart.measures import attendance, headcount, pay
from rostermart.measures.comparisons import ALL_COMPARISONS
from rostermart.measures.evaluation import Measure, alias_measure

MEASURES = {
    name: function
    for module in (headcount, pay, attendance)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
COMPARISONS = {comparison.__name__: comparison for comparison in ALL_COMPARISONS}


def find_measure(name: str) -> Measure:
    """Look up a measure by name. A suffix, as in `total_net_pay.yoy_change`, applies a time comparison."""
    measure, _, comparison = name.partition(".")
    if measure not in MEASURES:
        raise ValueError(f"Unknown measure {measure!r}; there are {sorted(MEASURES)}")
    if not comparison:
        return MEASURES[measure]
    if comparison not in COMPARISONS:
        raise ValueError(
            f"Unknown comparison {comparison!r}; there are {list(COMPARISONS)}"
        )
    return alias_measure(
        f"{measure}_{comparison}", COMPARISONS[comparison](MEASURES[measure])
    )
