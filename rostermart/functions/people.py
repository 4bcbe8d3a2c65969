"""Business rules for classifying employees."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, lit, replace, when

from rostermart.functions.arithmetic import as_column
from rostermart.functions.dates import completed_years

# Attrition categories in funnel order, mapped to their exit reasons.
EXIT_CATEGORIES = {
    "Voluntary": (
        "Resignation",
        "Better Opportunity",
        "Relocation",
        "Personal Reasons",
    ),
    "Involuntary": ("Performance", "Redundancy", "Mutual Agreement"),
    "Retirement": ("Retirement",),
    "Contract End": ("Contract End",),
}

# Age bands mapped to their exclusive upper bounds; the oldest band is unbounded.
AGE_BANDS = {"<25": 25, "25-34": 35, "35-44": 45, "45-54": 55, "55-64": 65, "65+": None}


def is_employed_on(as_of: Column | date) -> Column:
    """Check whether the employee is active on `as_of`. The hire date is inclusive, the termination date exclusive."""
    termination_date = col("termination_date")
    return (col("hire_date") <= as_of) & (
        termination_date.isNull() | (termination_date > as_of)
    )


def has_valid_employment_dates() -> Column:
    """Check that the hire date is set and the termination date, if any, does not precede it."""
    return coalesce("termination_date", "hire_date") >= col("hire_date")


def valid_risk_score(score: Column | str = "attrition_risk_score") -> Column:
    """Return the score if it is between 0 and 100, otherwise null."""
    score = as_column(score)
    return when(score.between(0, 100), score)


def grade_level(grade: Column | str) -> Column:
    """Remove every uppercase G from the grade and parse the rest as an integer; null if parsing fails."""
    level_text = replace(as_column(grade), lit("G"), lit(""))
    return when(level_text.rlike(r"\A *[+-]?[0-9]+ *\z"), level_text.try_cast("int"))


def parse_grade_level(grade: str) -> Column:
    """Return the level of a standard grade (G followed by one to three digits), or null for any other grade."""
    return when(col(grade).rlike(r"\AG[0-9]{1,3}\z"), grade_level(grade))


def attrition_category(
    reason: Column | str, categories: Mapping[str, Sequence[str]] = EXIT_CATEGORIES
) -> Column:
    """Map an exit reason to its attrition category, or to null if the reason is unmapped."""
    reason = as_column(reason)
    return coalesce(
        *(when(reason.isin(*reasons), name) for name, reasons in categories.items())
    )


def attrition_category_sort(
    category: Column | str, categories: Mapping[str, Sequence[str]] = EXIT_CATEGORIES
) -> Column:
    """Return the category's 1-based position in the funnel, or null for an unknown category."""
    position = array_position(lit(list(categories)), as_column(category))
    return when(position > 0, position.cast("int"))


def age_band(date_of_birth: Column | str, as_of: date) -> Column:
    """Return the age band based on completed years at `as_of`, or null if the birth date is missing."""
    age = completed_years(date_of_birth, as_of)
    return coalesce(
        *(
            when(age < upper_bound if upper_bound else age.isNotNull(), band)
            for band, upper_bound in AGE_BANDS.items()
        )
    )
