"""Label point-in-time employee snapshots with later outcomes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, max_by, when

from rostermart.functions.dates import in_years
from rostermart.functions.people import is_employed_on


def label_employee_exits(
    extracts: DataFrame, cutoff_date: date, year: int
) -> DataFrame:
    """Return employees as of `cutoff_date`, with `has_left` indicating whether they left in `year`.

    Employees whose termination was already known are excluded. Only `has_left` uses later extracts.
    """
    eligible_load_date = when(col("load_date") <= cutoff_date, col("load_date"))
    left_in_year = in_years("termination_date", year).eqNullSafe(True)
    return (
        extracts.withColumn("_known_then", eligible_load_date)
        .groupBy("employee_id")
        .agg(
            *(
                expr(f"max_by({name}, _known_then) AS {name}")
                for name in extracts.columns
                if name != "employee_id"
            ),
            max_by(left_in_year, "load_date").alias("has_left"),
        )
        .where((col("hire_date") <= cutoff_date) & col("termination_date").isNull())
    )


def value_as_of(column: str, as_of_date: date) -> Column:
    """Aggregate an employee's rows to the latest value loaded by `as_of_date`, or null if not employed then."""
    value = when(is_employed_on(as_of_date), col(column))
    return max_by(value, when(col("load_date") <= as_of_date, col("load_date")))
