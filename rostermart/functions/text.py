"""String comparisons for source data, where both null and the empty string mean a missing value."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif

from rostermart.functions.arithmetic import as_column


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace the empty string with null."""
    return nullif(as_column(text), lit(""))


def text_differs(left: Column | str, right: Column | str) -> Column:
    """Check whether two strings differ, including in case or whitespace. Null is treated as the empty string."""
    return null_to_empty(left) != null_to_empty(right)
