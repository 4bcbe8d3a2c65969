"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    size,
    struct,
)

from rostermart.functions.names import unique_column_name

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words, returning an empty array for null."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return size(split_words(text)).cast("long")


def has_word(text: Column) -> Column:
    return text.rlike(WORD_PATTERN.removesuffix("+"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    A plain expression inside a higher-order function is re-evaluated for every element,
    which takes quadratic time on the words of a long text.
    """
    return F.transform(array(value), body)[0]


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing columns with the same names.

    The struct goes through a generator (`explode`), so a later filter on its fields can't be
    pushed down and cause it to be evaluated twice.
    """
    temp_col = unique_column_name(df, "record")
    df = df.select("*", explode(array(struct_col)).alias(temp_col))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def apply_with_passthrough(
    df: DataFrame, input_cols: list[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to `input_cols` only, and return exactly the columns of `df`.

    The remaining columns are passed through in a struct so the transform's output can't overwrite them.
    """
    packed_col = unique_column_name(df, "others")
    passthrough_cols = (
        col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name not in input_cols
    )
    result = transform(
        df.select(*input_cols, struct(*passthrough_cols).alias(packed_col))
    )
    return result.select(
        *(
            name if name in input_cols else col(packed_col)[name].alias(name)
            for name in df.columns
        )
    )
