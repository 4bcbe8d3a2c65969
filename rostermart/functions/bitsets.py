"""Bitsets of small integers, stored as arrays of 64-bit words.

Unlike `collect_set`, they use a fixed-size aggregation buffer, which Spark updates in generated code.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bit_get, expr, get, shiftright


def bit_set(index_expr: str, size: int) -> Column:
    """Aggregate the values of `index_expr` into a bitset. Values must be in the range [0, `size`)."""
    mask = f"shiftleft(1L, int({index_expr} % 64))"
    words = (
        f"bit_or(if({index_expr} DIV 64 = {word_index}, {mask}, 0))"
        for word_index in range(size // 64 + 1)
    )
    return expr(f"array({', '.join(words)})")


def has_bit(bitset_col: str, index: Column) -> Column:
    """Check whether bit `index` is set in a `bit_set` column."""
    return bit_get(get(bitset_col, shiftright(index, 6)), index % 64) == 1
