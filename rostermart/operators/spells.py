"""Gaps-and-islands detection over daily records with missing dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    count,
    expr,
    row_number,
    shiftright,
    unix_date,
    when,
)


def find_spells(
    df: DataFrame, group_col: str, date_col: str, is_marked: Column
) -> DataFrame:
    """Return each maximal run of marked days, with its `start_date`, `end_date`, `days` and `spell_no`.

    A day is marked if any of its records satisfies `is_marked`. A day without records neither ends
    nor extends a run. Days are packed into 64-bit bitmaps, so the window sorts only a few rows per
    year of history, and only the marked days are unpacked.
    """
    day_mask = expr(f"shiftleft(1L, unix_date({date_col}) & 63)")
    bitmaps = (
        df.groupBy(group_col, shiftright(unix_date(date_col), 6).alias("block"))
        .agg(
            bit_or(day_mask).alias("recorded"),
            bit_or(when(is_marked, day_mask).otherwise(0)).alias("marked"),
        )
        .withColumn("breaks", expr("recorded & ~marked"))
    )
    window = Window.partitionBy(group_col)
    return (
        bitmaps.withColumn(
            "breaks_so_far", F.sum(bit_count("breaks")).over(window.orderBy("block"))
        )
        .where("marked != 0")
        .withColumn("place", expr("explode(sequence(0, 63))"))
        .where("bit_get(marked, place) = 1")
        # Days with the same number of preceding breaks belong to the same run.
        .selectExpr(
            group_col,
            "breaks_so_far - bit_count(shiftrightunsigned(breaks, place)) AS breaks_before",
            "date_from_unix_date(block * 64 + place) AS day",
        )
        .groupBy(group_col, "breaks_before")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            count("*").alias("days"),
        )
        .withColumn("spell_no", row_number().over(window.orderBy("start_date")))
        .drop("breaks_before")
    )
