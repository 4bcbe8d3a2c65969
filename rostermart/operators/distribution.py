"""Shares, histograms, running totals and exact quantiles that avoid sorting a whole group in one task."""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    when,
)

from rostermart.functions.arithmetic import safe_divide
from rostermart.operators.skew import materialize_if_large


def group_total(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> Column:
    """Sum `value_col` of an aggregated DataFrame per group, or over all rows if `group_cols` is empty."""
    if group_cols:
        return F.sum(value_col).over(Window.partitionBy(*group_cols))
    return df.agg(F.sum(value_col)).scalar()


def percent_of_total(
    df: DataFrame, value_col: str, output_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each row's share of the total, as a fraction. Intended for sums and counts, not rates."""
    return df.withColumn(
        output_col, safe_divide(value_col, group_total(df, value_col, group_cols))
    )


def rank_by(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Rank rows by `count_col` descending. Ties share a rank and leave gaps, as in SQL `RANK`.

    Only the distinct counts are sorted globally. Counts that sum to n have fewer than
    sqrt(2n) + 1 distinct values, regardless of the number of rows.
    """
    preceding_window = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ties_df = df.groupBy(count_col).agg(count("*").alias("_ties"))
    ranks_df = ties_df.select(
        count_col,
        (coalesce(F.sum("_ties").over(preceding_window), lit(0)) + 1)
        .cast("int")
        .alias(output_col),
    )
    return df.join(ranks_df, count_col).select(*df.columns, output_col)


def histogram(
    df: DataFrame,
    value_col: str,
    low: int | Decimal,
    high: int | Decimal,
    num_bins: int,
    closed: bool = False,
) -> DataFrame:
    """Count non-null values in equal-width bins, including empty bins.

    Bins include their lower bound. If `closed`, the last bin also includes `high`.
    Bin 0 is the underflow bin (below `low`) and bin `num_bins` + 1 is the overflow bin.
    """
    if num_bins < 1 or high <= low:
        raise ValueError("A histogram needs at least one bin, and low below high")
    low, span = lit(Decimal(low)), lit(Decimal(high - low))
    bin_index = floor((col(value_col) - low) * num_bins / span) + 1
    if closed:
        bin_index = when(col(value_col) == high, num_bins).otherwise(bin_index)
    binned_df = df.where(col(value_col).isNotNull()).select(
        greatest(lit(0), least(bin_index, lit(num_bins + 1)))
        .cast("int")
        .alias("bin_no"),
        lit(1).alias("rows"),
    )
    all_bins_df = df.sparkSession.range(0, num_bins + 2, numPartitions=1).selectExpr(
        "int(id) AS bin_no", "0 AS rows"
    )
    bin_no = col("bin_no")
    return (
        binned_df.unionByName(all_bins_df)
        .groupBy("bin_no")
        .agg(F.sum("rows").alias("row_count"))
        .select(
            "bin_no",
            when(bin_no > 0, low + (bin_no - 1) * span / num_bins).alias("lower_bound"),
            when(bin_no <= num_bins, low + bin_no * span / num_bins).alias(
                "upper_bound"
            ),
            "row_count",
        )
    )


def add_preceding_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    agg_func: Callable[[str], Column] = F.sum,
    merge_func: Callable[[Column, Column], Column] = add,
    block_width: int = 1000,
) -> DataFrame:
    """Add a running aggregate of `value_col` over the group's rows with a lower `order_col`; null if none.

    `order_col` must be numeric and unique per group, and `group_cols` non-null. Groups are split into
    blocks of `block_width`; each is aggregated separately, then merged with the preceding blocks' result.
    """

    def preceding_window(partition_cols: Sequence[str], sort_col: str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    block_keys = [*group_cols, "_block"]
    blocks_df = df.withColumn("_block", floor(col(order_col) / block_width))
    block_prefix_df = (
        blocks_df.groupBy(*block_keys)
        .agg(agg_func(value_col).alias("_whole"))
        .select(
            *block_keys,
            agg_func("_whole")
            .over(preceding_window(group_cols, "_block"))
            .alias("_carried")
        )
    )
    in_block_agg = agg_func(value_col).over(preceding_window(block_keys, order_col))
    return (
        blocks_df.join(block_prefix_df, block_keys)
        .withColumn(
            output_col,
            coalesce(
                merge_func(col("_carried"), in_block_agg), in_block_agg, "_carried"
            ),
        )
        .drop("_block", "_carried")
    )


def cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute `rows_below`, `rows_up_to` and `rows_in_group` for each distinct value in a group."""
    counts_df = materialize_if_large(
        df.dropna(subset=[*group_cols, value_col])
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("equal"))
    )
    group_sizes_df = counts_df.groupBy(*group_cols).agg(
        F.sum("equal").alias("rows_in_group")
    )
    return (
        add_preceding_aggregate(counts_df, group_cols, value_col, "equal", "below")
        .selectExpr(
            *group_cols,
            value_col,
            "coalesce(below, 0) AS rows_below",
            "coalesce(below, 0) + equal AS rows_up_to"
        )
        .join(group_sizes_df, list(group_cols))
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Compute nearest-rank quantiles per group: the value at position ceil(probability * `rows_in_group`)."""

    def quantile(probability: Fraction) -> Column:
        meets_rank = (
            col("rows_up_to") * probability.denominator
            >= col("rows_in_group") * probability.numerator
        )
        return F.min(when(meets_rank, col(value_col)))

    return (
        cumulative_counts(df, group_cols, value_col)
        .groupBy(*group_cols, "rows_in_group")
        .agg(
            *(
                quantile(probability).alias(name)
                for name, probability in probabilities.items()
            )
        )
    )


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's exact `median`, averaging the two middle values if `rows_in_group` is even."""
    return (
        cumulative_counts(df, group_cols, value_col)
        .where("2 * rows_below <= rows_in_group AND 2 * rows_up_to >= rows_in_group")
        .groupBy(*group_cols, "rows_in_group")
        .agg(avg(value_col).alias("median"))
    )
