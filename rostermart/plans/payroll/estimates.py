"""Approximate aggregates from mergeable sketches, for when an exact result isn't worth the shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
    year,
)

from rostermart.functions.dates import in_calendar, month_start
from rostermart.functions.records import gross_pay
from rostermart.operators.latest import get_current_payments
from rostermart.sources.extracts import Extracts
from rostermart.warehouse.store import Warehouse

# A HyperLogLog (HLL) sketch of 2**14 registers takes 8 KB and has a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of each percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
PERCENTILES = (10, 25, 50, 75, 90, 99)


def approx_distinct_employees(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store HLL sketches of paid employees by month and department, then cube them to estimate distinct counts."""
    group_cols = ["month_start", "department"]
    sketches = (
        Extracts(spark, data_dir)
        .payroll.where(
            in_calendar("pay_date")
            & expr("employee_id IS NOT NULL AND department IS NOT NULL")
        )
        .withColumn("month_start", month_start("pay_date"))
        # Hash the ID first, because the sketch would otherwise ignore empty strings.
        .withColumn("employee", xxhash64("employee_id"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("employee", SKETCH_BITS).alias("employees"),
        )
    )
    sketch_table = Warehouse(spark, warehouse_dir).open(
        "payroll_sketches", sketches.schema
    )
    sketch_table.overwrite(sketches)
    return (
        sketch_table.read()
        .cube(*group_cols)
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("employees")).alias("approx_employees"),
        )
    )


def approx_pay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate gross pay percentiles per year and grade, a more robust basis for salary bands than min and max."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    return (
        get_current_payments(Extracts(spark, data_dir).payroll)
        .where(in_calendar("pay_date"))
        .select(
            year("pay_date").alias("year"),
            "job_grade",
            gross_pay().cast("double").alias("gross"),
        )
        .dropna()
        .groupBy("year", "job_grade")
        .agg(
            count("*").alias("payment_count"),
            percentile_approx("gross", quantiles, PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .withColumns(
            {
                f"p{percentile}": col("estimates")[index]
                for index, percentile in enumerate(PERCENTILES)
            }
        )
        .drop("estimates")
    )
