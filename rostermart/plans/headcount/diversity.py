"""Workforce demographics reports. `data_dir` may be an extracts directory or a warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from rostermart.measures.evaluation import Measure, evaluate_measures
from rostermart.measures.headcount import active_headcount, headcount_signed
from rostermart.operators.distribution import percent_of_total
from rostermart.settings import REPORT_DATE, Settings
from rostermart.warehouse.store import open_star


def population_pyramid(
    spark: SparkSession, data_dir: str, month: date = REPORT_DATE
) -> DataFrame:
    """Return active and signed headcount by age band and gender at the end of `month`."""
    return evaluate_measures(
        open_star(
            spark, data_dir, Settings(first_snapshot_month=month, snapshot_months=1)
        ),
        [active_headcount, headcount_signed],
        ["age_band", "gender"],
        {"month_start": month.replace(day=1)},
    )


def diversity_breakdown(
    spark: SparkSession,
    data_dir: str,
    attributes: tuple[str, ...] = ("gender", "ethnicity"),
) -> DataFrame:
    """Break down each grade's month-end headcount by each of `attributes`, as counts and shares."""
    headcounts = evaluate_measures(
        open_star(spark, data_dir),
        [active_headcount],
        ["full_date", "grade_name", *attributes],
    )
    group_cols = ["snapshot_date", "grade_name"]
    # Each employee is in only one group per snapshot date, so headcount is additive across groups.
    attribute_counts = (
        headcounts.withColumnRenamed("full_date", "snapshot_date")
        .unpivot(
            [*group_cols, "active_headcount"],
            list(attributes),
            "attribute_name",
            "attribute_value",
        )
        .groupBy(*group_cols, "attribute_name", "attribute_value")
        .agg(F.sum("active_headcount").alias("active_headcount"))
    )
    return percent_of_total(
        attribute_counts,
        "active_headcount",
        "share_of_grade",
        [*group_cols, "attribute_name"],
    )


def region_ranking(
    spark: SparkSession, data_dir: str, measure: Measure = active_headcount
) -> DataFrame:
    """Rank regions by a measure each month, using each employee's point-in-time location."""
    regions = evaluate_measures(
        open_star(spark, data_dir), [measure], ["month_end", "location"]
    )
    rank = F.rank().over(
        Window.partitionBy("month_end").orderBy(desc(measure.__name__))
    )
    return regions.withColumn("region_rank", rank).withColumnRenamed(
        "month_end", "snapshot_date"
    )
