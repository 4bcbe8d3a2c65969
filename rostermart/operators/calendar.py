"""Build and validate the calendar dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_if, expr

from rostermart.functions.dates import date_key
from rostermart.schemas import CALENDAR_END, CALENDAR_START, HOLIDAY_FEED


def build_calendar(
    spark: SparkSession,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
    fiscal_start_month: int = 1,
) -> DataFrame:
    """Generate one row per day. Fiscal years are labelled by the calendar year in which they start."""
    if not 1 <= fiscal_start_month <= 12:
        raise ValueError(
            f"fiscal_start_month must be from 1 to 12, not {fiscal_start_month}"
        )
    fiscal_date_sql = f"add_months(full_date, {1 - fiscal_start_month})"
    return (
        spark.range(0, (end - start).days + 1, numPartitions=1)
        .selectExpr(f"date_add(DATE '{start}', CAST(id AS int)) AS full_date")
        .withColumn("date_sk", date_key("full_date"))
        .selectExpr(
            "date_sk",
            "full_date",
            "year(full_date) AS year",
            "quarter(full_date) AS quarter",
            "month(full_date) AS month",
            "date_format(full_date, 'MMMM') AS month_name",
            "date_format(full_date, 'EEEE') AS day_of_week",
            "weekday(full_date) >= 5 AS is_weekend",
            f"year({fiscal_date_sql}) AS fiscal_year",
            f"quarter({fiscal_date_sql}) AS fiscal_quarter",
            "weekofyear(full_date) AS week_number",
        )
    )


def apply_holidays(calendar_df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Set the holiday columns. Listed dates keep their flags, including nulls; other dates get false.

    Holidays are deduplicated by date before the broadcast join.
    """
    holiday_cols = ("is_holiday_us", "is_holiday_uk", "holiday_name")
    deduped_df = holidays_df.groupBy("holiday_date").agg(
        *(F.max(name).alias(name) for name in holiday_cols)
    )
    dates_df = calendar_df.drop("is_holiday", *holiday_cols)
    return dates_df.join(
        broadcast(deduped_df), expr("full_date = holiday_date"), "left"
    ).selectExpr(
        *dates_df.columns,
        "holiday_date IS NOT NULL AS is_holiday",
        "holiday_date IS NOT NULL AND is_holiday_us AS is_holiday_us",
        "holiday_date IS NOT NULL AND is_holiday_uk AS is_holiday_uk",
        "holiday_name",
    )


def overlay_holidays(calendar_df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Return the calendar's existing holidays with `holidays_df` upserted by date."""
    existing_df = calendar_df.where("is_holiday").withColumnRenamed(
        "full_date", "holiday_date"
    )
    unchanged_df = existing_df.join(
        holidays_df.select("holiday_date"), "holiday_date", "left_anti"
    )
    return holidays_df.select(*HOLIDAY_FEED.columns).union(
        unchanged_df.select(*HOLIDAY_FEED.columns)
    )


def count_holidays(calendar_df: DataFrame) -> DataFrame:
    """Return one row with the date count and the holiday counts, overall and by country."""
    return calendar_df.agg(
        count("*").alias("total_dates"),
        count_if("is_holiday").alias("total_holiday_flags"),
        count_if("is_holiday_us").alias("us_holidays"),
        count_if("is_holiday_uk").alias("uk_holidays"),
    )


def require_no_gaps(calendar_df: DataFrame) -> tuple[date, date]:
    """Return the first and last date. Raise if the calendar is empty or has gaps or duplicates."""
    row_count, distinct_count, min_date, max_date = (
        calendar_df.coalesce(1)
        .selectExpr(
            "count(*)", "count(DISTINCT full_date)", "min(full_date)", "max(full_date)"
        )
        .first()
    )
    expected_count = (max_date - min_date).days + 1 if min_date else None
    if not row_count == distinct_count == expected_count:
        raise ValueError(
            f"The calendar must hold each day once, but has {row_count} rows for {expected_count or 0} days"
        )
    return min_date, max_date
