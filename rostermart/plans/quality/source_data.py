"""Data quality checks on source data before it is loaded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    when,
)

from rostermart.functions.dates import in_calendar, month_start
from rostermart.functions.text import text_differs
from rostermart.operators.dimensions import EMPLOYEE_SCD2_CONFIG, conform_employees
from rostermart.operators.history import detect_changes, build_versions
from rostermart.operators.joins import asof_join, lookup_join, union_by_name
from rostermart.operators.latest import record_grouping_keys
from rostermart.operators.skew import (
    build_hot_key_predicate,
    repartition_by_keys,
    estimate_shuffle_partitions,
)
from rostermart.schemas import CSV_FEEDS
from rostermart.sources.csv_files import PARSE_OUTCOMES, parse_lines, read_lines
from rostermart.sources.extracts import Extracts

# Each predicate is true when an employee row violates the rule. A null result is not a violation.
EMPLOYEE_RULES = {
    "repeated_row": "copies > 1",
    "missing_department": "department IS NULL",
    "missing_grade": "job_grade IS NULL",
    "missing_hire_date": "hire_date IS NULL",
    "department_too_long": "length(department) > 20",
    "risk_out_of_range": "attrition_risk_score NOT BETWEEN 0 AND 100",
    "exit_before_hire": "termination_date < hire_date",
    "reason_without_exit": "exit_reason != '' AND termination_date IS NULL",
    "unknown_manager": "manager_id != '' AND is_known_manager IS NULL",
}
_RULE_COLUMNS = (
    "department",
    "job_grade",
    "hire_date",
    "termination_date",
    "exit_reason",
    "attrition_risk_score",
    "manager_id",
)


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each delivered CSV file by parse outcome: skipped, accepted or rejected (by reason)."""
    outcomes = union_by_name(
        parse_lines(read_lines(spark, data_dir, feed), feed)
        .select("file_name", "outcome")
        .withColumn("feed", lit(feed.label))
        for feed in CSV_FEEDS
    )
    return outcomes.groupBy("feed", "file_name").agg(
        count("*").alias("total_lines"),
        *(
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in PARSE_OUTCOMES
        ),
    )


def validate_employee_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validation rule violation in the employee extracts."""
    employees = Extracts(spark, data_dir).employees
    managers = employees.selectExpr(
        "employee_id AS manager_id", "true AS is_known_manager"
    ).distinct()
    violations = array_compact(
        array(
            *(when(expr(predicate), rule) for rule, predicate in EMPLOYEE_RULES.items())
        )
    )
    return (
        lookup_join(employees, managers, "manager_id", "left")
        .groupBy("employee_id", "load_date", "is_known_manager", *_RULE_COLUMNS)
        .agg(count("*").alias("copies"))
        .select("employee_id", "load_date", explode(violations).alias("rule_name"))
    )


def asof_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per feed and month that are sensitive to how they are joined to the employee history.

    `backdated_rows` would be dropped without backdating, `change_day_rows` would be duplicated with
    inclusive end dates, and `past_version_rows` would be misattributed by a join to current versions only.
    """
    extracts = Extracts(spark, data_dir)
    changes = detect_changes(
        None, conform_employees(extracts.employees), EMPLOYEE_SCD2_CONFIG
    )
    versions = build_versions(
        changes.withColumn("delivered_on", col("load_date")), EMPLOYEE_SCD2_CONFIG
    )
    records = _union_payroll_and_attendance(extracts)
    version_cols = [
        "delivered_on",
        "effective_start_date",
        "is_current",
        "department_id",
    ]
    return (
        asof_join(
            records.where(in_calendar("day")),
            versions,
            "employee_id",
            "day",
            version_cols,
        )
        .groupBy("feed", month_start("day").alias("month_start"))
        .agg(
            count("*").alias("matched_rows"),
            count_if(col("day") < col("delivered_on")).alias("backdated_rows"),
            count_if(col("day") == col("effective_start_date")).alias(
                "change_day_rows"
            ),
            count_if(~col("is_current")).alias("past_version_rows"),
            count_if(text_differs("department", "department_id")).alias(
                "other_department_rows"
            ),
        )
    )


def delivery_profile(
    spark: SparkSession, data_dir: str, late_after_days: int = 14
) -> DataFrame:
    """Count the duplicates, new records and corrections in each payroll and attendance delivery.

    Also counts new records that are undated or late-arriving. An upstream problem shows up as
    a delivery whose counts differ from those of adjacent deliveries.
    """
    is_new = col("load_date") == F.min("load_date").over(
        Window.partitionBy(*record_grouping_keys("record_id"), "feed")
    )
    return (
        _count_record_copies(_union_payroll_and_attendance(Extracts(spark, data_dir)))
        .withColumn("is_new", is_new)
        .groupBy("feed", "load_date")
        .agg(
            expr("sum(copies) AS delivered_rows"),
            expr("sum(copies - 1) AS repeated_rows"),
            expr("count_if(is_new) AS new_records"),
            expr("count_if(NOT is_new) AS corrections"),
            expr("count_if(is_new AND day IS NULL) AS undated_records"),
            count_if(
                col("is_new") & (datediff("load_date", "day") > late_after_days)
            ).alias("late_records"),
        )
    )


def _count_record_copies(records: DataFrame) -> DataFrame:
    """Return one row per record and delivery, with its `day` and its row count as `copies`.

    Nearly all rows are unique, so map-side aggregation would hold a whole input split in memory without
    reducing the shuffle. Only hot keys that could overload a task are aggregated before the shuffle.
    """

    def aggregate_copies(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("feed", "record_id", "load_date")
        return grouped.agg(F.max("day").alias("day"), F.sum("copies").alias("copies"))

    counts = records.selectExpr("feed", "record_id", "load_date", "day", "1L AS copies")
    num_partitions = estimate_shuffle_partitions(records)
    if (
        num_partitions > 1
        and (
            is_hot_key := build_hot_key_predicate(counts, ["record_id"], num_partitions)
        )
        is not None
    ):
        counts = counts.where(~is_hot_key).unionByName(
            aggregate_copies(counts.where(is_hot_key))
        )
    return aggregate_copies(repartition_by_keys(counts, ["record_id"], num_partitions))


def _union_payroll_and_attendance(extracts: Extracts) -> DataFrame:
    """Union the payroll and attendance rows using a common schema."""
    common_cols = ("employee_id", "department", "load_date")
    payroll = extracts.payroll.selectExpr(
        "'payroll' AS feed", "payroll_id AS record_id", "pay_date AS day", *common_cols
    )
    return payroll.union(
        extracts.attendance.selectExpr(
            "'attendance'", "attendance_id", "attendance_date", *common_cols
        )
    )
