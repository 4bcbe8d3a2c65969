"""Reports on the attrition risk score provided by the source system."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    when,
)

from rostermart.functions.arithmetic import safe_divide
from rostermart.functions.dates import (
    date_array,
    in_years,
    key_of_month,
    month_ends,
    month_ends_of_years,
)
from rostermart.functions.people import is_employed_on, valid_risk_score
from rostermart.functions.records import ABSENT, gross_pay, has_attendance_code
from rostermart.operators.joins import lookup_join, union_by_name
from rostermart.operators.latest import (
    top_n_per_group,
    get_latest_records,
    get_active_employees,
)
from rostermart.operators.outcomes import label_employee_exits
from rostermart.plans.loading.deliveries import get_or_build_csv_warehouse
from rostermart.schemas import (
    DIM_EMPLOYEE,
    FACT_ATTENDANCE,
    FACT_HEADCOUNT,
    FACT_PAYROLL,
    MONEY_TOTAL,
    MONTH_KEY,
)
from rostermart.session import run_concurrently
from rostermart.settings import DELIVERY_MONTH, REPORT_YEAR, Settings
from rostermart.sources.extracts import Extracts
from rostermart.sources.scratch import materialize
from rostermart.star import Star
from rostermart.warehouse.store import is_warehouse, open_roster


def attrition_risk_profile(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each employee's risk score, salary and average tenure across the year's snapshots."""
    profile_cols = (
        "employee_id",
        "department",
        "job_grade",
        "attrition_risk_score",
        "base_salary",
    )
    snapshot_date = col("month_end")
    has_snapshot = expr(
        "department IS NOT NULL AND job_grade IS NOT NULL AND hire_date <= month_end"
    )
    return (
        open_roster(spark, data_dir)
        .withColumnRenamed("base_salary_usd", "base_salary")
        .withColumn("month_end", explode(date_array(month_ends_of_years(year, year))))
        .groupBy(*profile_cols)
        .agg(
            avg(when(has_snapshot, datediff(snapshot_date, "hire_date"))).alias(
                "avg_tenure_days"
            ),
            count_if(has_snapshot & is_employed_on(snapshot_date)).alias(
                "active_months"
            ),
        )
    )


def high_risk_drillthrough(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    per_department: int = 20,
) -> DataFrame:
    """Return the highest-risk employees per department, with their gross pay and absences for the year."""
    extracts = Extracts(spark, data_dir)
    scored_employees = get_active_employees(
        extracts.employees, date(year, 12, 31)
    ).where(col("department").isNotNull() & valid_risk_score().isNotNull())
    risk_order = [desc("attrition_risk_score"), asc("employee_id")]
    high_risk = materialize(
        top_n_per_group(
            scored_employees, ["department"], risk_order, per_department, "risk_rank"
        ).selectExpr(
            "department",
            "risk_rank",
            "employee_id",
            "attrition_risk_score",
            "base_salary_usd AS base_salary",
        ),
        "listed",
    )
    is_absence = has_attendance_code(ABSENT) & in_years("attendance_date", year)
    payments, absences = run_concurrently(
        spark,
        lambda: _get_current_records_for_employees(
            high_risk, extracts.payroll, "payroll_id", in_years("pay_date", year)
        ),
        lambda: _get_current_records_for_employees(
            high_risk, extracts.attendance, "attendance_id", is_absence
        ),
    )
    pay_totals = payments.groupBy("employee_id").agg(
        F.sum(gross_pay()).cast(MONEY_TOTAL).alias(f"gross_pay_{year}")
    )
    absence_counts = absences.groupBy("employee_id").agg(
        count_distinct("attendance_date").alias(f"absent_days_{year}")
    )
    return (
        high_risk.join(pay_totals, "employee_id", "left")
        .join(absence_counts, "employee_id", "left")
        .select(*high_risk.columns, f"gross_pay_{year}", f"absent_days_{year}")
        .fillna({f"absent_days_{year}": 0})
    )


def warehouse_risk_drillthrough(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    month: date = DELIVERY_MONTH,
) -> DataFrame:
    """Return each employee's risk score and rank, with tenure, pay and absences for the 12 months ending in `month`.

    Reads only the star schema, so results reflect the loaded CSV deliveries. Employees who are active
    at the end of `month` and have a valid score are ranked within their department; ties share a rank.
    """
    warehouse_path = warehouse_dir or (
        data_dir if is_warehouse(spark, data_dir) else None
    )
    months = month_ends(month.replace(year=month.year - 1, day=1), 13)[1:]
    star = get_or_build_csv_warehouse(spark, data_dir, warehouse_path, month).star(
        Settings(months[0], len(months))
    )
    profile_exprs = (
        "coalesce(department_id, '') AS department_id",
        "attrition_risk_score",
        "base_salary",
    )
    employees = materialize(
        star.table(DIM_EMPLOYEE)
        .join(_aggregate_facts_by_version(star, months), DIM_EMPLOYEE.key, "left")
        .groupBy("employee_id")
        .agg(
            expr(
                f"max(struct({', '.join(profile_exprs)})) FILTER (WHERE is_current) AS profile"
            ),
            safe_divide(F.sum("tenure_days"), F.sum("snapshots")).alias(
                "avg_tenure_days"
            ),
            F.sum("gross_pay").cast(MONEY_TOTAL).alias("gross_pay"),
            expr("coalesce(sum(absent_days), 0) AS absent_days"),
            bool_or("is_active").alias("is_active"),
        )
        .select(
            "employee_id",
            "profile.*",
            "avg_tenure_days",
            "gross_pay",
            "absent_days",
            "is_active",
        )
        .withColumn("score", when(col("is_active"), valid_risk_score())),
        "employees",
    )
    score_counts = (
        employees.dropna(subset="score").groupBy("department_id", "score").count()
    )
    higher_risk_count = F.sum("count").over(
        Window.partitionBy("department_id").orderBy(desc("score"))
    ) - col("count")
    ranks = materialize(
        score_counts.select(
            "department_id",
            "score",
            (higher_risk_count + 1).cast("int").alias("risk_rank"),
        ),
        "ranks",
    )
    return lookup_join(employees, ranks, ["department_id", "score"], "left").drop(
        "is_active", "score"
    )


def risk_score_calibration(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Evaluate how well the risk scores known before `year` predicted its exits, in ten score bands."""
    labeled_employees = label_employee_exits(
        Extracts(spark, data_dir).employees, date(year - 1, 12, 31), year
    )
    bands = (
        labeled_employees.where(valid_risk_score().isNotNull())
        .groupBy(
            expr(
                "least(attrition_risk_score - attrition_risk_score % 10, 90) AS band_start"
            )
        )
        .agg(
            count("*").alias("employee_count"),
            count_if("has_left").alias("leaver_count"),
            avg("attrition_risk_score").alias("avg_score"),
        )
    )
    cumulative_window = Window.orderBy(desc("band_start"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives = F.sum("leaver_count").over(cumulative_window)
    return bands.withColumns(
        {
            "exit_rate": safe_divide("leaver_count", "employee_count"),
            "precision_at_band": safe_divide(
                true_positives, F.sum("employee_count").over(cumulative_window)
            ),
            "recall_at_band": safe_divide(
                true_positives, F.sum("leaver_count").over(total_window)
            ),
        }
    )


def _aggregate_facts_by_version(star: Star, months: list[date]) -> DataFrame:
    """Aggregate each fact table to at most one row per employee version and union the results.

    Each date maps to a single version, so distinct day counts are additive across versions.
    """
    key = DIM_EMPLOYEE.key
    is_last_month = col(MONTH_KEY) == key_of_month(months[-1])
    facts = (FACT_HEADCOUNT, FACT_PAYROLL, FACT_ATTENDANCE)
    snapshots, payments, attendance = (
        star.join(fact, [], months=months) for fact in facts
    )
    tenure_totals = snapshots.groupBy(key).agg(
        F.sum("tenure_days").alias("tenure_days"),
        count("*").alias("snapshots"),
        bool_or(col("is_active") & is_last_month).alias("is_active"),
    )
    pay_totals = payments.groupBy(key).agg(F.sum("gross_pay").alias("gross_pay"))
    absence_counts = (
        attendance.where("is_absent")
        .groupBy(key)
        .agg(count_distinct("date_sk").alias("absent_days"))
    )
    return union_by_name([tenure_totals, pay_totals, absence_counts])


def _get_current_records_for_employees(
    employees: DataFrame, records: DataFrame, key: str, condition: Column
) -> DataFrame:
    """Return the current records matching `condition` for a small set of employees, avoiding a full shuffle.

    Any matching row identifies a candidate key, but a later correction may have changed the employee
    or date. All rows for those keys are therefore fetched, and the filters are reapplied to the latest.
    """

    def filter_records(df: DataFrame) -> DataFrame:
        return lookup_join(
            df.where(condition),
            employees.select("employee_id"),
            "employee_id",
            "left_semi",
        )

    candidate_keys = materialize(
        filter_records(records).select(key).distinct(), "records"
    )
    return filter_records(
        get_latest_records(lookup_join(records, candidate_keys, key, "left_semi"), key)
    )
