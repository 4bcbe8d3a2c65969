"""Payroll audit reports. Payments are deduplicated to their latest corrected version."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    last_day,
    least,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from rostermart.functions.arithmetic import safe_divide, relative_change
from rostermart.functions.dates import (
    date_array,
    in_calendar,
    in_years,
    month_ends_of_years,
    month_start,
)
from rostermart.functions.records import gross_pay
from rostermart.operators.distribution import exact_quantiles
from rostermart.operators.joins import lookup_join
from rostermart.operators.latest import (
    get_current_employees,
    get_current_payments,
    top_n_per_group,
)
from rostermart.operators.skew import materialize_if_large
from rostermart.schemas import MONEY_TOTAL
from rostermart.settings import REPORT_YEAR
from rostermart.sources.extracts import Extracts
from rostermart.sources.scratch import materialize


def payroll_roster_exceptions(
    spark: SparkSession,
    data_dir: str,
    first_year: int = REPORT_YEAR - 1,
    last_year: int = REPORT_YEAR,
) -> DataFrame:
    """Find the months in which someone was paid but not employed, or employed but not paid."""
    extracts = Extracts(spark, data_dir)
    payments_by_employee = (
        get_current_payments(extracts.payroll)
        .where(
            col("employee_id").isNotNull() & in_years("pay_date", first_year, last_year)
        )
        .groupBy("employee_id", last_day("pay_date").alias("month_end"))
        .agg(expr("struct(count(*) AS payments, sum(net_pay_usd) AS net_pay) AS paid"))
        # Collect one map entry per month, so the roster can be joined before it is exploded by month.
        .groupBy("employee_id")
        .agg(
            map_from_entries(collect_list(struct("month_end", "paid"))).alias("paid_in")
        )
    )
    finding_expr = """
        CASE WHEN paid IS NOT NULL THEN
                 CASE WHEN load_date IS NULL THEN 'unknown_employee'
                      WHEN hire_date > month_end THEN 'paid_before_hire'
                      WHEN termination_date < month_start THEN 'paid_after_exit' END
             WHEN hire_date <= month_start AND coalesce(termination_date > month_end, true)
                 THEN 'employed_unpaid'
        END AS finding"""
    return (
        payments_by_employee.join(
            get_current_employees(extracts.employees), "employee_id", "full"
        )
        .withColumn(
            "month_end", explode(date_array(month_ends_of_years(first_year, last_year)))
        )
        .withColumns(
            {
                "month_start": month_start("month_end"),
                "paid": try_element_at("paid_in", "month_end"),
            }
        )
        .withColumn("payment_count", coalesce("paid.payments", lit(0)))
        .selectExpr(
            "employee_id", "month_start", finding_expr, "payment_count", "paid.net_pay"
        )
        .where("finding IS NOT NULL")
    )


def net_pay_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payments whose net pay differs from gross pay minus deductions, or that have missing amounts.

    Valid rows are shuffled without their amounts, as they are only needed to supersede the rows they correct.
    """
    details_expr = """if(difference IS DISTINCT FROM 0,
        struct(employee_id, pay_date, net_pay_usd AS net_pay, expected_net, difference), NULL) AS details"""
    checked_payments = (
        Extracts(spark, data_dir)
        .payroll.withColumn("expected_net", gross_pay() - col("deductions_usd"))
        .withColumn("difference", expr("net_pay_usd - expected_net"))
        .selectExpr("payroll_id", "load_date", details_expr)
    )
    return (
        get_current_payments(checked_payments)
        .where("details IS NOT NULL")
        .selectExpr(
            "payroll_id",
            "details.*",
            "if(details.difference IS NULL, 'incomplete', 'mismatch') AS finding",
        )
    )


def pay_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change in an employee's base pay from one paid month to the next."""
    employee_window = Window.partitionBy("employee_id").orderBy("month_start")
    change_pct = when(
        col("previous_base_pay") > 0, relative_change("base_pay", "previous_base_pay")
    )
    return (
        get_current_payments(Extracts(spark, data_dir).payroll)
        .dropna(subset=["employee_id", "monthly_salary_usd"])
        .where(in_calendar("pay_date"))
        .groupBy("employee_id", month_start("pay_date").alias("month_start"))
        .agg(F.sum("monthly_salary_usd").alias("base_pay"))
        .withColumns(
            {
                f"previous_{name}": lag(name).over(employee_window)
                for name in ("month_start", "base_pay")
            }
        )
        .where("base_pay != previous_base_pay")
        .withColumn("change_pct", change_pct)
    )


def payroll_cost_bridge(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Break down each department's monthly change in gross pay into headcount and pay effects.

    `newly_paid` and `no_longer_paid` cover employees the department paid in only one of the two months.
    With the other employees' base pay and overtime changes, they reconcile opening to closing cost.
    """
    # Each payment counts towards its own month's closing cost and the next month's opening cost.
    stack_expr = "stack(2, month, true, add_months(month, 1), false) AS (month_start, is_closing)"
    bridge_exprs = {
        "opening_cost": "old_base + old_overtime",
        "newly_paid": "if(old_base IS NULL, base + overtime, NULL)",
        "no_longer_paid": "if(base IS NULL, -(old_base + old_overtime), NULL)",
        "base_pay_change": "base - old_base",
        "overtime_change": "overtime - old_overtime",
        "closing_cost": "base + overtime",
    }
    return (
        get_current_payments(Extracts(spark, data_dir).payroll)
        .where(gross_pay().isNotNull())
        .withColumn("month", month_start("pay_date"))
        .selectExpr("*", stack_expr)
        .where(in_years("month_start", year))
        .groupBy("month_start", "department", "employee_id")
        .agg(
            expr("sum(monthly_salary_usd) FILTER (WHERE is_closing) AS base"),
            expr("sum(overtime_pay_usd) FILTER (WHERE is_closing) AS overtime"),
            expr("sum(monthly_salary_usd) FILTER (WHERE NOT is_closing) AS old_base"),
            expr("sum(overtime_pay_usd) FILTER (WHERE NOT is_closing) AS old_overtime"),
        )
        .groupBy("month_start", "department")
        .agg(
            *(
                expr(f"coalesce(sum({sql}), 0)").cast(MONEY_TOTAL).alias(name)
                for name, sql in bridge_exprs.items()
            )
        )
    )


def payroll_outliers(
    spark: SparkSession, data_dir: str, iqr_multiplier: int = 3
) -> DataFrame:
    """Flag payments whose gross pay exceeds Q3 + `iqr_multiplier` * IQR for their grade and year."""
    group_cols = ["job_grade", "year"]
    payments = materialize(
        get_current_payments(Extracts(spark, data_dir).payroll)
        .select(
            "payroll_id",
            "employee_id",
            "pay_date",
            "job_grade",
            gross_pay().alias("gross_pay"),
        )
        .where(
            in_calendar("pay_date") & expr("gross_pay > 0 AND job_grade IS NOT NULL")
        ),
        "payments",
    ).withColumn("year", F.year("pay_date"))
    quartiles = exact_quantiles(
        payments,
        group_cols,
        "gross_pay",
        {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)},
    )
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    with_quartiles = lookup_join(payments, materialize_if_large(quartiles), group_cols)
    return with_quartiles.where(
        col("gross_pay") > q3 + iqr_multiplier * (q3 - q1)
    ).drop("year", "rows_in_group")


def payroll_audit_sample(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    per_stratum: int = 25,
    seed: int = 1,
) -> DataFrame:
    """Draw a reproducible random sample of payments, stratified by month and department.

    Payments with the lowest hash of seed and ID are selected, so the result is independent of row order.
    """
    stratum_cols = ["month_start", "department"]
    payments = materialize_if_large(
        get_current_payments(Extracts(spark, data_dir).payroll)
        .where(in_years("pay_date", year))
        .withColumn("month_start", month_start("pay_date"))
        .selectExpr(
            "payroll_id", *stratum_cols, "employee_id", "net_pay_usd AS net_pay"
        )
    )
    sort_keys = [xxhash64(lit(seed), "payroll_id"), col("payroll_id")]
    sample = top_n_per_group(
        payments, stratum_cols, sort_keys, per_stratum, "draw"
    ).withColumn("stratum", struct(*stratum_cols))
    sizes = payments.groupBy(*stratum_cols).agg(count("*").alias("stratum_size"))
    sizes = sizes.select(struct(*stratum_cols).alias("stratum"), "stratum_size")
    weight = safe_divide("stratum_size", least("stratum_size", lit(per_stratum)))
    return sample.join(sizes, "stratum").select(
        *payments.columns, "stratum_size", weight.alias("sample_weight")
    )
