"""Payroll and pay equity measures. Sums are exact decimals; averages and rates are doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rostermart.functions.arithmetic import safe_divide, relative_change
from rostermart.measures.scope import Scope
from rostermart.schemas import DIM_EMPLOYEE, DIM_JOB_GRADE, FACT_PAYROLL, MONEY_TOTAL


def _total(scope: Scope, amount_col: str) -> Column:
    return scope.total(FACT_PAYROLL, amount_col).cast(MONEY_TOTAL)


def total_payroll_cost(scope: Scope) -> Column:
    """Total gross pay."""
    return _total(scope, "gross_pay")


def total_net_pay(scope: Scope) -> Column:
    """Total net pay as reported by the payroll system."""
    return _total(scope, "net_pay")


def total_overtime_pay(scope: Scope) -> Column:
    """Total overtime pay."""
    return _total(scope, "overtime_pay")


def total_deductions(scope: Scope) -> Column:
    """Total deductions."""
    return _total(scope, "deductions")


def employees_paid(scope: Scope) -> Column:
    """Number of employees with a payroll record, even if its amount is null."""
    return scope.people(FACT_PAYROLL)


def avg_payroll_per_employee(scope: Scope) -> Column:
    """Average gross pay per paid employee."""
    return safe_divide(scope.value(total_payroll_cost), scope.value(employees_paid))


def avg_salary_by_grade(scope: Scope) -> Column:
    """Unweighted average of gross pay per employee across the grades with payments."""
    return scope.across("grade_name", avg_payroll_per_employee)


def grades_paid(scope: Scope) -> Column:
    """Number of grades included in `avg_salary_by_grade`."""
    return scope.across("grade_name", avg_payroll_per_employee, count)


def overtime_pct(scope: Scope) -> Column:
    """Overtime pay as a fraction of gross pay."""
    return safe_divide(scope.value(total_overtime_pay), scope.value(total_payroll_cost))


def band_midpoint(scope: Scope) -> Column:
    """Average salary band midpoint across the grades in scope, including those with no payments."""
    bounds_sum = col("salary_band_min") + col("salary_band_max")
    return scope.aggregate(
        DIM_JOB_GRADE, safe_divide(F.sum(bounds_sum), 2 * count(bounds_sum))
    )


def salary_variance_pct(scope: Scope) -> Column:
    """Relative difference between average pay and the band midpoint. Bands are annual, so use full-year periods."""
    return relative_change(scope.value(avg_salary_by_grade), scope.value(band_midpoint))


def avg_base_salary(scope: Scope) -> Column:
    """Average annual base salary across all employee versions, including terminated employees."""
    return scope.aggregate(
        DIM_EMPLOYEE, safe_divide(F.sum("base_salary"), count("base_salary"))
    )


def group_avg_salary(scope: Scope) -> Column:
    """Average base salary for the gender in scope. With multiple genders, their averages are weighted equally."""
    return scope.across("gender", avg_base_salary)


def overall_avg_salary(scope: Scope) -> Column:
    """Average base salary across all genders."""
    return scope.ignoring("gender", avg_base_salary)


def pay_equity_gap_pct(scope: Scope) -> Column:
    """Relative difference between the average salary for the gender in scope and the overall average."""
    return relative_change(
        scope.value(group_avg_salary), scope.value(overall_avg_salary)
    )
