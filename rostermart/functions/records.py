"""Business rules for staged payroll and attendance records."""

from pyspark.sql import Column
from pyspark.sql.functions import col

# Attendance codes as sent by the time clocks.
ABSENT = "A"
ON_LEAVE = "L"
HALF_DAY = "HD"
REMOTE = "WFH"


def gross_pay() -> Column:
    """Return salary plus overtime pay, or null if either is null."""
    return col("monthly_salary_usd") + col("overtime_pay_usd")


def has_attendance_code(code: str) -> Column:
    """Check whether the attendance code equals `code` exactly; false if it is null."""
    return col("attendance_code").eqNullSafe(code)


def has_valid_hours() -> Column:
    """Check whether `hours_worked` is between 0 and 24."""
    return col("hours_worked").between(0, 24)
