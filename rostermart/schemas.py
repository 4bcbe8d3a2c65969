"""Explicit schemas for the source feeds and star schema tables. Schemas are never inferred."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Sentinel dates for the start of an employee's first version and the end of the current one.
MIN_EFFECTIVE_DATE = date(1900, 1, 1)
MAX_EFFECTIVE_DATE = date(9999, 12, 31)

CALENDAR_START = date(2015, 1, 1)
CALENDAR_END = date(2030, 12, 31)

TEXT = StringType()
DATE = DateType()
FLAG = BooleanType()
INT = IntegerType()
BIGINT = LongType()
MONEY = DecimalType(12, 2)
HOURS = DecimalType(5, 2)
MONEY_TOTAL = DecimalType(22, 2)
HOURS_TOTAL = DecimalType(15, 2)


@dataclass(frozen=True)
class Field:
    """A column definition. `max_length` limits incoming strings; `required` columns must not be null."""

    name: str
    type: DataType
    max_length: int | None = None
    required: bool = False


def to_struct_type(fields: tuple[Field, ...]) -> StructType:
    """Convert field definitions to a Spark schema."""
    return StructType([StructField(field.name, field.type) for field in fields])


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table name and its ordered column definitions."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return to_struct_type(self.fields)


@dataclass(frozen=True, eq=False)
class Feed(TableSpec):
    """A source system feed. `label` identifies the feed in source file names."""

    label: str
    unused: tuple[str, ...] = ()

    @property
    def record_id(self) -> str:
        """The name of the record identifier column."""
        return self.fields[0].name

    @property
    def loaded(self) -> list[str]:
        """The columns used to build the star schema."""
        return [name for name in self.columns if name not in self.unused]


@dataclass(frozen=True, eq=False)
class Dimension(TableSpec):
    """A dimension table. Its first column is the surrogate key referenced by fact tables."""

    natural_key: str

    @property
    def key(self) -> str:
        return self.fields[0].name


@dataclass(frozen=True, eq=False)
class Fact(TableSpec):
    """A fact table and the dimensions it references."""

    dimensions: tuple[Dimension, ...]


EMPLOYEE_FEED = Feed(
    "stg_employee_master",
    (
        Field("employee_id", TEXT, 20),
        Field("first_name", TEXT, 50),
        Field("last_name", TEXT, 50),
        Field("full_name", TEXT, 100),
        Field("email", TEXT, 150),
        Field("phone", TEXT, 30),
        Field("gender", TEXT, 20),
        Field("ethnicity", TEXT, 50),
        Field("date_of_birth", DATE),
        Field("hire_date", DATE),
        Field("termination_date", DATE),
        Field("exit_reason", TEXT, 100),
        Field("employment_status", TEXT, 20),
        Field("employment_type", TEXT, 20),
        Field("department", TEXT, 50),
        Field("job_grade", TEXT, 10),
        Field("job_title", TEXT, 100),
        Field("region_name", TEXT, 50),
        Field("country", TEXT, 50),
        Field("cost_center", TEXT, 20),
        Field("manager_id", TEXT, 20),
        Field("base_salary_usd", MONEY),
        Field("bonus_amount_usd", MONEY),
        Field("bonus_pct", DecimalType(6, 4)),
        Field("total_comp_usd", MONEY),
        Field("years_of_service", DecimalType(5, 1)),
        Field("attrition_risk_score", INT),
        Field("source_system", TEXT, 50),
        Field("load_date", DATE),
    ),
    label="employee",
    unused=(
        "full_name",
        "email",
        "phone",
        "employment_status",
        "employment_type",
        "job_title",
        "country",
        "cost_center",
        "bonus_amount_usd",
        "bonus_pct",
        "total_comp_usd",
        "years_of_service",
        "source_system",
    ),
)

PAYROLL_FEED = Feed(
    "stg_payroll",
    (
        Field("payroll_id", TEXT, 30),
        Field("employee_id", TEXT, 20),
        Field("pay_period", TEXT, 10),
        Field("pay_date", DATE),
        Field("department", TEXT, 50),
        Field("region_name", TEXT, 50),
        Field("job_grade", TEXT, 10),
        Field("monthly_salary_usd", MONEY),
        Field("overtime_hours", DecimalType(6, 2)),
        Field("overtime_pay_usd", MONEY),
        Field("deductions_usd", MONEY),
        Field("net_pay_usd", MONEY),
        Field("payroll_status", TEXT, 20),
        Field("cost_center", TEXT, 20),
        Field("source_system", TEXT, 50),
        Field("load_date", DATE),
    ),
    label="payroll",
    unused=(
        "pay_period",
        "region_name",
        "overtime_hours",
        "payroll_status",
        "cost_center",
        "source_system",
    ),
)

ATTENDANCE_FEED = Feed(
    "stg_attendance",
    (
        Field("attendance_id", TEXT, 30),
        Field("employee_id", TEXT, 20),
        Field("attendance_date", DATE),
        Field("day_of_week", TEXT, 20),
        Field("month_label", TEXT, 20),
        Field("attendance_code", TEXT, 10),
        Field("attendance_desc", TEXT, 50),
        Field("hours_worked", HOURS),
        Field("department", TEXT, 50),
        Field("region_name", TEXT, 50),
        Field("source_system", TEXT, 50),
        Field("load_date", DATE),
    ),
    label="attendance",
    unused=(
        "day_of_week",
        "month_label",
        "attendance_desc",
        "region_name",
        "source_system",
    ),
)

HOLIDAY_FEED = Feed(
    "stg_holidays",
    (
        Field("holiday_date", DATE),
        Field("is_holiday_us", FLAG),
        Field("is_holiday_uk", FLAG),
        Field("holiday_name", TEXT, 100),
    ),
    label="holidays",
)

CSV_FEEDS = (EMPLOYEE_FEED, PAYROLL_FEED, ATTENDANCE_FEED)

# Columns from each employee's latest record, used to build snapshots and profiles.
ROSTER_COLUMNS = (
    "employee_id",
    "department",
    "job_grade",
    "hire_date",
    "termination_date",
    "gender",
    "ethnicity",
    "date_of_birth",
    "exit_reason",
    "attrition_risk_score",
    "base_salary_usd",
    "load_date",
)

# SCD Type 2 fields: each employee version retains the values from the extract that created it.
EMPLOYEE_VERSION_FIELDS = (
    Field("employee_sk", BIGINT, required=True),
    Field("employee_id", TEXT, required=True),
    Field("first_name", TEXT),
    Field("last_name", TEXT),
    Field("department_id", TEXT),
    Field("job_grade_id", TEXT),
    Field("manager_id", TEXT),
    Field("location", TEXT),
    Field("effective_start_date", DATE, required=True),
    Field("effective_end_date", DATE, required=True),
    Field("is_current", FLAG, required=True),
)

# SCD Type 1 fields: all versions of an employee use the values from the latest extract.
EMPLOYEE_PROFILE_FIELDS = (
    Field("gender", TEXT),
    Field("ethnicity", TEXT),
    Field("date_of_birth", DATE),
    Field("exit_reason", TEXT),
    Field("age_band", TEXT),
    Field("attrition_category", TEXT),
    Field("attrition_category_sort", INT),
    Field("attrition_risk_score", INT),
    Field("base_salary", MONEY),
)

DIM_EMPLOYEE = Dimension(
    "dim_employee",
    EMPLOYEE_VERSION_FIELDS + EMPLOYEE_PROFILE_FIELDS,
    natural_key="employee_id",
)

DIM_DEPARTMENT = Dimension(
    "dim_department",
    (
        Field("department_sk", BIGINT, required=True),
        Field("department_id", TEXT, required=True),
        Field("department_name", TEXT),
        Field("division", TEXT),
        Field("cost_center", TEXT),
    ),
    natural_key="department_id",
)

DIM_JOB_GRADE = Dimension(
    "dim_job_grade",
    (
        Field("job_grade_sk", BIGINT, required=True),
        Field("job_grade_id", TEXT, required=True),
        Field("grade_name", TEXT),
        Field("grade_level", INT),
        Field("salary_band_min", MONEY),
        Field("salary_band_max", MONEY),
    ),
    natural_key="job_grade_id",
)

DIM_DATE = Dimension(
    "dim_date",
    (
        Field("date_sk", INT, required=True),
        Field("full_date", DATE, required=True),
        Field("year", INT),
        Field("quarter", INT),
        Field("month", INT),
        Field("month_name", TEXT),
        Field("day_of_week", TEXT),
        Field("is_weekend", FLAG),
        Field("fiscal_year", INT),
        Field("fiscal_quarter", INT),
        Field("week_number", INT),
        Field("is_holiday", FLAG),
        Field("is_holiday_us", FLAG),
        Field("is_holiday_uk", FLAG),
        Field("holiday_name", TEXT),
    ),
    natural_key="full_date",
)

# Fact tables are partitioned by month (yyyyMM).
MONTH_KEY = "month_key"

# Ingested rows are tagged with a delivery ID: the load date (yyyyMMdd) for an extract, or the
# fingerprint for a CSV file. Fingerprints are always greater than any yyyyMMdd value.
DELIVERY_COLUMN = "delivery"
MIN_FINGERPRINT = 10**8

FACT_PAYROLL = Fact(
    "fact_payroll_monthly",
    (
        Field("employee_sk", BIGINT, required=True),
        Field("department_sk", BIGINT, required=True),
        Field("date_sk", INT, required=True),
        Field("job_grade_sk", BIGINT, required=True),
        Field("base_pay", MONEY),
        Field("bonus", MONEY),
        Field("overtime_pay", MONEY),
        Field("deductions", MONEY),
        Field("gross_pay", MONEY),
        Field("net_pay", MONEY),
        Field(DELIVERY_COLUMN, BIGINT),
        Field(MONTH_KEY, INT),
    ),
    dimensions=(DIM_EMPLOYEE, DIM_DEPARTMENT, DIM_DATE, DIM_JOB_GRADE),
)

FACT_ATTENDANCE = Fact(
    "fact_attendance_daily",
    (
        Field("employee_sk", BIGINT, required=True),
        Field("department_sk", BIGINT, required=True),
        Field("date_sk", INT, required=True),
        Field("hours_worked", HOURS),
        Field("is_absent", FLAG),
        Field("is_late", FLAG),
        Field("leave_type", TEXT),
        Field(DELIVERY_COLUMN, BIGINT),
        Field(MONTH_KEY, INT),
    ),
    dimensions=(DIM_EMPLOYEE, DIM_DEPARTMENT, DIM_DATE),
)

FACT_HEADCOUNT = Fact(
    "fact_headcount_snapshot",
    (
        Field("employee_sk", BIGINT, required=True),
        Field("department_sk", BIGINT, required=True),
        Field("date_sk", INT, required=True),
        Field("job_grade_sk", BIGINT, required=True),
        Field("is_active", FLAG),
        Field("is_new_hire", FLAG),
        Field("is_termination", FLAG),
        Field("tenure_days", INT),
        Field(MONTH_KEY, INT),
    ),
    dimensions=(DIM_EMPLOYEE, DIM_DEPARTMENT, DIM_DATE, DIM_JOB_GRADE),
)

DIMENSIONS = (DIM_DATE, DIM_DEPARTMENT, DIM_JOB_GRADE, DIM_EMPLOYEE)
FACTS = (FACT_PAYROLL, FACT_ATTENDANCE, FACT_HEADCOUNT)
STAR_TABLES = DIMENSIONS + FACTS
