"""Jobs that load and maintain the dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from rostermart.operators.dimensions import BAND_COLUMNS
from rostermart.operators.latest import get_current_employees, split_latest_delivery
from rostermart.schemas import (
    DIM_DATE,
    DIM_DEPARTMENT,
    DIM_EMPLOYEE,
    DIM_JOB_GRADE,
    EMPLOYEE_PROFILE_FIELDS,
    EMPLOYEE_VERSION_FIELDS,
)
from rostermart.sources.extracts import Extracts
from rostermart.warehouse.dimension_loads import (
    extend_employees,
    insert_departments,
    insert_grades,
    load_calendar,
    merge_employee_history,
    update_salary_bands,
)
from rostermart.warehouse.store import Warehouse


def load_dim_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the date dimension, flagging the dates in the holiday extract."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_calendar(warehouse, Extracts(spark, data_dir).holidays)
    return warehouse.table(DIM_DATE).read()


def load_dim_department(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load every department in the employee extracts, assigning each a stable surrogate key."""
    warehouse = Warehouse(spark, warehouse_dir)
    insert_departments(warehouse, Extracts(spark, data_dir).employees)
    return warehouse.table(DIM_DEPARTMENT).read()


def load_dim_job_grade(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load every job grade with its level and first observed salary band."""
    warehouse = Warehouse(spark, warehouse_dir)
    insert_grades(warehouse, Extracts(spark, data_dir).employees)
    return warehouse.table(DIM_JOB_GRADE).read()


def load_dim_employee(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the SCD2 employee dimension, with a version for each change of department, grade, manager or region."""
    warehouse = Warehouse(spark, warehouse_dir)
    merge_employee_history(warehouse, Extracts(spark, data_dir).employees)
    return (
        warehouse.table(DIM_EMPLOYEE)
        .read()
        .selectExpr(*(field.name for field in EMPLOYEE_VERSION_FIELDS))
    )


def merge_employee_extract(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the latest extract into the SCD2 history and return each employee's merge action."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(DIM_EMPLOYEE)
    earlier_extracts, latest_extract = split_latest_delivery(
        Extracts(spark, data_dir).employees
    )
    merge_employee_history(warehouse, earlier_extracts)
    previous_max_sk = (
        table.read().selectExpr("coalesce(max(employee_sk), 0)").first()[0]
    )
    merge_employee_history(warehouse, latest_extract)

    source_ids = latest_extract.select(
        "employee_id", lit(True).alias("is_delivered")
    ).distinct()
    action = (
        when(isnull("is_delivered"), "missing")
        .when(col("opened") == col("version_count"), "new")
        .when(col("opened") > 0, "changed")
        .otherwise("unchanged")
    )
    return (
        table.read()
        .groupBy("employee_id")
        .agg(
            count("*").alias("version_count"),
            count_if(col("employee_sk") > previous_max_sk).alias("opened"),
            F.max("effective_start_date").alias("current_start_date"),
        )
        .join(source_ids, "employee_id", "left")
        .select(
            "employee_id",
            action.alias("merge_action"),
            "version_count",
            "current_start_date",
        )
    )


def extend_dim_employee(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add demographics, exit reason, risk and salary to every stored version of each employee."""
    warehouse = Warehouse(spark, warehouse_dir)
    employees = Extracts(spark, data_dir).employees
    merge_employee_history(warehouse, employees)
    extend_employees(warehouse, get_current_employees(employees))
    profile_cols = (field.name for field in EMPLOYEE_PROFILE_FIELDS)
    return (
        warehouse.table(DIM_EMPLOYEE)
        .read()
        .select("employee_id", "effective_start_date", *profile_cols)
    )


def refresh_salary_bands(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored salary bands from the latest extract and return each grade's old and new values."""
    warehouse = Warehouse(spark, warehouse_dir)
    employees = Extracts(spark, data_dir).employees
    table = warehouse.table(DIM_JOB_GRADE)
    insert_grades(warehouse, employees)
    old_bands = table.read().selectExpr(
        "job_grade_id",
        "salary_band_min AS old_band_min",
        "salary_band_max AS old_band_max",
    )
    _, latest_extract = split_latest_delivery(employees)
    update_salary_bands(warehouse, latest_extract)
    refreshed_grades = latest_extract.selectExpr(
        "job_grade AS job_grade_id", "true AS is_refreshed"
    ).distinct()
    return (
        old_bands.join(
            table.read().select("job_grade_id", *BAND_COLUMNS), "job_grade_id"
        )
        .join(refreshed_grades, "job_grade_id", "left")
        .fillna({"is_refreshed": False})
    )
