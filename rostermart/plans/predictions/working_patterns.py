"""Employee segmentation by attendance pattern."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from rostermart.functions.dates import in_years
from rostermart.functions.records import (
    ABSENT,
    HALF_DAY,
    ON_LEAVE,
    REMOTE,
    has_attendance_code,
)
from rostermart.operators.clustering import DEFAULT_PARTITIONS, cluster
from rostermart.operators.latest import get_current_attendance
from rostermart.settings import REPORT_YEAR
from rostermart.sources.extracts import Extracts

SHARE_FEATURE_CODES = {
    "remote_share": REMOTE,
    "half_day_share": HALF_DAY,
    "absent_share": ABSENT,
    "leave_share": ON_LEAVE,
}


def attendance_segments(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    segments: int = 4,
    min_records: int = 20,
    seed: int = 1,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Cluster employees by their shares of remote days, half days, absences and leave.

    `partitions` sets the number of tasks used to fit the model; use about one per million employees.
    """
    features = (
        get_current_attendance(Extracts(spark, data_dir).attendance)
        .where(col("employee_id").isNotNull() & in_years("attendance_date", year))
        .groupBy("employee_id")
        .agg(
            count("*").alias("records"),
            *(
                (count_if(has_attendance_code(code)) / count("*")).alias(name)
                for name, code in SHARE_FEATURE_CODES.items()
            ),
        )
        .where(col("records") >= min_records)
        .drop("records")
    )
    return cluster(
        features, list(SHARE_FEATURE_CODES), segments, seed, "segment", partitions
    )
