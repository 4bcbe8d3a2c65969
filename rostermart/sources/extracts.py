"""Readers for the typed extracts received from source systems."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rostermart.schemas import (
    ATTENDANCE_FEED,
    EMPLOYEE_FEED,
    HOLIDAY_FEED,
    PAYROLL_FEED,
    Feed,
)


@dataclass(frozen=True)
class Extracts:
    """A folder with one Parquet table per feed, such as `stg_payroll.parquet`.

    `load_date` tells the deliveries of a table apart. Rows that are equal in their id and
    `load_date` are copies, and a later `load_date` under the same id is a correction.
    """

    spark: SparkSession
    folder: str

    def read(self, feed: Feed) -> DataFrame:
        return self.spark.read.schema(feed.schema).parquet(self._path(feed))

    def read_parts(self, feed: Feed, paths: Iterable[str]) -> DataFrame:
        """Read only the given part files of a feed's table."""
        return (
            self.spark.read.schema(feed.schema)
            .option("basePath", self._path(feed))
            .parquet(*paths)
        )

    def files(self, feed: Feed) -> dict[int, str]:
        """Return a table's file paths keyed by a hash of path, size and modification time. No file is opened."""
        files_df = self.spark.read.format("binaryFile").load(self._path(feed))
        return dict(
            files_df.selectExpr(
                "xxhash64(path, length, modificationTime)", "path"
            ).collect()
        )

    @property
    def employees(self) -> DataFrame:
        return self.read(EMPLOYEE_FEED)

    @property
    def payroll(self) -> DataFrame:
        return self.read(PAYROLL_FEED)

    @property
    def attendance(self) -> DataFrame:
        return self.read(ATTENDANCE_FEED)

    @property
    def holidays(self) -> DataFrame:
        return self.read(HOLIDAY_FEED)

    def _path(self, feed: Feed) -> str:
        return f"{self.folder}/{feed.name}.parquet"
