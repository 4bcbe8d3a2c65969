"""Warehouse storage layout and table access."""

import re
from collections.abc import Callable
from threading import Lock
from typing import overload

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rostermart.functions.dates import month_keys
from rostermart.operators.facts import build_snapshot_facts
from rostermart.operators.latest import get_current_employees
from rostermart.schemas import (
    BIGINT,
    DELIVERY_COLUMN,
    DIM_EMPLOYEE,
    DIMENSIONS,
    EMPLOYEE_FEED,
    EMPLOYEE_VERSION_FIELDS,
    FACT_HEADCOUNT,
    INT,
    MONTH_KEY,
    ROSTER_COLUMNS,
    STAR_TABLES,
    TEXT,
    Dimension,
    Fact,
    Feed,
    Field,
    to_struct_type,
)
from rostermart.settings import DEFAULT_SETTINGS, Settings
from rostermart.sources.extracts import Extracts
from rostermart.sources.folders import Folder, MetadataLog
from rostermart.sources.scratch import create_scratch_folder
from rostermart.sources.tables import Table
from rostermart.star import ExtractStar, Star
from rostermart.warehouse.fact_table import FactTable

# Lineage columns for staged rows. File name and line number are only available for CSV input.
LINEAGE_FIELDS = (
    Field(DELIVERY_COLUMN, BIGINT),
    Field("file_name", TEXT),
    Field("line_no", INT),
)


class Warehouse:
    """A set of tables under one root folder. All state is persisted there, so later runs can resume.

    If `path` is omitted, a new folder under the checkpoint directory is used, for trial runs.
    If `settings` is omitted, the settings saved by the last build are used.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        settings: Settings | None = None,
    ):
        self.spark = spark
        self.root = Folder(
            spark, path or create_scratch_folder(spark, "warehouse").path
        ).absolute()
        self._tables: dict[str, Table] = {}
        self._opening = Lock()
        self._saved_settings = MetadataLog(self.root / "_settings")
        self.settings = settings or Settings.from_record(self._saved_settings.latest)

    def save_settings(self) -> None:
        """Persist the settings so that later runs don't fall back to the defaults."""
        if self._saved_settings.latest != self.settings.as_record():
            self._saved_settings.add(self.settings.as_record())

    @property
    def settings_note(self) -> dict:
        """Commit metadata for writes that depend on the settings."""
        return {"settings": self.settings.as_record()}

    def follows_settings(self, spec: Dimension | Fact) -> bool:
        """Return whether the table was last built with the current settings."""
        return self.table(spec).notes.get("settings") == self.settings.as_record()

    @property
    def namespace(self) -> str:
        """The SQL schema that the tables are published in, derived from the root folder name."""
        return re.sub(
            r"\W", "_", self.root.path.rpartition("/")[2], flags=re.ASCII
        ).lower()

    def open(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> Table:
        """Open a table by name. `schema` applies until the table's first commit."""
        return self._opened(
            name, lambda path: Table(self.spark, path, schema, partition_by)
        )

    @overload
    def table(self, spec: Fact) -> FactTable: ...

    @overload
    def table(self, spec: Dimension) -> Table: ...

    def table(self, spec: Dimension | Fact) -> Table:
        """Open a fact or dimension table. The employee dimension gets its profile columns when it's extended."""
        if isinstance(spec, Fact):
            return self._opened(
                spec.name, lambda path: FactTable(self.spark, path, spec)
            )
        return self.open(
            spec.name,
            (
                to_struct_type(EMPLOYEE_VERSION_FIELDS)
                if spec is DIM_EMPLOYEE
                else spec.schema
            ),
        )

    def staging(self, feed: Feed) -> Table:
        """Open the staging table that holds a copy of the feed's rows pending load."""
        return self.open(feed.name, to_struct_type(feed.fields + LINEAGE_FIELDS))

    @property
    def roster(self) -> Table:
        """The latest record per employee, which allows loading a partial extract without the earlier ones."""
        return self.open(
            "employee_roster",
            StructType([EMPLOYEE_FEED.schema[name] for name in ROSTER_COLUMNS]),
        )

    def refresh(self) -> None:
        """Refresh all open tables to pick up commits from other jobs."""
        with self._opening:
            for table in self._tables.values():
                table.refresh()

    def dimensions(self) -> dict[Dimension, DataFrame]:
        """Read the current version of each dimension table."""
        return {dimension: self.table(dimension).read() for dimension in DIMENSIONS}

    def star(self, report_settings: Settings | None = None) -> Star:
        """Read all seven tables, deriving any snapshot months in `report_settings` that aren't stored."""
        tables = {spec: self.table(spec).read() for spec in STAR_TABLES}
        if report_settings and (
            missing_months := self._months_without_snapshots(report_settings)
        ):
            period = (
                report_settings.first_snapshot_month,
                report_settings.snapshot_months,
            )
            derived_df = build_snapshot_facts(
                self.roster.read(), tables, *period
            ).where(col(MONTH_KEY).isin(missing_months))
            tables[FACT_HEADCOUNT] = tables[FACT_HEADCOUNT].union(
                derived_df.select(*FACT_HEADCOUNT.columns)
            )
        return Star(tables)

    def _months_without_snapshots(self, report_settings: Settings) -> list[int]:
        def get_snapshot_months(settings: Settings) -> set[int]:
            return set(
                month_keys(settings.first_snapshot_month, settings.snapshot_months)
            )

        stored_settings = self.table(FACT_HEADCOUNT).notes.get("settings")
        return sorted(
            get_snapshot_months(report_settings)
            - (
                get_snapshot_months(Settings.from_record(stored_settings))
                if stored_settings
                else set()
            )
        )

    def _opened(self, name: str, table_factory: Callable[[str], Table]) -> Table:
        """Get or create the cached table instance. Concurrent loads share it, so they see each other's commits."""
        with self._opening:
            if name not in self._tables:
                self._tables[name] = table_factory(f"{self.root.path}/{name}")
            return self._tables[name]


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    """Return whether a star schema has been created in the folder."""
    return (Folder(spark, folder) / DIM_EMPLOYEE.name).exists()


def open_existing_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Open a warehouse or raise if it's missing, so a mistyped path isn't treated as a valid, empty warehouse."""
    if not is_warehouse(spark, folder):
        raise FileNotFoundError(f"There is no warehouse in {folder}")
    return Warehouse(spark, folder)


def open_star(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> Star:
    """Read the star schema from a warehouse folder, or derive it from a folder of extracts.

    If `settings` is given, the result includes snapshots for its months in both cases.
    """
    if is_warehouse(spark, folder):
        return Warehouse(spark, folder).star(settings)
    return ExtractStar(Extracts(spark, folder), settings or DEFAULT_SETTINGS)


def open_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest record per employee from a warehouse folder or a folder of extracts."""
    if is_warehouse(spark, folder):
        return Warehouse(spark, folder).roster.read()
    return get_current_employees(Extracts(spark, folder).employees).select(
        *ROSTER_COLUMNS
    )
