"""Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Plain Parquet has no UPDATE or MERGE, and overwriting a folder that the same job reads destroys
its data. Each write therefore goes to a new `load_id=` folder, and a small JSON commit record
lists the folders that make up the table. Until that record exists, readers see the previous snapshot.
A table supports one writer at a time; a conflicting commit is rejected.
"""

import json
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    from_json,
    inline,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from rostermart.errors import LoadError
from rostermart.functions.arithmetic import cast_or_fail
from rostermart.schemas import TEXT
from rostermart.sources.folders import Folder, OwnedFolder, MetadataLog

LOAD_ID = "load_id"

PartitionValue = int | str


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align `df` to `schema` by column name: cast types, fill missing columns with null and drop extras."""
    dtypes = dict(df.dtypes)
    casts = {
        field.name: cast_or_fail(col(field.name), field.dataType, field.name)
        for field in schema
        if dtypes.get(field.name) not in (None, field.dataType.simpleString())
    }
    return df.withColumns(casts).selectExpr(
        *(
            (
                f.name
                if f.name in dtypes
                else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            )
            for f in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins against it."""
    return conform_to_schema(spark.range(0).where("false").select(), schema)


def create_df_from_records(
    spark: SparkSession, records: list[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata records without starting Python workers."""
    parsed = from_json(
        lit(json.dumps(records)), ArrayType(schema), {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, numPartitions=1).select(inline(parsed))


@dataclass(frozen=True)
class Draft:
    """Staged rows that are written but not yet committed, so they can be audited first."""

    folders: list[str]
    rows: DataFrame
    counts: Mapping[str, int] | None = None

    def __add__(self, other: "Draft") -> "Draft":
        return Draft(self.folders + other.folders, self.rows.union(other.rows))


class Table:
    """A table snapshot as of when this instance was opened, last refreshed or last committed.

    `notes` are small metadata entries committed atomically with the rows, such as their source
    deliveries. They make loads idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.partition_by = partition_by
        self.root = Folder(spark, path)
        self._own_folders: list[OwnedFolder] = []
        self._first_schema = schema
        self._commits = MetadataLog(self.root / "_commits")

    @property
    def schema(self) -> StructType:
        schema_json = self._commits.latest.get("schema")
        return StructType.fromJson(schema_json) if schema_json else self._first_schema

    @property
    def notes(self) -> dict:
        return self._commits.latest.get("notes", {})

    @property
    def folders(self) -> list[str]:
        return self._commits.latest.get("folders", [])

    @property
    def shown_folders(self) -> list[str]:
        """The committed folders visible to readers."""
        return self.folders

    def refresh(self) -> None:
        """Refresh the snapshot to include commits from other jobs."""
        self._commits.catch_up()

    def read(self) -> DataFrame:
        """Read the committed snapshot. Later commits do not affect the returned DataFrame."""
        return self.read_folders(self.shown_folders)

    def read_folders(self, folders: list[str]) -> DataFrame:
        """Read only the given folders of the table."""
        return self._scan(folders).drop(LOAD_ID)

    def aggregate_folders(self, folders: list[str], *aggregates: Column) -> DataFrame:
        """Compute aggregates per folder, identified by the `folder` column."""
        keys = [LOAD_ID, self.partition_by] if self.partition_by else [LOAD_ID]
        folder_name = concat_ws("/", *(concat(lit(f"{key}="), key) for key in keys))
        return (
            self._scan(folders)
            .groupBy(*keys)
            .agg(*aggregates)
            .withColumn("folder", folder_name)
            .drop(*keys)
        )

    def folders_of(self, partitions: Iterable[PartitionValue]) -> list[str]:
        """Return the committed folders for the given partitions."""
        partition_values = set(map(str, partitions))
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partition_values
        ]

    def draft(
        self, df: DataFrame, writers: int | None = None, counts: Sequence[Column] = ()
    ) -> Draft:
        """Conform `df` to the table schema and stage it without committing.

        If `writers` is set, each partition's rows are first shuffled to that many tasks, or more for
        large partitions. Otherwise, each task writes one file per partition present in its input.
        `counts` are observed metrics collected by the write tasks, so retries are not double-counted.
        """
        load_folder = self.new_load_folder()
        partition_cols = [self.partition_by] if self.partition_by else []
        df = conform_to_schema(df, self.schema)
        if writers:
            df = df.withColumn("_writer", spark_partition_id() % writers)
            df = df.hint("rebalance", *partition_cols, "_writer").drop("_writer")
        observation = Observation()
        if counts:
            df = df.observe(observation, *counts)
        df.write.partitionBy(*partition_cols).parquet(load_folder.path)
        return replace(
            self.draft_of(load_folder), counts=observation.get if counts else None
        )

    def new_load_folder(self) -> OwnedFolder:
        """Reserve a unique folder name for a load's output files."""
        load_folder = OwnedFolder(self.root, f"{LOAD_ID}=")
        self._own_folders.append(load_folder)
        return load_folder

    def draft_of(self, load_folder: OwnedFolder) -> Draft:
        """Build a draft from the files in a reserved load folder."""
        folders = self._folders_in(load_folder.name)
        return Draft(folders, self.read_folders(folders))

    def append(
        self,
        data: DataFrame | Draft,
        notes: Mapping | None = None,
        replacing: Collection[PartitionValue] = (),
    ) -> None:
        """Append rows and drop the existing partitions in `replacing` in a single commit."""
        self.replace_folders(data, self.folders_of(replacing), notes)

    def replace_folders(
        self,
        data: DataFrame | Draft,
        folders: Iterable[str],
        notes: Mapping | None = None,
    ) -> None:
        """Append rows and drop the given committed folders in a single commit."""
        dropped = set(folders)
        self._commit(
            [folder for folder in self.folders if folder not in dropped]
            + self._written(data),
            notes,
        )

    def note(self, notes: Mapping) -> None:
        """Record `notes` in a metadata-only commit."""
        self._commit(self.folders, notes)

    def overwrite(self, data: DataFrame | Draft, notes: Mapping | None = None) -> None:
        """Overwrite all rows. `data` may be derived from this table."""
        self._commit(self._written(data), notes)

    def replace_partitions(
        self, data: DataFrame | Draft, partitions: Collection[PartitionValue]
    ) -> None:
        """Overwrite `partitions`, clearing any with no new rows. Raise `LoadError` for rows in other partitions."""
        draft = data if isinstance(data, Draft) else self.draft(data, writers=1)
        if unexpected_partitions := set(
            map(_parse_partition_value, draft.folders)
        ) - set(map(str, partitions)):
            raise LoadError(
                f"Rows lie outside the partitions being replaced: {sorted(unexpected_partitions)}"
            )
        self.append(draft, replacing=partitions)

    def compact(self) -> None:
        """Compact each partition that spans multiple loads into a single folder."""
        folder_counts = Counter(map(_parse_partition_value, self.folders))
        if fragmented_partitions := [
            partition for partition, count in folder_counts.items() if count > 1
        ]:
            self.replace_partitions(
                self.read_folders(self.folders_of(fragmented_partitions)),
                fragmented_partitions,
            )

    def add_columns(self, fields: Iterable[StructField]) -> None:
        """Add missing columns to the schema without rewriting files. They are null for existing rows."""
        missing = [field for field in fields if field.name not in self.schema.names]
        if missing:
            self._commit(self.folders, schema=StructType(self.schema.fields + missing))

    def create(self) -> None:
        """Commit an empty table with its schema if no commit exists yet."""
        if not self._commits.number:
            self._commit([])

    def truncate(self, notes: Mapping | None = None) -> None:
        """Truncate the table and delete the data files written by this instance."""
        self._commit([], notes)
        self.remove_own_unused_files()

    def remove_own_unused_files(self) -> None:
        """Delete load folders written by this instance that the table no longer references."""
        used_loads = self._used_loads()
        for load_folder in self._own_folders:
            if load_folder.name not in used_loads:
                load_folder.remove()
        self._own_folders = [
            load_folder
            for load_folder in self._own_folders
            if load_folder.name in used_loads
        ]

    def unused_loads(self) -> list[str]:
        """Return the paths of superseded loads, abandoned loads and replaced partitions for a retention job."""
        used_loads, used_folders, unused = self._used_loads(), set(self.folders), []
        for name in self.root.names():
            if name in used_loads:
                unused += [
                    folder
                    for folder in self._folders_in(name)
                    if folder not in used_folders
                ]
            elif name.startswith(f"{LOAD_ID}="):
                unused.append(name)
        return [f"{self.root.path}/{folder}" for folder in unused]

    def _folders_in(self, load: str) -> list[str]:
        if self.partition_by is None:
            return [load] if (self.root / load).exists() else []
        return [
            f"{load}/{name}"
            for name in (self.root / load).names()
            if name.startswith(f"{self.partition_by}=")
        ]

    def _used_loads(self) -> set[str]:
        return {folder.partition("/")[0] for folder in self.folders}

    def _written(self, data: DataFrame | Draft) -> list[str]:
        return (data if isinstance(data, Draft) else self.draft(data)).folders

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(LOAD_ID, TEXT)])
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.root.path)
        return reader.parquet(
            *(f"{self.root.path}/{folder}" for folder in folders)
        ).selectExpr(*schema.names)

    def _commit(
        self,
        folders: list[str],
        notes: Mapping | None = None,
        schema: StructType | None = None,
    ) -> None:
        schema = schema or self.schema
        notes = {**self.notes, **(notes or {})}
        self._commits.add(
            {"schema": schema.jsonValue(), "folders": folders, "notes": notes}
        )


def _parse_partition_value(folder: str) -> str:
    """Extract the partition value from a path such as `load_id=<id>/month_key=202401`; empty if unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]
