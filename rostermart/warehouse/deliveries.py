"""Ingest a delivery of CSV files into the warehouse."""

from collections.abc import Collection, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, mode, struct, to_csv, when, xxhash64

from rostermart.errors import LoadError
from rostermart.operators.calendar import count_holidays
from rostermart.operators.joins import lookup_join
from rostermart.schemas import (
    BIGINT,
    CSV_FEEDS,
    DELIVERY_COLUMN,
    DIM_DATE,
    EMPLOYEE_FEED,
    MIN_FINGERPRINT,
    HOLIDAY_FEED,
    TEXT,
    Feed,
    Field,
    to_struct_type,
)
from rostermart.session import run_concurrently
from rostermart.sources.csv_files import (
    ACCEPTED,
    LINE_FIELDS,
    SKIPPED,
    delivered_lines,
    parse_lines,
)
from rostermart.sources.extracts import Extracts
from rostermart.sources.folders import Folder, OwnedFolder
from rostermart.sources.scratch import materialized
from rostermart.sources.tables import Table, create_df_from_records
from rostermart.warehouse.dimension_loads import (
    ensure_calendar,
    load_calendar,
    get_merged_extract_dates,
)
from rostermart.warehouse.staging import (
    get_loaded_fingerprints,
    load_feeds,
    reset_staging,
    build_staging_metadata,
)
from rostermart.warehouse.store import Warehouse

_FILE_DELIVERY_SCHEMA = to_struct_type(
    (Field("file_name", TEXT), Field(DELIVERY_COLUMN, BIGINT))
)
QUARANTINE_SCHEMA = to_struct_type(
    (*LINE_FIELDS, Field("reason", TEXT), Field(DELIVERY_COLUMN, BIGINT))
)


def quarantine_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Open the table of a feed's rejected lines, with file, line number and reason, partitioned by delivery."""
    return warehouse.open(
        f"quarantine_{feed.label}", QUARANTINE_SCHEMA, DELIVERY_COLUMN
    )


def compute_file_fingerprints(lines_df: DataFrame) -> dict[str, int]:
    """Fingerprint each file by its name and content, independent of its location and of other files."""
    line_hash = xxhash64("file_name", col("line_no").cast(BIGINT), "line_text")
    hash_sums = (
        lines_df.groupBy("file_name")
        .agg(F.sum(line_hash.cast("decimal(20,0)")))
        .collect()
    )
    return {
        name: MIN_FINGERPRINT + int(hash_sum) % 2**62 for name, hash_sum in hash_sums
    }


def build_file_delivery_lookup(
    spark: SparkSession, fingerprints: Mapping[str, int]
) -> DataFrame:
    """Build a lookup table from `file_name` to delivery number, which is the file's fingerprint."""
    return create_df_from_records(
        spark,
        [
            {"file_name": name, DELIVERY_COLUMN: fingerprint}
            for name, fingerprint in fingerprints.items()
        ],
        _FILE_DELIVERY_SCHEMA,
    )


def ingest_lines(
    warehouse: Warehouse,
    feed: Feed,
    lines_df: DataFrame,
    fingerprints: Mapping[str, int],
) -> None:
    """Overwrite the feed's staging table with the given files' accepted lines, and quarantine the rejected ones.

    Lines are parsed once and written partitioned by outcome. The accepted partition is then moved
    into the staging table, so the bulk of the delivery is written only once.
    """
    staging = warehouse.staging(feed)
    temp_dir = OwnedFolder(staging.root, "_sorting-")
    (
        parse_lines(
            lookup_join(
                lines_df,
                build_file_delivery_lookup(warehouse.spark, fingerprints),
                "file_name",
            ),
            feed,
        )
        .withColumnRenamed("outcome", "reason")
        .withColumn("line_text", when(col("reason") != ACCEPTED, col("line_text")))
        .withColumn("line_no", col("line_no").cast("int"))
        .write.partitionBy("reason")
        .parquet(temp_dir.path)
    )
    load_dir = staging.new_load_folder()
    accepted_dir = temp_dir / f"reason={ACCEPTED}"
    if accepted_dir.exists():
        accepted_dir.move_to(load_dir)
    remaining_df = warehouse.spark.read.schema(QUARANTINE_SCHEMA).parquet(temp_dir.path)
    quarantine_table(warehouse, feed).replace_partitions(
        remaining_df.where(col("reason") != SKIPPED), fingerprints.values()
    )
    staging.overwrite(
        staging.draft_of(load_dir), build_staging_metadata(fingerprints.values())
    )
    temp_dir.remove()


def deduplicate_employee_extract(
    warehouse: Warehouse, as_of: date | None = None
) -> None:
    """Consolidate the staged employee rows into a single extract with one distinct state per employee.

    Rows without an ID, and all rows of an ID with conflicting values, are quarantined. The rest are
    dated `as_of`, which defaults to the most common load date, moved past every merged extract if needed.
    """
    staging = warehouse.staging(EMPLOYEE_FEED)
    quarantine = quarantine_table(warehouse, EMPLOYEE_FEED)
    staged_df = staging.read()
    if not staging.folders:
        return
    state_counts_df = (
        staged_df.select(*EMPLOYEE_FEED.columns)
        .distinct()
        .groupBy("employee_id")
        .count()
    )
    with materialized(state_counts_df.where("count > 1"), "conflicts") as conflicts_df:
        reason = when(isnull("employee_id"), "missing_id").when(
            col("count") > 1, "conflicting_rows"
        )
        flagged_df = lookup_join(
            staged_df, conflicts_df, "employee_id", "left"
        ).withColumn("reason", reason)
        line_text = to_csv(struct(*EMPLOYEE_FEED.columns), {"escape": '"'})
        rejected_df = flagged_df.where("reason IS NOT NULL").withColumn(
            "line_text", line_text
        )
        extract_date = as_of or _resolve_extract_date(warehouse, staged_df)
        run_concurrently(
            warehouse.spark,
            lambda: quarantine.append(rejected_df),
            lambda: staging.overwrite(
                flagged_df.where("reason IS NULL").withColumn(
                    "load_date", lit(extract_date)
                )
            ),
        )


def load_delivery(
    warehouse: Warehouse,
    delivery_dir: str,
    as_of: date | None = None,
    snapshots: bool = True,
    feeds: Collection[Feed] = (*CSV_FEEDS, HOLIDAY_FEED),
) -> None:
    """Load the files for the given `feeds` from a delivery directory into the star schema.

    Files are identified by name and content, so each loads once even if more are added later.
    Call again to resume an interrupted load. If `snapshots` is false, headcount snapshots are left unchanged.
    """

    def stage_feed(feed: Feed) -> None:
        warehouse.staging(feed).truncate(build_staging_metadata([]))
        if feed in feeds:
            _stage_new_files(warehouse, delivery_dir, feed)
        if feed is EMPLOYEE_FEED:
            deduplicate_employee_extract(warehouse, as_of)

    if HOLIDAY_FEED in feeds:
        stage_feed(HOLIDAY_FEED)
        _load_holidays(warehouse, delivery_dir)
    if any(feed in feeds for feed in CSV_FEEDS):
        load_feeds(warehouse, stage_feed, snapshots)


def _stage_new_files(warehouse: Warehouse, delivery_dir: str, feed: Feed) -> None:
    loaded_fingerprints = get_loaded_fingerprints(warehouse, feed)
    with delivered_lines(warehouse.spark, delivery_dir, feed) as lines_df:
        if new_files := {
            name: fingerprint
            for name, fingerprint in compute_file_fingerprints(lines_df).items()
            if fingerprint not in loaded_fingerprints
        }:
            ingest_lines(warehouse, feed, lines_df, new_files)


def _load_holidays(warehouse: Warehouse, delivery_dir: str) -> None:
    """Apply the staged holidays to the calendar and record its counts. Holidays may also arrive as Parquet."""
    staging = warehouse.staging(HOLIDAY_FEED)
    calendar = warehouse.table(DIM_DATE)
    if (
        Folder(warehouse.spark, delivery_dir) / f"{HOLIDAY_FEED.name}.parquet"
    ).exists():
        staging.append(Extracts(warehouse.spark, delivery_dir).holidays)
    if staging.folders:
        ensure_calendar(warehouse)
        load_calendar(warehouse, staging.read())
        calendar.note({"counts": count_holidays(calendar.read()).first().asDict()})
    reset_staging(warehouse, HOLIDAY_FEED)


def _resolve_extract_date(warehouse: Warehouse, staged_df: DataFrame) -> date:
    most_common_date = staged_df.agg(mode("load_date", deterministic=True)).first()[0]
    candidates = [
        most_common_date,
        *(day + timedelta(days=1) for day in get_merged_extract_dates(warehouse)),
    ]
    if not any(candidates):
        raise LoadError(
            "The first employee extract has no load date; give one as `as_of`"
        )
    return max(filter(None, candidates))
