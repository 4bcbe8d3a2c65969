"""Look up the existing records that corrections apply to, and upsert the current attendance table."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from rostermart.functions.bitsets import bit_set, has_bit
from rostermart.functions.dates import date_array, date_key
from rostermart.operators.joins import lookup_join, union_by_name
from rostermart.operators.latest import record_grouping_keys
from rostermart.operators.skew import materialize_if_large
from rostermart.schemas import ATTENDANCE_FEED, BIGINT, DATE
from rostermart.sources.tables import Table, create_empty_df
from rostermart.warehouse.store import Warehouse

ATTENDANCE_KEY = "attendance_id"
VALUE_COLUMNS = (
    "employee_id",
    "attendance_date",
    "attendance_code",
    "hours_worked",
    "department",
    "load_date",
)
PARTITION = "shard"

# Number of ID hash buckets per delivery. The shard number encodes both the delivery and the bucket.
ID_BUCKETS = 8
MAX_ID_BUCKETS = 10_000

# Up to this many of the smallest candidate IDs use point lookups; the rest use a single range predicate.
MAX_POINT_LOOKUPS = 200

CURRENT_ATTENDANCE_SCHEMA = StructType(
    [
        *(ATTENDANCE_FEED.schema[name] for name in (ATTENDANCE_KEY, *VALUE_COLUMNS)),
        StructField("first_load_date", DATE),
        StructField("corrections", BIGINT),
        StructField("load_dates", ArrayType(DATE)),
        StructField(PARTITION, BIGINT),
    ]
)


class MatchResult(NamedTuple):
    """The existing rows that match incoming IDs, the incoming load dates, and the metadata to commit."""

    rows: DataFrame
    days: list[date]
    notes: dict


def match_existing_records(
    table: Table, incoming_df: DataFrame, key: str
) -> MatchResult:
    """Look up incoming record IDs in a table that grows with every delivery and whose files are sorted by ID.

    The table tracks its maximum ID as a high-water mark, so IDs above it need no lookup. The rest are
    pushed down as a filter, letting Parquet skip pages that cannot match. A few corrections therefore
    read only a few pages regardless of age, and with sequential IDs most matches are in recent files.
    """
    incoming_max_id, load_dates = incoming_df.agg(
        F.max(key), sort_array(collect_set("load_date"))
    ).collect()[0]
    stored_max_id = table.notes.get("greatest_id")
    metadata = {
        "greatest_id": max(
            (
                max_id
                for max_id in (stored_max_id, incoming_max_id)
                if max_id is not None
            ),
            default=None,
        )
    }
    matched_df = create_empty_df(table.spark, table.schema)
    if stored_max_id is not None:
        candidates_df = materialize_if_large(
            incoming_df.select(key).where(col(key) <= stored_max_id).distinct()
        )
        if lookup_ids := [
            row[key] for row in candidates_df.orderBy(key).take(MAX_POINT_LOOKUPS)
        ]:
            scan_filter = col(key).isin(lookup_ids) | (
                lit(len(lookup_ids) == MAX_POINT_LOOKUPS) & (col(key) > lookup_ids[-1])
            )
            matched_df = lookup_join(
                table.read().where(scan_filter),
                candidates_df,
                key,
                "left_semi",
                skewed=False,
            )
    return MatchResult(matched_df, load_dates, metadata)


def open_current_attendance_table(warehouse: Warehouse) -> Table:
    """Open the table with one row per attendance record, partitioned by first delivery and ID bucket."""
    return warehouse.open("attendance_current", CURRENT_ATTENDANCE_SCHEMA, PARTITION)


def upsert_attendance(
    warehouse: Warehouse, incoming_df: DataFrame, buckets: int = ID_BUCKETS
) -> None:
    """Insert new records and update existing ones in a single commit.

    Each record tracks the deliveries it appeared in, so deliveries may be replayed, split or
    out of order. Only shards containing an updated record are rewritten. The number of `buckets`
    may change between calls; a divisor of `spark.sql.shuffle.partitions` produces the fewest files.
    """
    if not 1 <= buckets <= MAX_ID_BUCKETS:
        raise ValueError(f"There can be 1 to {MAX_ID_BUCKETS} buckets, not {buckets}")
    table = open_current_attendance_table(warehouse)
    existing_df, load_dates, metadata = match_existing_records(
        table, incoming_df, ATTENDANCE_KEY
    )
    existing_df = materialize_if_large(existing_df)
    affected_shards = existing_df.agg(collect_set(PARTITION)).collect()[0][0]
    unchanged_df = lookup_join(
        table.read_folders(table.folders_of(affected_shards)),
        existing_df.select(ATTENDANCE_KEY),
        ATTENDANCE_KEY,
        "left_anti",
        skewed=False,
    )
    output_df = _merged(existing_df, incoming_df, load_dates, buckets).unionByName(
        unchanged_df
    )
    table.append(
        output_df.sortWithinPartitions(PARTITION, ATTENDANCE_KEY),
        metadata,
        replacing=affected_shards,
    )


def _merged(
    existing_df: DataFrame, incoming_df: DataFrame, load_dates: list[date], buckets: int
) -> DataFrame:
    """Merge each record's incoming rows and its existing row, if any, into a single row."""
    delivery_dates = date_array(load_dates)
    indexed_df = incoming_df.select(
        ATTENDANCE_KEY,
        *VALUE_COLUMNS,
        (array_position(delivery_dates, col("load_date")) - 1).alias("place"),
    )
    incoming_dates = F.filter(delivery_dates, lambda _, index: has_bit("places", index))
    # Fast path: nearly all records appear in only one delivery and can skip the array operations.
    all_load_dates = when(
        expr("first_load_date = load_date"), array("load_date")
    ).otherwise(
        sort_array(array_union(coalesce("seen_before", array()), incoming_dates))
    )
    # The shuffle partitions records by this same hash, so each task writes to only a few buckets.
    shard = date_key("first_load_date").cast(BIGINT) * MAX_ID_BUCKETS + pmod(
        F.hash(*record_grouping_keys(ATTENDANCE_KEY)), buckets
    )
    return (
        union_by_name([indexed_df, existing_df])
        .groupBy(*record_grouping_keys(ATTENDANCE_KEY))
        .agg(
            max_by(struct(*VALUE_COLUMNS), "load_date").alias("latest"),
            F.min(coalesce("first_load_date", "load_date")).alias("first_load_date"),
            F.max("load_dates").alias("seen_before"),
            bit_set("place", len(load_dates)).alias("places"),
        )
        .select("*", "latest.*")
        .withColumn("load_dates", all_load_dates)
        .withColumns({"corrections": expr("size(load_dates) - 1L"), PARTITION: shard})
        .select(*CURRENT_ATTENDANCE_SCHEMA.names)
    )
