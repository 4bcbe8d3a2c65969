"""Detect records that have not been ingested yet, regardless of load date or source file.

Each delivery is summarized by its row count and a checksum of its record ids. Deliveries that
match their ingested summary are skipped, new deliveries are ingested in full, and only changed
deliveries (for example, those with a late-arriving part) are compared row by row.
"""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from rostermart.functions.dates import date_key
from rostermart.schemas import BIGINT, DELIVERY_COLUMN, Feed
from rostermart.sources.scratch import materialize

RECORD_HASH = "record_hash"
DEDUP_KEY = [DELIVERY_COLUMN, RECORD_HASH]


class Tally(NamedTuple):
    """Row count and checksum, both additive across the parts of a delivery."""

    rows: int = 0
    checksum: int = 0

    def plus(self, other: "Tally") -> "Tally":
        return Tally(self.rows + other.rows, self.checksum + other.checksum)


class IncrementalBatch(NamedTuple):
    """Records not yet ingested, with their row count and checksum per delivery."""

    rows: DataFrame
    tallies: dict[int, Tally]


def add_delivery_number(df: DataFrame) -> DataFrame:
    """Add a delivery number derived from each extract row's `load_date`."""
    return df.withColumn(DELIVERY_COLUMN, date_key("load_date").cast(BIGINT))


def delivery_date(number: int) -> date:
    return date.fromisoformat(f"{number:08d}")


def add_record_hash(df: DataFrame, feed: Feed) -> DataFrame:
    """Add a hash of the record id. Within a delivery, rows with the same hash are duplicates."""
    return df.withColumn(RECORD_HASH, xxhash64(feed.record_id))


def summarize_deliveries(df: DataFrame) -> dict[int, Tally]:
    """Compute each delivery's row count and checksum in one pass over `add_record_hash` output."""
    summary_df = df.groupBy(DELIVERY_COLUMN).agg(
        F.count("*"), F.sum(col(RECORD_HASH).cast("decimal(20,0)"))
    )
    return {
        delivery: Tally(count, int(checksum))
        for delivery, count, checksum in summary_df.collect()
    }


def find_new_records(
    incoming_df: DataFrame,
    ingested_df: DataFrame,
    ingested_summaries: Mapping[int, Tally],
) -> IncrementalBatch:
    """Return incoming records not yet ingested. Duplicates beyond the ingested count are treated as new."""
    summaries = summarize_deliveries(incoming_df)
    new_summaries = {
        delivery: summary
        for delivery, summary in summaries.items()
        if delivery not in ingested_summaries
    }
    new_deliveries_df = incoming_df.where(
        col(DELIVERY_COLUMN).isin(list(new_summaries))
    )
    changed_deliveries = [
        delivery
        for delivery, summary in summaries.items()
        if ingested_summaries.get(delivery, summary) != summary
    ]
    if not changed_deliveries:
        return IncrementalBatch(new_deliveries_df, new_summaries)
    incoming_df, ingested_df = (
        df.where(col(DELIVERY_COLUMN).isin(changed_deliveries))
        for df in (incoming_df, ingested_df)
    )
    new_keys_df = incoming_df.select(DEDUP_KEY).exceptAll(ingested_df.select(DEDUP_KEY))
    late_df = materialize(
        new_keys_df.join(incoming_df.dropDuplicates(DEDUP_KEY), DEDUP_KEY), "late-rows"
    )
    return IncrementalBatch(
        new_deliveries_df.unionByName(late_df),
        new_summaries | summarize_deliveries(late_df),
    )
