"""SCD Type 2 operators: one row per version of a dimension member, valid over a date range.

The input is *snapshots*: rows with the dimension's column names and a `load_date`.
A batch may contain any number of extracts, and produces the same history as loading them one by one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lead, lit, row_number, when

from rostermart.operators.joins import VALIDITY_COLUMNS, union_by_name, update_from
from rostermart.operators.keys import assign_surrogate_keys
from rostermart.operators.skew import broadcast_if_small
from rostermart.schemas import MIN_EFFECTIVE_DATE, MAX_EFFECTIVE_DATE, TEXT
from rostermart.sources.scratch import materialize

# Conditions that flag an invalid version. Most would make an as-of join silently drop or duplicate facts.
SCD2_VIOLATION_CONDITIONS = {
    "not_backdated": f"previous_tracked IS NULL AND effective_start_date > DATE '{MIN_EFFECTIVE_DATE}'",
    "empty_range": "effective_start_date >= effective_end_date",
    "gap": "effective_start_date > previous_end",
    "overlap": "effective_start_date < previous_end",
    "wrongly_current": "is_current AND NOT is_last",
    "last_not_open": f"is_last AND NOT (is_current AND effective_end_date = DATE '{MAX_EFFECTIVE_DATE}')",
    "no_change": "tracked = previous_tracked",
}


@dataclass(frozen=True)
class Scd2Config:
    """SCD2 settings for a dimension. A change in any `tracked` column creates a new version."""

    surrogate_key: str
    natural_key: str
    tracked: tuple[str, ...]


def detect_changes(
    dimension: DataFrame | None,
    snapshots: DataFrame,
    tracking: Scd2Config,
    has_copies: bool = True,
) -> DataFrame:
    """Return the snapshots that start a new version, flagging each member's first with `is_first`.

    Each snapshot is compared with the previous one, falling back to the stored current version.
    Snapshots that aren't newer than that version are ignored, which makes the merge idempotent.
    Rows are deduplicated before the window, leaving at most one per member and day.
    That costs an extra shuffle, so pass `has_copies=False` if the snapshots are already distinct.
    """
    natural_key = tracking.natural_key
    window = Window.partitionBy(natural_key).orderBy("load_date")
    df = snapshots.distinct() if has_copies else snapshots.repartition(natural_key)
    df = df.withColumn("_tracked", _comparison_key(snapshots, tracking.tracked))
    previous_tracked = lag("_tracked").over(window)
    if dimension is not None:
        current_versions = dimension.where("is_current").select(
            natural_key,
            "effective_start_date",
            _comparison_key(dimension, tracking.tracked).alias("_stored"),
        )
        df = df.join(broadcast_if_small(current_versions), natural_key, "left").where(
            "effective_start_date IS NULL OR load_date > effective_start_date"
        )
        previous_tracked = coalesce(previous_tracked, "_stored")
    return (
        df.withColumn("_before", previous_tracked)
        .where("_before IS NULL OR _before != _tracked")
        .selectExpr(*snapshots.columns, "_before IS NULL AS is_first")
    )


def build_versions(
    changes: DataFrame, tracking: Scd2Config, backdate: bool = True
) -> DataFrame:
    """Convert changed rows into versions, each ending on the start date of the next.

    With `backdate`, a member's first version starts at `MIN_EFFECTIVE_DATE`, so facts dated
    before the member was first loaded still match a version.
    """
    next_start = lead("load_date").over(
        Window.partitionBy(tracking.natural_key).orderBy("load_date")
    )
    start = col("load_date")
    if backdate:
        start = when(col("is_first"), MIN_EFFECTIVE_DATE).otherwise(start)
    return changes.withColumns(
        {
            "effective_start_date": start,
            "effective_end_date": coalesce(next_start, lit(MAX_EFFECTIVE_DATE)),
            "is_current": next_start.isNull(),
        }
    ).drop("load_date", "is_first")


def scd2_close(
    dimension: DataFrame, opened: DataFrame, tracking: Scd2Config
) -> DataFrame:
    """Close each member's current version on the start date of its earliest version in `opened`."""
    natural_key = tracking.natural_key
    end_dates = opened.groupBy(natural_key).agg(
        F.min("effective_start_date").alias("day")
    )
    assignments = {"effective_end_date": "day", "is_current": lit(False)}
    closed = update_from(
        dimension.where("is_current"), end_dates, natural_key, assignments
    )
    return closed.unionByName(dimension.where("NOT is_current"))


def scd2_insert(
    dimension: DataFrame, opened: DataFrame, tracking: Scd2Config
) -> DataFrame:
    """Return the rows to insert: the `opened` versions, with surrogate keys not yet used in the dimension."""
    version_key = [tracking.natural_key, "effective_end_date"]
    return assign_surrogate_keys(opened, dimension, tracking.surrogate_key, version_key)


def scd2_backdate(
    dimension: DataFrame, tracking: Scd2Config, start_date: date = MIN_EFFECTIVE_DATE
) -> DataFrame:
    """Backdate each member's earliest version to `start_date`, for a history loaded without backdating."""
    window = Window.partitionBy(tracking.natural_key).orderBy("effective_end_date")
    new_start = when(row_number().over(window) == 1, start_date).otherwise(
        col("effective_start_date")
    )
    return dimension.withColumn("effective_start_date", new_start)


def scd2_merge(
    dimension: DataFrame,
    snapshots: DataFrame,
    tracking: Scd2Config,
    backdate: bool = True,
) -> DataFrame:
    """Merge a batch of snapshots into the dimension. Members missing from the batch are unchanged."""
    opened = build_versions(
        detect_changes(dimension, snapshots, tracking), tracking, backdate
    )
    return scd2_extend(
        dimension, materialize(opened, "versions"), tracking, used_keys=dimension
    )


def scd2_extend(
    dimension: DataFrame, opened: DataFrame, tracking: Scd2Config, used_keys: DataFrame
) -> DataFrame:
    """Close superseded versions and append the `opened` ones, with surrogate keys above those in `used_keys`."""
    return union_by_name(
        [
            scd2_close(dimension, opened, tracking),
            scd2_insert(used_keys, opened, tracking),
        ]
    )


def scd2_replace(
    dimension: DataFrame,
    histories: DataFrame,
    tracking: Scd2Config,
    used_keys: DataFrame,
) -> DataFrame:
    """Replace the full history of each member in `histories`. Versions with an unchanged start date keep their key."""
    version_key = [tracking.natural_key, "effective_start_date"]
    existing = dimension.select(
        *version_key,
        *(name for name in dimension.columns if name not in histories.columns),
    )
    existing = broadcast_if_small(existing)
    replaced_keys = broadcast_if_small(histories.select(tracking.natural_key))
    unchanged = dimension.join(replaced_keys, tracking.natural_key, "left_anti")
    inserted = scd2_insert(
        used_keys, histories.join(existing, version_key, "left_anti"), tracking
    )
    return union_by_name([unchanged, histories.join(existing, version_key), inserted])


def find_shortened_versions(
    before: DataFrame, after: DataFrame, tracking: Scd2Config
) -> DataFrame:
    """Return the keys of versions that a merge closed, shortened or removed, with their first invalid date as `since`."""
    surrogate_key = tracking.surrogate_key
    end_dates = after.select(surrogate_key, col("effective_end_date").alias("new_end"))
    invalid_from = coalesce("new_end", "effective_start_date")
    shortened = before.join(broadcast_if_small(end_dates), surrogate_key, "left").where(
        invalid_from < col("effective_end_date")
    )
    return shortened.select(
        surrogate_key, tracking.natural_key, invalid_from.alias("since")
    )


def find_successor_versions(
    shortened: DataFrame, dimension: DataFrame, tracking: Scd2Config
) -> DataFrame:
    """Map each key from `find_shortened_versions` to the `new_key` and validity of the versions that supersede it."""
    surrogate_key = tracking.surrogate_key
    natural_key = tracking.natural_key
    expired = shortened.groupBy(surrogate_key, natural_key).agg(
        F.min("since").alias("since")
    )
    versions = broadcast_if_small(
        dimension.select(
            natural_key, col(surrogate_key).alias("new_key"), *VALIDITY_COLUMNS
        )
    )
    return (
        expired.join(versions, natural_key)
        .where(f"new_key != {surrogate_key} AND effective_end_date > since")
        .drop(natural_key, "since")
    )


def count_scd2_violations(dimension: DataFrame, tracking: Scd2Config) -> DataFrame:
    """Count `checked_versions` and `failed_versions` for each SCD2 integrity rule (`rule_name`)."""
    window = Window.partitionBy(tracking.natural_key).orderBy(
        "effective_start_date", "effective_end_date"
    )
    versions = dimension.withColumn(
        "tracked", _comparison_key(dimension, tracking.tracked)
    ).withColumns(
        {
            "previous_end": lag("effective_end_date").over(window),
            "previous_tracked": lag("tracked").over(window),
            "is_last": lead("tracked").over(window).isNull(),
        }
    )
    violation_counts = (
        f"count_if({condition}) AS {name}"
        for name, condition in SCD2_VIOLATION_CONDITIONS.items()
    )
    return (
        versions.selectExpr("count(*) AS checked_versions", *violation_counts)
        .unpivot(
            "checked_versions",
            list(SCD2_VIOLATION_CONDITIONS),
            "rule_name",
            "failed_versions",
        )
        .select("rule_name", "checked_versions", "failed_versions")
    )


def _comparison_key(df: DataFrame, tracked_cols: Sequence[str]) -> Column:
    """Combine the tracked columns into a struct for comparison, treating null strings as empty."""
    values = (
        f"coalesce({name}, '')" if df.schema[name].dataType == TEXT else name
        for name in tracked_cols
    )
    return expr(f"struct({', '.join(values)})")
