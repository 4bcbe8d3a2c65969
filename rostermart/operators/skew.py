"""Size checks and hot-key handling for joins and other shuffles."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from rostermart.functions.names import unique_column_name
from rostermart.sources.scratch import materialize

# A key is hot if it has at least this share of the rows, or one partition's share if that is smaller.
# This caps the number of hot keys at 200 or the partition count, whichever is larger.
HOT_KEY_MIN_SHARE = 0.005
SAMPLE_FRACTION = 0.02

# Spark estimates sizes from compressed files, whose rows can be dozens of times larger in memory.
# An estimate is trusted without measuring only if it is below this fraction of the broadcast threshold.
TRUSTED_ESTIMATE_RATIO = 0.01

# Target compressed bytes per task, small enough to hash or sort comfortably.
TASK_BYTES = 4 * 2**20

# Maximum number of tasks per shuffle, unless `spark.sql.shuffle.partitions` is higher.
MAX_TASKS = 10_000


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the uncompressed rows are within `spark.sql.autoBroadcastJoinThreshold`.

    They are measured, in one pass, if Spark's estimate is within the limit but not far below it.
    """
    estimate = _estimate_size_bytes(rows)
    threshold = _get_broadcast_threshold(rows)
    return estimate <= threshold and (
        estimate <= threshold * TRUSTED_ESTIMATE_RATIO
        or _measure_size_bytes(rows) <= threshold
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a join's right side as broadcast or shuffle, so neither side is broadcast on Spark's estimate alone."""
    return broadcast(df) if fits_broadcast(df) else hint_shuffle_join(df)


def hint_shuffle_join(df: DataFrame, num_partitions: int = 1) -> DataFrame:
    """Hint a join's right side so both sides are shuffled, or keep their `num_partitions` from `repartition_by_keys`.

    A shuffle hash join avoids sorting the left side. Its hash table can't spill, though, so a
    sort-merge join is used unless each partition of `df` is small.
    """
    num_partitions = max(num_partitions, _get_min_partitions(df))
    return df.hint(
        "shuffle_hash"
        if _estimate_size_bytes(df) <= num_partitions * TASK_BYTES
        else "merge"
    )


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a result derived from a large input; leave a cheap one lazy.

    Downstream steps can then reuse it without recomputing it, and joins see its actual size.
    For example, Spark estimates the few distinct departments of a huge table to be nearly as large
    as the table, and would shuffle the other side of a join before correcting that estimate.
    """
    return (
        rows
        if _estimate_size_bytes(rows) <= _get_broadcast_threshold(rows)
        else materialize(rows)
    )


def estimate_shuffle_partitions(*dfs: DataFrame) -> int:
    """Estimate a shuffle partition count that keeps the partition size constant as the inputs grow."""
    num_partitions = sum(map(_estimate_source_bytes, dfs)) // TASK_BYTES + 1
    return min(num_partitions, max(MAX_TASKS, _get_shuffle_partitions(dfs[0])))


def repartition_by_keys(
    rows: DataFrame, keys: Iterable[str], num_partitions: int
) -> DataFrame:
    """Repartition by `keys` if needed, so the next join, aggregation or window has at least `num_partitions`.

    Otherwise AQE coalesces by compressed size, which can put millions of narrow rows in one partition.
    """
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > _get_min_partitions(rows)
        else rows
    )


def find_frequent_values(rows: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values whose row count (`value_rows`) is at least `min_share` of `total_rows`.

    The result has at most 1 / `min_share` rows.
    """
    counts = rows.groupBy(column).agg(count("*").alias("value_rows"))
    counts = counts.withColumn("total_rows", counts.agg(F.sum("value_rows")).scalar())
    return counts.where(col("value_rows") >= col("total_rows") * min_share)


def build_hot_key_predicate(
    rows: DataFrame, keys: list[str], num_partitions: int = 1
) -> Column | None:
    """Return a predicate matching the hot keys found in a sample of `rows`, or None if there are none.

    A key with at least 1 / `num_partitions` of the rows also counts as hot.
    """
    key_hash = xxhash64(*keys)
    sample_df = rows.select(key_hash.alias("key_hash")).sample(SAMPLE_FRACTION, seed=0)
    hot_hashes = [
        row.key_hash
        for row in find_frequent_values(
            sample_df, "key_hash", min(HOT_KEY_MIN_SHARE, 1 / num_partitions)
        ).collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def salt_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], num_partitions: int = 1
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of `rows` across all shuffle partitions, and replicate their `lookup_df` rows per salt.

    Returns both sides and their join keys. Hot keys are detected from a sample of `rows`. Sampling
    only affects partition balance, since the join is correct regardless of which keys are salted.
    """
    is_hot = build_hot_key_predicate(rows, keys, num_partitions)
    if is_hot is None:
        return rows, lookup_df, keys
    num_salts = max(num_partitions, _get_shuffle_partitions(rows))
    # Salting by input partition also separates identical rows. Unlike a random salt it doesn't
    # depend on row order, so a retried task sends every row to the same shuffle partition.
    salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    salt_values = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    salt_col = unique_column_name(rows, "_salt")
    return (
        rows.withColumn(salt_col, salt),
        lookup_df.withColumn(salt_col, explode(salt_values)),
        [*keys, salt_col],
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Sum the known sizes of the query plan's leaf nodes, so joins don't inflate the estimate."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
    return sum(
        size for size in sizes if size < rows.sparkSession._jconf.defaultSizeInBytes()
    )


def _measure_size_bytes(rows: DataFrame) -> int:
    """Measure the size as eight bytes per row and per value, plus the byte length of each string."""
    string_lengths = (
        coalesce(octet_length(name), lit(0))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    return (
        rows.agg(F.sum(sum(string_lengths, lit(8 + 8 * len(rows.columns))))).collect()[
            0
        ][0]
        or 0
    )


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_min_partitions(rows: DataFrame) -> int:
    """Return the minimum partition count that AQE coalesces a shuffle to, about one per core."""
    return min(
        _get_shuffle_partitions(rows), rows.sparkSession.sparkContext.defaultParallelism
    )
