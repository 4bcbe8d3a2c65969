"""Surrogate key generation."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, pmod, split, xxhash64

KEY_BUCKETS = 2048


def assign_surrogate_keys(
    new_df: DataFrame,
    existing_df: DataFrame,
    surrogate_key: str,
    natural_key: Sequence[str],
) -> DataFrame:
    """Assign consecutive keys to `new_df`, starting after the maximum `surrogate_key` in `existing_df`.

    `natural_key` must be unique in `new_df`. Rows are numbered within hash buckets of that key, and
    only the bucket sizes are collected, so no single task processes all rows. The keys are
    deterministic regardless of partitioning or task retries. `new_df` is read twice.
    """
    bucketed = new_df.withColumn(
        "_bucket", pmod(xxhash64(*natural_key), lit(KEY_BUCKETS))
    )
    max_key = existing_df.agg(coalesce(F.max(surrogate_key), lit(0))).scalar()
    bucket_counts = (
        bucketed.groupBy("_bucket").count().withColumn("greatest", max_key).collect()
    )
    sizes = [0] * KEY_BUCKETS
    for row in bucket_counts:
        sizes[row["_bucket"]] = row["count"]
    offsets = accumulate(
        sizes[:-1], initial=bucket_counts[0]["greatest"] if bucket_counts else 0
    )
    # A single string literal needs only one JVM call, and is constant-folded into an array once.
    offset_array = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    row_number = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(*natural_key)
    )
    key_value = get(offset_array, col("_bucket").cast("int")) + row_number
    return bucketed.select(key_value.alias(surrogate_key), *new_df.columns)
