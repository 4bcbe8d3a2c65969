"""Recursive Voronoi partitioning of sets under the Jaccard distance.

Based on Jacox and Samet, "Metric Space Similarity Joins" (2008), and Das Sarma et al., "ClusterJoin" (2014).
Pivots partition a group into regions, and each set is an inner member of its nearest pivot's region.
If it is within the join radius of a set in another region, the triangle inequality puts it at most
`2 * radius` farther from that pivot than from its own. It is replicated to all regions within that
window as an outer member, so every similar pair is co-located exactly once with at least one of
the two as an inner member.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rostermart.llm.arrays import row_lengths, unpack_list_array
from rostermart.llm.links import INNER, OUTER
from rostermart.llm.overlaps import intersection_sizes
from rostermart.llm.runtime import stored
from rostermart.operators.joins import lookup_join

PIVOT_CANDIDATES = 32

# Only split a region again if it is substantially smaller than its parent. Pivots cannot separate
# a cluster of near-duplicates, so such regions fall back to tiled comparison.
MAX_SHARE_OF_PARENT = 0.8

EPSILON = 1e-9


def voronoi_regions(members_df: DataFrame, radius: float, capacity: int) -> DataFrame:
    """Partition each `group` into regions, recursively splitting those whose total `load` exceeds `capacity`.

    `members_df` also needs `node`, `role` and `shingles`; other columns are passed through. In the output,
    `group` identifies the region and `pivot_distance` is the distance to its pivot, or null if it has none.
    """
    columns = members_df.columns
    pending_df = lookup_join(
        members_df, _find_oversized_groups(members_df, capacity), "group", "left"
    )
    is_shrinking = coalesce(
        col("group_load") <= col("parent_load") * MAX_SHARE_OF_PARENT, lit(False)
    )
    finished_dfs = []
    while True:
        regions_df = stored(
            _split_groups(pending_df, columns, radius, capacity), "regions"
        )
        oversized_df = _find_oversized_groups(regions_df, capacity, "parent_load")
        to_split_df = oversized_df.where(is_shrinking).drop("parent_load")
        if to_split_df.isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs, regions_df).drop(
                "parent_load"
            )
        finished_dfs.append(lookup_join(regions_df, to_split_df, "group", "left_anti"))
        pending_df = lookup_join(regions_df, to_split_df, "group")


def assign_regions(
    distances: np.ndarray, is_inner: np.ndarray, radius: float
) -> tuple[np.ndarray, ...]:
    """Assign members to regions by pivot distance, returning member index, region index and role arrays.

    Inner members are replicated only to lower-numbered regions, so each pair is compared only once.
    """
    nearest = distances.argmin(axis=1)[:, None]
    regions = np.arange(distances.shape[1])
    in_window = distances - distances.min(axis=1, keepdims=True) <= 2 * radius + EPSILON
    member_idx, region_idx = np.nonzero(
        in_window & (~is_inner[:, None] | (regions <= nearest))
    )
    return (
        member_idx,
        region_idx,
        np.where(
            is_inner[member_idx] & (region_idx == nearest[member_idx, 0]), INNER, OUTER
        ),
    )


def _find_oversized_groups(
    members_df: DataFrame, capacity: int, *extra_keys: str
) -> DataFrame:
    grouped = members_df.groupBy("group", *extra_keys)
    sizes_df = grouped.agg(
        F.sum("load").alias("group_load"), count("*").alias("group_size")
    )
    return stored(sizes_df.where(col("group_load") > capacity), "crowded-regions")


def _split_groups(
    members_df: DataFrame, columns: list[str], radius: float, capacity: int
) -> DataFrame:
    """Run one partitioning level. Oversized groups are hashed into slices, with pivot candidates replicated to each."""
    num_slices = coalesce(ceil(col("group_load") / capacity), lit(1))
    own_slice = pmod(xxhash64("node"), num_slices)
    sample_hash = xxhash64("group", "node")
    is_candidate = pmod(sample_hash, coalesce("group_size", lit(1))) < PIVOT_CANDIDATES
    sliced_df = members_df.select(
        *columns,
        col("group_load").alias("parent_load"),
        when(is_candidate, sample_hash).alias("draw"),
        own_slice.alias("own_slice"),
        explode(
            when(is_candidate, sequence(lit(0), num_slices - 1)).otherwise(
                array(own_slice)
            )
        ).alias("slice"),
    )
    passthrough_cols = [
        *(name for name in columns if name not in ("group", "role")),
        "parent_load",
    ]

    def partition_slice(table: pa.Table) -> pa.Table:
        table = table.sort_by([("draw", "ascending"), ("node", "ascending")])
        owned_idx = np.flatnonzero(
            table["slice"].to_numpy() == table["own_slice"].to_numpy()
        )
        distances = _pivot_distances(
            unpack_list_array(table["shingles"]),
            len(table) - table["draw"].null_count,
            radius,
        )[owned_idx]
        member_idx, region_idx, roles = assign_regions(
            distances, table["role"].to_numpy()[owned_idx] == INNER, radius
        )
        group = table["group"][0].as_py()
        return (
            table.select(passthrough_cols)
            .take(owned_idx[member_idx])
            .append_column(
                "group",
                pa.array([f"{group}/{number}" for number in region_idx], pa.string()),
            )
            .append_column("role", pa.array(roles, pa.int32()))
            .append_column(
                "pivot_distance",
                pa.array(
                    distances[member_idx, region_idx],
                    mask=region_idx == distances.shape[1] - 1,
                ),
            )
        )

    schema = (
        sliced_df.select(*passthrough_cols).schema.toDDL()
        + ", group string, role int, pivot_distance double"
    )
    return sliced_df.groupBy("group", "slice").applyInArrow(partition_slice, schema)


def _pivot_distances(
    sets: list[np.ndarray], num_candidates: int, radius: float
) -> np.ndarray:
    """Select pivots from the leading candidate sets and return the set-to-pivot distance matrix.

    The most central candidates are tried first. Those within `min_separation` of a selected pivot are
    skipped, since their windows would coincide. The last column is a virtual pivot at that distance
    from every set. It captures outliers far from all pivots, which then fall outside all other windows.
    """
    min_separation = 0.8 * max(1 - 2 * radius, 0)
    sample_size = min(num_candidates, PIVOT_CANDIDATES)
    sizes = row_lengths(sets)
    intersections = intersection_sizes(sets, sets[:sample_size])
    distances = 1 - intersections / (
        np.add.outer(sizes, sizes[:sample_size]) - intersections
    )
    pivots = []
    for candidate in np.argsort(distances[:sample_size].sum(axis=1), kind="stable"):
        if (distances[candidate, pivots] > min_separation).all():
            pivots.append(candidate)
    return np.column_stack([distances[:, pivots], np.full(len(sets), min_separation)])
