"""Shared similarity join steps: exact deduplication, tiled pairwise comparison and component labelling.

Identical items are collapsed into one *node*. Nodes are compared within groups, and each task emits
only a node's link count and the minimum node ID reachable within that task. This keeps the output
size linear even when every pair is linked.
"""

from collections.abc import Callable
from contextlib import closing

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rostermart.llm.runtime import stored
from rostermart.operators.components import connected_components
from rostermart.operators.joins import lookup_join, union_by_name
from rostermart.sources.scratch import IterationCheckpoint

# A member's role in a group. OUTER-OUTER pairs are compared elsewhere, and CORE-CORE pairs are known to be linked.
INNER, CORE, OUTER = ROLES = range(3)

# Takes two tables of members and a boolean matrix of candidate pairs, and returns the matrix of linked pairs.
Comparison = Callable[[pa.Table, pa.Table, np.ndarray], np.ndarray]


def collapse_exact_duplicates(items: DataFrame, *payload_cols: str) -> DataFrame:
    """Return one row per non-null `fingerprint` with its minimum `id` as `node`, its `copies` count and payload."""
    return (
        items.where(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("node"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in payload_cols),
        )
    )


def compare_within_groups(
    members: DataFrame, compare: Comparison, max_tile_load: int
) -> DataFrame:
    """Compare the members of each `group`, given their `node`, `copies`, `role` and memory `load`.

    Returns partial results with columns `node`, `least` and `n_links`, possibly several per node.
    A group whose load exceeds `max_tile_load` is split into single-role tiles of about that load, and
    each pair of tiles that needs comparing is processed separately. `members` is read more than once.
    """
    role = col("role")
    role_loads = (
        F.sum(when(role == role_id, col("load")).otherwise(0)) for role_id in ROLES
    )
    group_stats = members.groupBy("group").agg(
        F.sum("load").alias("total"),
        array(*(ceil(load / max_tile_load).cast("int") for load in role_loads)).alias(
            "tiles"
        ),
        F.min(when(role == CORE, col("node"))).alias("least_core"),
        F.sum(when(role == CORE, col("copies"))).alias("core_copies"),
    )
    oversized_groups = stored(
        group_stats.where(col("total") > max_tile_load).drop("total"), "crowded-groups"
    )
    members_with_stats = lookup_join(members, oversized_groups, "group", "left")

    def tile_offset(role_id):
        return aggregate(F.slice("tiles", 1, role_id), lit(0), lambda acc, x: acc + x)

    first_tile = tile_offset(role)
    n_tiles = col("tiles")[role]
    all_tiles = sequence(lit(0), tile_offset(len(ROLES)) - 1)
    partner_tiles = when(role == INNER, all_tiles).otherwise(
        array_except(all_tiles, sequence(first_tile, first_tile + n_tiles - 1))
    )
    tiled = members_with_stats.select(
        *members.columns,
        coalesce(first_tile + pmod(xxhash64("node"), n_tiles), lit(0)).alias("tile"),
        explode(coalesce(partner_tiles, array(lit(0)))).alias("partner"),
    )
    tile_pairs = tiled.withColumns(
        {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
    )

    def compare_tile_pair(tile_pair: pa.Table) -> pa.Table:
        return _compare_tiles(tile_pair.sort_by("node"), compare)

    link_stats = tile_pairs.groupBy("group", "low", "high").applyInArrow(
        compare_tile_pair, "node long, least long, n_links long"
    )
    core_members = members_with_stats.where((role == CORE) & col("tiles").isNotNull())
    return link_stats.union(
        core_members.select("node", "least_core", col("core_copies") - col("copies"))
    )


def assign_component_ids(
    items: DataFrame, nodes: DataFrame, link_stats: DataFrame
) -> DataFrame:
    """Add `n_links` and `component_id` (the minimum reachable ID) to each item. Exact duplicates count as linked."""
    link_stats = stored(link_stats, "findings")
    initial_stats = nodes.select(
        "node",
        "fingerprint",
        (col("copies") - 1).alias("n_links"),
        col("node").alias("component"),
    )
    with closing(IterationCheckpoint("edges")) as checkpoint:
        combined_stats = union_by_name(
            [
                initial_stats,
                link_stats.drop("least"),
                connected_components(link_stats, "node", "least", checkpoint),
            ]
        )
        node_totals = combined_stats.groupBy("node").agg(
            F.max("fingerprint").alias("fingerprint"),
            F.sum("n_links").alias("n_links"),
            F.min("component").alias("least"),
        )
        linked_nodes = stored(node_totals.where("n_links > 0").drop("node"), "classes")
    output_cols = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce("least", "id"),
    }
    return (
        lookup_join(items, linked_nodes, "fingerprint", "left")
        .withColumns(output_cols)
        .drop("fingerprint", "least")
    )


def _compare_tiles(tile_pair: pa.Table, compare: Comparison) -> pa.Table:
    tile_ids, nodes, copies = (
        tile_pair[name].to_numpy() for name in ("tile", "node", "copies")
    )
    low = tile_pair["low"][0].as_py()
    high = tile_pair["high"][0].as_py()
    left = np.flatnonzero(tile_ids == low)
    right = np.flatnonzero(tile_ids == high)
    is_outer = tile_pair["role"].to_numpy() == OUTER
    candidate_mask = ~np.logical_and.outer(is_outer[left], is_outer[right])
    if low == high:
        candidate_mask = np.triu(candidate_mask, 1)
    links = (
        compare(tile_pair.take(left), tile_pair.take(right), candidate_mask)
        if candidate_mask.any()
        else candidate_mask
    )

    row_mask = links.any(axis=1)
    col_mask = links.any(axis=0)
    links = links[row_mask][:, col_mask]
    left = left[row_mask]
    right = right[col_mask]
    n_links = np.zeros(len(nodes), np.int64)
    n_links[left] += links @ copies[right]
    n_links[right] += links.T @ copies[left]
    min_node_ids = nodes[_min_component_labels(links, left, right, len(nodes))]
    return pa.table({"node": nodes, "least": min_node_ids, "n_links": n_links}).filter(
        n_links > 0
    )


def _min_component_labels(
    links: np.ndarray, left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label nodes by their component's minimum index. Each pass merges each with one neighbour in another component."""
    labels = np.arange(n_nodes)
    while links.any():
        row_mask = links.any(axis=1)
        col_mask = links.any(axis=0)
        src_labels = labels[
            np.concatenate([left[row_mask], left[links.argmax(axis=0)[col_mask]]])
        ]
        dst_labels = labels[
            np.concatenate([right[links.argmax(axis=1)[row_mask]], right[col_mask]])
        ]
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
        links = links & np.not_equal.outer(labels[left], labels[right])
    return labels
