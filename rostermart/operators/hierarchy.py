"""Operators for hierarchies where each `node` has at most one `parent`. Supports any depth and cycles.

Ancestor paths are traversed by pointer doubling: each iteration doubles the distance covered, so
a depth of a million takes twenty iterations. Only non-leaf nodes take part in the iterations, and
the transitive closure (all node-ancestor pairs) is never built.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest

from rostermart.operators.distribution import add_preceding_aggregate
from rostermart.operators.joins import lookup_join
from rostermart.sources.scratch import materialize


@dataclass(frozen=True)
class _AncestorPaths:
    """Resolved paths of all non-leaf nodes. `jumps[k]` maps each to its ancestor 2**k levels up."""

    parents: DataFrame
    jumps: list[DataFrame]

    @property
    def ring_members(self) -> DataFrame:
        """Nodes in a cycle, with the cycle's minimum node as `ring` and their distance to it as `position`."""
        jump_targets = self.parents.selectExpr("next AS node").distinct()
        cycle_nodes = self.parents.where("next IS NOT NULL").join(
            jump_targets, "node", "left_semi"
        )
        return cycle_nodes.selectExpr(
            "node", "least.node AS ring", "least.links AS position"
        )


def resolve_hierarchy(nodes: DataFrame) -> DataFrame:
    """Return each node's root (`top`), its `depth` below that root, and the `status` of its path.

    The status is 'rooted' if the root has no parent, and 'broken' if its parent is missing from
    `nodes`. A path that enters a cycle has no root, and its status is 'in_cycle' or 'under_cycle'.
    """
    nodes = materialize(nodes.select("node", "parent"), "nodes")
    paths = _build_ancestor_paths(nodes)
    return (
        _extend_paths(_init_paths(nodes), paths.parents)
        .join(paths.ring_members.select("node", "ring"), "node", "left")
        .selectExpr(
            "node",
            """CASE WHEN ring IS NOT NULL THEN 'in_cycle'
                    WHEN next IS NOT NULL THEN 'under_cycle'
                    WHEN is_broken THEN 'broken'
                    ELSE 'rooted' END AS status""",
            "if(next IS NULL, reached, NULL) AS top",
            "if(next IS NULL, links, NULL) AS depth",
        )
    )


def sum_descendants(nodes: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Sum the non-null `amount_cols` over the descendants of each non-leaf node.

    `levels` is the distance to the node's deepest descendant. A node is never its own descendant,
    and within a cycle every other member counts as a descendant exactly once.
    """
    nodes = materialize(
        nodes.selectExpr("node", "nullif(parent, node) AS parent", *amount_cols),
        "nodes",
    )
    paths = _build_ancestor_paths(nodes)
    totals = _sum_by_node(
        nodes.selectExpr("parent AS node", *amount_cols, "1L AS levels"), amount_cols
    )
    for power, jump in enumerate(paths.jumps):
        targets_expr = f"inline(array(struct(node, levels), struct(next AS node, levels + {2**power} AS levels)))"
        totals = _sum_by_node(
            totals.join(jump, "node", "left").selectExpr(targets_expr, *amount_cols),
            amount_cols,
        )
    # Propagating sums around a cycle overcounts, so cycle members are computed from their subtrees.
    cycles = paths.ring_members
    acyclic_totals = totals.join(paths.parents, "node", "left_semi").join(
        cycles, "node", "left_anti"
    )
    acyclic_totals = materialize(acyclic_totals, "totals")
    cycles = materialize(cycles, "rings")
    return acyclic_totals.unionByName(
        _compute_cycle_totals(nodes, cycles, acyclic_totals, amount_cols)
    )


def _init_paths(nodes: DataFrame) -> DataFrame:
    """Create zero-length paths that track the last node `reached`, the `next` node and the minimum (`least`)."""
    return nodes.selectExpr(
        "node",
        "node AS reached",
        "0L AS links",
        "parent AS next",
        "false AS is_broken",
        "struct(node, 0L AS links) AS least",
    )


def _extend_paths(paths: DataFrame, parent_paths: DataFrame) -> DataFrame:
    """Extend each path with the one that starts at its next node, or terminate it if there is none."""
    suffixes = parent_paths.selectExpr(
        "node AS next", "struct(reached, links, next, is_broken, least) AS rest"
    )
    suffix_min_expr = (
        "struct(rest.least.node AS node, links + 1 + rest.least.links AS links)"
    )
    return lookup_join(paths, suffixes, "next", "left").selectExpr(
        "node",
        "coalesce(rest.reached, reached) AS reached",
        "links + coalesce(rest.links + 1, 0) AS links",
        "rest.next AS next",
        "coalesce(rest.is_broken, next IS NOT NULL) AS is_broken",
        f"if(rest.least.node < least.node, {suffix_min_expr}, least) AS least",
    )


def _build_ancestor_paths(nodes: DataFrame) -> _AncestorPaths:
    """Apply pointer doubling to the non-leaf nodes until only paths that loop in a cycle remain active.

    The loop has converged when an iteration terminates no path, leaves the number of distinct
    jump targets unchanged, and finds no new minimum node for any path.
    """
    parents = nodes.join(
        nodes.selectExpr("parent AS node").distinct(), "node", "left_semi"
    )
    paths = updated_paths = materialize(_init_paths(parents), "walks")
    finished_paths = updated_paths.where("next IS NULL")
    jumps = []
    stats = None
    while True:
        active_paths = updated_paths.where("next IS NOT NULL")
        previous_stats = stats
        stats = active_paths.selectExpr(
            "count(*)",
            "count(DISTINCT next)",
            "sum(CAST(least.links AS decimal(20, 0)))",
        ).first()
        if stats[0] == 0 or stats == previous_stats:
            return _AncestorPaths(paths, jumps)
        jumps.append(active_paths.select("node", "next"))
        updated_paths = materialize(_extend_paths(active_paths, paths), "walks")
        paths = finished_paths.unionByName(updated_paths)
        finished_paths = paths.where("next IS NULL")


def _sum_by_node(df: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in amount_cols)
    return (
        df.where("node IS NOT NULL")
        .groupBy("node")
        .agg(*sums, F.max("levels").alias("levels"))
    )


def _compute_cycle_totals(
    nodes: DataFrame,
    cycles: DataFrame,
    acyclic_totals: DataFrame,
    amount_cols: Sequence[str],
) -> DataFrame:
    """Compute each cycle member's totals over its cycle and all attached subtrees, excluding itself."""
    members = nodes.join(cycles, "node")
    subtree_roots = lookup_join(
        nodes, cycles.selectExpr("node AS parent"), "parent", "left_semi"
    ).join(cycles, "node", "left_anti")
    subtree_totals = subtree_roots.select("node", "parent").join(acyclic_totals, "node")
    contributions = (
        members.selectExpr("node", *amount_cols, "0L AS levels")
        .unionByName(
            subtree_roots.selectExpr("parent AS node", *amount_cols, "1L AS levels")
        )
        .unionByName(
            subtree_totals.selectExpr(
                "parent AS node", *amount_cols, "levels + 1 AS levels"
            )
        )
    )
    # `reach` is the distance from the deepest node in a member's branch to the cycle's minimum node.
    branches = materialize(
        _sum_by_node(contributions, amount_cols)
        .join(cycles, "node")
        .withColumn("reach", expr("levels + position")),
        "branches",
    )
    cycle_totals = branches.groupBy("ring").agg(
        count("*").alias("length"),
        F.max("reach").alias("farthest"),
        *(F.sum(name).alias(f"ring_{name}") for name in amount_cols),
    )
    # Branches between a member and the minimum node must wrap around the cycle to reach that member.
    preceding_max = add_preceding_aggregate(
        branches, ["ring"], "position", "reach", "farthest_passed", F.max, greatest
    )
    return (
        lookup_join(members, cycle_totals, "ring")
        .join(preceding_max.select("node", "farthest_passed"), "node")
        .selectExpr(
            "node",
            *(f"ring_{name} - {name} AS {name}" for name in amount_cols),
            "greatest(farthest, farthest_passed + length) - position AS levels",
        )
    )
