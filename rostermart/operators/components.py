"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Both steps redirect
edges to the minimum neighbour, so the edge count never grows and long chains contract quickly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from rostermart.operators.joins import lookup_join
from rostermart.sources.scratch import IterationCheckpoint


def connected_components(
    edges_df: DataFrame,
    src_col: str,
    dst_col: str,
    checkpoint: IterationCheckpoint | None = None,
) -> DataFrame:
    """Map each connected `node` to the minimum node of its `component`. The minimum node has no row.

    The result reads from the last iteration's `checkpoint`. Pass one in to close it afterwards.
    """
    pairs_df = edges_df.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    checkpoint = checkpoint or IterationCheckpoint("edges")
    pairs_df = checkpoint.advance(_simplify_edges(pairs_df))
    while not _is_star_forest(pairs_df):
        pairs_df = checkpoint.advance(_simplify_edges(_small_star(pairs_df)))
        pairs_df = checkpoint.advance(_simplify_edges(_large_star(pairs_df)))
    return pairs_df.selectExpr("high AS node", "low AS component")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    return lookup_join(edges_df, min_neighbours_df, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges_df, _min_neighbours(edges_df), "high")
    return joined_df.selectExpr("if(low = least, high, low) AS high", "least AS low")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.where("high != low").distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        expr("bool_or(points_down) AND count(*) > 1 AS is_busy")
    )
    return nodes_df.where("is_busy").isEmpty()
