"""Exact Jaccard similarity self-join on word shingles.

1. Filter out texts that provably have no match, and collapse identical sets into one node.
2. Group the nodes into neighbourhoods (blocking), again without losing a link.
3. Recursively partition each neighbourhood around pivots into Voronoi regions with overlap windows.
4. Run an exact join within each region, and resolve the links into connected components.

Only 64-bit shingle hashes are compared. Every step is written to the shared checkpoint directory,
and nothing that grows with the corpus is collected or passes through a single task.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, posexplode, size, when
from xxhash import xxh3_128_digest

from rostermart.functions.names import unique_column_name
from rostermart.llm.arrays import pack_list_array, row_lengths, unpack_list_array
from rostermart.llm.links import (
    CORE,
    INNER,
    collapse_exact_duplicates,
    compare_within_groups,
    assign_component_ids,
)
from rostermart.llm.neighbourhoods import find_isolated_documents, neighbourhoods
from rostermart.llm.overlaps import intersection_sizes
from rostermart.llm.runtime import keeping_only_the_result, prepare_workers, stored
from rostermart.llm.shingles import shingle_sets
from rostermart.llm.voronoi import EPSILON, voronoi_regions
from rostermart.operators.latest import top_n_per_group

# A set's load is its shingle count, with this minimum, which also bounds the number of sets per tile.
MIN_LOAD = 512


@keeping_only_the_result
def jaccard_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    capacity: int = 1024 * MIN_LOAD,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per integer id: `doc_id`, `n_shingles`, `component_id` and, with `count_links`, `n_links`.

    Two documents are linked if the Jaccard similarity of their `shingle_sets` is at least `threshold`.
    `component_id` is the smallest id in the component, and `n_links` counts direct links. Counting can
    take quadratic time on a large near-duplicate cluster; without it, most members are resolved by
    their distance to the pivot. `capacity` is the load per region or tile and doesn't affect results.

    Null and blank texts are never linked. Rows are deduplicated by id, keeping the maximum text.
    Rows with a null id are dropped, and other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must lie above 0 and not above 1"
        )
    prepare_workers(docs.sparkSession)
    threshold = Fraction(threshold).limit_denominator()
    texts = (
        docs.select(col(doc_id).cast("long").alias("id"), col(text).alias("text"))
        .where(col("id").isNotNull())
        .groupBy("id")
        .agg(F.max("text").alias("text"))
    )
    isolated = stored(
        find_isolated_documents(texts, shingle_words, threshold), "isolated"
    )
    shingled = stored(
        _compute_shingle_sets(
            texts.join(isolated.hint("merge"), "id", "left_anti"), shingle_words
        ),
        "sets",
    )
    nodes = stored(collapse_exact_duplicates(shingled, "shingles"), "nodes")

    regions = voronoi_regions(
        _assign_neighbourhoods(nodes, threshold), float(1 - threshold), capacity
    )
    links = _join_regions(regions, threshold, count_links, capacity)
    components = assign_component_ids(shingled.drop("shingles"), nodes, links)

    singletons = isolated.withColumns({"n_links": lit(0), "component_id": col("id")})
    output_columns = [
        "n_shingles",
        "component_id",
        *(["n_links"] if count_links else []),
    ]
    return components.unionByName(singletons).select(
        col("id").alias("doc_id"), *output_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_classes` component, with all its columns.

    For duplicate ids, one row with the maximum text is kept. Rows with a null id aren't compared and are all kept.
    """
    components = jaccard_classes(
        docs, shingle_words, threshold, count_links=False, doc_id=doc_id, text=text
    )
    canonical_ids = components.where("doc_id = component_id").select(
        col("doc_id").alias(doc_id)
    )
    rank_col = unique_column_name(docs, "rank")
    has_id = col(doc_id).isNotNull()
    deduped = top_n_per_group(
        docs.where(has_id), [doc_id], [desc(text)], 1, rank_col
    ).drop(rank_col)
    return deduped.join(
        canonical_ids.hint("merge"),
        deduped[doc_id] == canonical_ids[doc_id],
        "left_semi",
    ).union(docs.where(~has_id))


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"], shingle_words)
            fingerprints = pa.array(
                [xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets],
                pa.binary(),
            )
            columns = [
                batch["id"],
                row_lengths(sets),
                fingerprints,
                pack_list_array(sets, np.int64),
            ]
            yield pa.record_batch(
                columns, ["id", "n_shingles", "fingerprint", "shingles"]
            )

    return texts.mapInArrow(
        shingle_batches,
        "id long, n_shingles long, fingerprint binary, shingles array<long>",
    )


def _assign_neighbourhoods(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per node and neighbourhood, with the node's preceding neighbourhood labels in `earlier`."""
    labelled = nodes.join(neighbourhoods(nodes, threshold).hint("merge"), "node")
    members = labelled.select("*", posexplode("labels").alias("at", "label")).select(
        col("label").cast("string").alias("group"),
        "node",
        "copies",
        lit(INNER).alias("role"),
        greatest(size("shingles"), lit(MIN_LOAD)).alias("load"),
        F.slice("labels", 1, col("at")).alias("earlier"),
        "shingles",
    )
    return stored(members, "neighbourhoods")


def _join_regions(
    regions: DataFrame, threshold: Fraction, count_links: bool, capacity: int
) -> DataFrame:
    """Find similar pairs within each region, counting a pair only in its first shared neighbourhood.

    Sets within half the radius of a pivot are all linked to each other, and those within the radius are
    at least connected through the pivot. Neither kind of core needs comparisons between its members.
    """

    def find_similar_pairs(
        left: pa.Table, right: pa.Table, pair_mask: np.ndarray
    ) -> np.ndarray:
        pair_mask = pair_mask & (
            intersection_sizes(
                unpack_list_array(left["earlier"]), unpack_list_array(right["earlier"])
            )
            == 0
        )
        if not pair_mask.any():
            return pair_mask
        left_sets = unpack_list_array(left["shingles"])
        right_sets = unpack_list_array(right["shingles"])
        intersection = intersection_sizes(left_sets, right_sets).astype(np.int64)
        union = (
            np.add.outer(row_lengths(left_sets), row_lengths(right_sets)) - intersection
        )
        return pair_mask & (
            intersection * threshold.denominator >= union * threshold.numerator
        )

    radius = float(1 - threshold)
    distance = col("pivot_distance") + EPSILON
    is_core = (
        (distance <= radius / 2) & (size("earlier") == 0)
        if count_links
        else distance <= radius
    )
    role = when((col("role") == INNER) & is_core, CORE).otherwise(col("role"))
    return compare_within_groups(
        regions.withColumn("role", role).drop("pivot_distance"),
        find_similar_pairs,
        capacity,
    )
