"""Lossless blocking filters that split a corpus into candidate groups for a metric similarity join.

Unrelated texts are all at a Jaccard distance of about 1 from any pivot, so pivots alone can't separate
them. Shingle frequencies can: a set only matches another that contains all but a few of its shingles.
Both filters compute frequencies over their entire input and never separate a matching pair.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    row_number,
    size,
    sort_array,
)

from rostermart.llm.arrays import pack_list_array, row_lengths
from rostermart.llm.runtime import stored
from rostermart.llm.shingles import shingle_sets

# `find_isolated_documents` samples a fraction of the hash space equal to 1 - threshold plus this margin.
# A larger margin prunes more documents early but shuffles more data; it doesn't affect the final results.
COUNTED_MARGIN = 0.15


def find_isolated_documents(
    texts: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return the `id` and `n_shingles` of texts with too many unshared shingles to reach the threshold.

    Only shingles in one hash range are counted. The range is the same for every text, and is
    enough to identify most isolated documents.
    """
    sample_fraction = min(1 - threshold + Fraction(COUNTED_MARGIN), 1)
    max_sampled_hash = int(sample_fraction * (2**64 - 1)) - 2**63

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"], shingle_size)
            sampled = pack_list_array(
                [
                    hashes[: hashes.searchsorted(max_sampled_hash, "right")]
                    for hashes in sets
                ],
                np.int64,
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": row_lengths(sets),
                    "shingles": sampled,
                }
            )

    sketches = texts.mapInArrow(
        sample_shingles, "id long, n_shingles long, shingles array<long>"
    )
    doc_frequencies = (
        sketches.select("id", "n_shingles", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            F.min("id").alias("id"),
            F.min("n_shingles").alias("n_shingles"),
        )
    )
    unshared_counts = (
        doc_frequencies.where("holders = 1").groupBy("id", "n_shingles").count()
    )
    max_overlap = col("n_shingles") - col("count")
    return unshared_counts.where(
        max_overlap * threshold.denominator < col("n_shingles") * threshold.numerator
    ).drop("count")


def neighbourhoods(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sorted neighbourhood `labels` of each `node` that may have a match. Matching nodes share a label.

    Two matching sets share a shingle among the rarest of each (the prefix filter of Chaudhuri et al.,
    2006), so any labelling of those shingles is lossless. Each shingle is labelled with the minimum node
    ID within two hops. This gives a cluster of near-duplicates one label instead of one per shingle,
    and it can't chain loosely related texts into a giant group.
    """
    postings = nodes.select(
        "node", size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    doc_frequencies = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("node").alias("least")
    )
    shared_shingles = stored(doc_frequencies.where("holders > 1"), "shared-shingles")

    node_window = Window.partitionBy("node")
    frequency_rank = (
        row_number().over(node_window.orderBy(desc("holders"), "shingle")).cast("long")
    )
    ranked = postings.join(shared_shingles.hint("merge"), "shingle").withColumn(
        "place", frequency_rank
    )
    prefix_postings = ranked.where(
        col("place") * threshold.denominator
        >= col("size").cast("long") * threshold.numerator
    )
    prefix_postings = stored(
        prefix_postings.select(
            "node", "shingle", F.min("least").over(node_window).alias("least")
        ),
        "rare-shingles",
    )

    labels = prefix_postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("least").alias("label")
    )
    labels = stored(labels.where("holders > 1").drop("holders"), "labels")
    labelled = prefix_postings.join(labels.hint("merge"), "shingle")
    return labelled.groupBy("node").agg(
        sort_array(collect_set("label")).alias("labels")
    )
