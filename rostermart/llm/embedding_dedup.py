"""Near-duplicate detection on embeddings.

Vectors are bucketed by random-hyperplane LSH in several independent bands. The first pass shuffles
only their binary codes. A pair is a candidate if its estimated cosine similarity plus a confidence
margin reaches the threshold. Full vectors are then fetched only for rows in a candidate pair, and
only candidate pairs are verified, in double precision. No link is ever below the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    exists,
    forall,
    isnull,
    lit,
    pmod,
    posexplode,
    size,
    when,
    xxhash64,
)

from rostermart.llm import binary_codes
from rostermart.llm.arrays import pack_list_array, row_lengths, unpack_list_array
from rostermart.llm.cliques import Cliques
from rostermart.llm.links import (
    INNER,
    OUTER,
    collapse_exact_duplicates,
    compare_within_groups,
    assign_component_ids,
)
from rostermart.llm.runtime import keeping_only_the_result, prepare_workers, stored

MIN_BAND_BITS = 4

# Approximate number of vectors collected to find dense clusters. The choice of sample doesn't affect the links.
SAMPLE_ROWS = 1024

# Number of vector components per chunk when computing exact cosine similarities.
EXACT_CELLS = 1 << 20


@dataclass(frozen=True)
class LshConfig:
    """Similarity threshold and recall settings for the LSH search.

    Bits per band grow with the table so that a bucket holds about `bucket_rows` rows. The band count
    grows too, so that a pair exactly at `threshold` is missed with probability `miss_rate` at any
    table size. More similar pairs are missed far less often. The margin is `confidence` standard errors.
    """

    threshold: float = 0.95
    miss_rate: float = 1e-4
    confidence: float = 5.0
    bucket_rows: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("The threshold and the miss rate must lie between 0 and 1")

    def layout(self, n_rows: int) -> tuple[int, int]:
        """Return the number of bands and the number of bits per band."""
        band_bits = max(MIN_BAND_BITS, (n_rows // self.bucket_rows).bit_length())
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** band_bits
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob)),
            band_bits,
        )

    def plausible(
        self, left: pa.Table, right: pa.Table, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Restrict `pair_mask` to candidate pairs, whose upper confidence bound reaches the threshold."""
        margin = self.confidence * binary_codes.standard_error_bounds(
            left, right, self.threshold
        )
        return pair_mask & (
            binary_codes.estimates(left, right) >= (self.threshold - margin)[:, None]
        )

    def confirmed(
        self, left: pa.Table, right: pa.Table, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Verify candidate pairs by exact cosine similarity, excluding those that collided in an earlier band."""
        rows, columns = np.nonzero(self.plausible(left, right, pair_mask))
        for left_keys, right_keys in zip(
            *(np.array(unpack_list_array(side["earlier"])).T for side in (left, right))
        ):
            is_new = left_keys[rows] != right_keys[columns]
            rows, columns = rows[is_new], columns[is_new]
        left_vectors, right_vectors = (
            _l2_normalize(unpack_list_array(side["vector"])) for side in (left, right)
        )
        links = np.zeros_like(pair_mask)
        chunk_size = max(1, EXACT_CELLS // left_vectors.shape[1])
        for start in range(0, len(rows), chunk_size):
            row_idx = rows[start : start + chunk_size]
            col_idx = columns[start : start + chunk_size]
            links[row_idx, col_idx] = (
                np.vecdot(left_vectors[row_idx], right_vectors[col_idx])
                >= self.threshold
            )
        return links


@keeping_only_the_result
def embedding_classes(
    embeddings: DataFrame,
    search: LshConfig = LshConfig(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns one row per integer id: `vec_id`, `n_links` (direct links), `component_id` and `kept`.
    `component_id` is the smallest id in the component, and that row is the one kept. Vectors that are
    null, empty or zero, or contain a null or non-finite value, are never linked, nor are two vectors
    of different lengths. Rows are deduplicated by id, keeping the maximum vector. Rows with a null
    id are dropped, and other columns are ignored.

    Exact duplicates are collapsed first. The cores of dense clusters found by sampling are `Cliques`,
    whose members are linked without pairwise comparison. A cluster's non-core members are distributed
    across tasks in tiles, and take time proportional to their count times the cluster size.
    """
    prepare_workers(embeddings.sparkSession)
    vectors = stored(_fingerprint_embeddings(embeddings, vec_id, vector), "vectors")
    n_rows = vectors.count()
    cliques = Cliques.among(_sample_unit_vectors(vectors, n_rows), search.threshold)
    nodes = stored(
        _encode_vectors(
            collapse_exact_duplicates(vectors, "vector"),
            search,
            cliques,
            *search.layout(n_rows),
        ),
        "codes",
    )
    capacity = 2 * search.bucket_rows

    candidate_links = compare_within_groups(
        _assign_lsh_buckets(nodes).drop("vector", "earlier"), search.plausible, capacity
    )
    candidates = stored(
        nodes.join(candidate_links.select("node").distinct(), "node"), "suspects"
    )
    links = compare_within_groups(
        _assign_lsh_buckets(candidates), search.confirmed, capacity
    ).union(_link_clique_members(nodes))

    components = assign_component_ids(vectors.drop("vector"), nodes, links)
    return components.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
    )


def _fingerprint_embeddings(
    embeddings: DataFrame, vec_id: str, vector: str
) -> DataFrame:
    """Deduplicate by id and add a fingerprint, which is null unless the vector is finite and nonzero."""
    vectors = embeddings.select(
        col(vec_id).cast("long").alias("id"), col(vector).alias("vector")
    ).dropna(subset="id")
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists("vector", lambda value: value != 0)
    fingerprint = array(xxhash64("vector"), xxhash64(size("vector"), "vector"))
    deduplicated = vectors.groupBy("id").agg(F.max("vector").alias("vector"))
    return deduplicated.withColumn("fingerprint", when(is_valid, fingerprint))


def _sample_unit_vectors(vectors: DataFrame, n_rows: int) -> np.ndarray:
    """Return the distinct unit vectors of the most common dimension in a bounded, deterministic sample."""
    sample_df = vectors.where(
        col("fingerprint").isNotNull()
        & (pmod(xxhash64("id"), max(n_rows, 1)) < SAMPLE_ROWS)
    )
    sample = unpack_list_array(
        sample_df.orderBy("id").limit(2 * SAMPLE_ROWS).toArrow()["vector"]
    )
    if not sample:
        return np.empty((0, 0))
    most_common_dim = np.bincount(row_lengths(sample)).argmax()
    return np.unique(
        _l2_normalize([vector for vector in sample if len(vector) == most_common_dim]),
        axis=0,
    )


def _link_clique_members(nodes: DataFrame) -> DataFrame:
    """Link every member to the rest of its clique. The broadcast aggregate has at most `MAX_CLIQUES` rows."""
    members = nodes.select("clique", "node", "copies").dropna(subset="clique")
    clique_stats = members.groupBy("clique").agg(
        F.min("node").alias("least"), F.sum("copies").alias("size")
    )
    return members.join(broadcast(clique_stats), "clique").selectExpr(
        "node", "least", "size - copies AS n_links"
    )


def _encode_vectors(
    nodes: DataFrame, search: LshConfig, cliques: Cliques, n_bands: int, band_bits: int
) -> DataFrame:
    """Add each vector's `dimensions`, bucket `keys` (one per band), `clique` (if any) and binary code."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = row_lengths(unpack_list_array(batch["vector"]))
            for dimensions in np.unique(lengths).tolist():
                rows = batch.filter(lengths == dimensions)
                unit_vectors = _l2_normalize(unpack_list_array(rows["vector"]))
                rng = np.random.default_rng([search.seed, dimensions, band_bits])
                sign_bits = (
                    unit_vectors
                    @ rng.standard_normal((dimensions, n_bands * band_bits))
                    > 0
                )
                keys = sign_bits.reshape(len(unit_vectors), n_bands, band_bits) @ (
                    1 << np.arange(band_bits)
                )
                yield pa.record_batch(
                    dict(zip(rows.column_names, rows.columns))
                    | {
                        "dimensions": np.full(len(unit_vectors), dimensions),
                        "keys": pack_list_array(keys, np.int64),
                    }
                    | {"clique": cliques.numbers_of(unit_vectors)}
                    | binary_codes.encode(unit_vectors, search.seed)
                )

    added_columns = (
        f"dimensions long, keys array<long>, clique long, {binary_codes.CODE_COLUMNS}"
    )
    return nodes.mapInArrow(encode_batches, f"{nodes.schema.toDDL()}, {added_columns}")


def _assign_lsh_buckets(nodes: DataFrame) -> DataFrame:
    banded = nodes.select("*", posexplode("keys").alias("band", "key"))
    bucket_columns = {
        "group": concat_ws("/", "dimensions", "band", "key"),
        "earlier": F.slice("keys", 1, col("band")),
        "role": when(isnull("clique"), INNER).otherwise(OUTER),
        "load": lit(1),
    }
    return banded.withColumns(bucket_columns).drop(
        "fingerprint", "dimensions", "keys", "clique", "band", "key"
    )


def _l2_normalize(vectors: list[np.ndarray]) -> np.ndarray:
    """L2-normalize equal-length vectors in double precision, scaling them first so that squares can't overflow."""
    matrix = np.array(vectors, np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
