import math

import numpy as np
import pyarrow as pa
import pytest

from rostermart.llm import binary_codes
from rostermart.llm.cliques import Cliques
from rostermart.llm.embedding_dedup import LshConfig, embedding_classes
from tests.llm.support import connected_components
from tests.support import make_df, rows_of

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def normalize_vectors(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(noise - np.vecdot(noise, vectors)[:, None] * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def encode_vectors(vectors: np.ndarray, seed: int = 0) -> pa.Table:
    return pa.table(binary_codes.encode(vectors, seed))


@pytest.mark.parametrize("cosine", [0.3, 0.95])
def test_cosine_estimates_are_unbiased_and_within_error_bound(cosine):
    rng = np.random.default_rng(1)
    left = normalize_vectors(rng.standard_normal((1, 48)))
    right = make_vectors_at_cosine(left, cosine, rng)
    trials = [
        (encode_vectors(left, seed), encode_vectors(right, seed)) for seed in range(400)
    ]
    errors = np.array(
        [binary_codes.estimates(*pair).item() - cosine for pair in trials]
    )
    error_bound = np.mean(
        [binary_codes.standard_error_bounds(*pair, cosine).item() for pair in trials]
    )
    assert abs(errors.mean()) < 3 * error_bound / math.sqrt(len(trials))
    assert 0.7 * error_bound < errors.std() < 1.1 * error_bound


def test_candidate_filter_keeps_borderline_pairs_and_prunes_most_others():
    rng = np.random.default_rng(2)
    vectors = normalize_vectors(rng.standard_normal((2000, 64)))
    candidate_mask = LshConfig().plausible(
        encode_vectors(vectors),
        encode_vectors(make_vectors_at_cosine(vectors, 0.95, rng)),
        np.ones((2000, 2000), bool),
    )
    assert candidate_mask.diagonal().all()
    assert candidate_mask.sum() < 2000 + 400


@pytest.mark.parametrize("rows", [0, 10**4, 10**10])
def test_lsh_false_negative_rate_is_bounded_across_table_sizes(rows):
    bands, bits = LshConfig().layout(rows)
    assert (1 - (1 - math.acos(0.95) / math.pi) ** bits) ** bands <= 1e-4
    assert rows / 2**bits <= 1024


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    components = connected_components(
        range(len(vectors)),
        np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)).tolist(),
    )
    return [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, (component_id, degree) in components.items()
    ]


def test_matches_brute_force_near_threshold_and_with_skew(spark, without_broadcast):
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.standard_normal((300, 64)))
    large_cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 250, axis=0), 0.975, rng
    )
    near_threshold = [
        make_vectors_at_cosine(base_vectors[1:60], cosine, rng)
        for cosine in (0.9501, 0.9499)
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                large_cluster,
                large_cluster[:20],
                3 * base_vectors[60:70],
                *near_threshold,
            ]
        )
    ).astype(np.float32)
    result_df = embedding_classes(
        make_df(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist())),
        LshConfig(bucket_rows=32),
    )
    assert rows_of(result_df) == brute_force_dedup(vectors)


def test_dense_cluster_with_border_points_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    base_vectors = normalize_vectors(rng.standard_normal((1000, 64)))
    core, border = (
        make_vectors_at_cosine(np.repeat(base_vectors[:1], n, axis=0), cosine, rng)
        for n, cosine in [(500, 0.99), (9, 0.96)]
    )
    vectors = rng.permutation(
        np.vstack([base_vectors, core, core[:30], border])
    ).astype(np.float32)
    result_df = embedding_classes(
        make_df(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist())),
        LshConfig(bucket_rows=128),
    )
    assert rows_of(result_df) == brute_force_dedup(vectors)


def make_dense_clusters(rng) -> np.ndarray:
    """Generate four clusters of 100 vectors.

    The first three are independent. The last is close enough to the first that some cross-cluster pairs match.
    """
    centres = normalize_vectors(rng.standard_normal((3, 64)))
    centres = np.vstack([centres, make_vectors_at_cosine(centres[:1], 0.955, rng)])
    return make_vectors_at_cosine(np.repeat(centres, 100, axis=0), 0.995, rng)


def test_clique_members_match_if_and_only_if_in_same_clique():
    vectors = make_dense_clusters(np.random.default_rng(5))
    clique_ids = (
        Cliques.among(vectors, 0.95).numbers_of(vectors).fill_null(-1).to_numpy()
    )
    assert (
        len(set(clique_ids[100:200])) == len(set(clique_ids[200:300])) == 1
        and (clique_ids[100:300] >= 0).all()
    )
    members = vectors[clique_ids >= 0]
    clique_ids = clique_ids[clique_ids >= 0]
    assert (
        (members @ members.T >= 0.95) == np.equal.outer(clique_ids, clique_ids)
    ).all()


def test_multiple_dense_clusters_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.permutation(
        np.vstack([make_dense_clusters(rng), rng.standard_normal((200, 64))])
    ).astype(np.float32)
    result_df = embedding_classes(
        make_df(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist())),
        LshConfig(bucket_rows=64),
    )
    assert rows_of(result_df) == brute_force_dedup(vectors)


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (None, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e37, 2e37]),
    ]
    rows += [(22, [1.0, 2.0, 0.0]), (23, [-1.0, -2.0])]
    embeddings_df = make_df(
        spark, f"{EMBEDDING_SCHEMA}, id int, kept int", [(*row, 0, 0) for row in rows]
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 23)]
    assert rows_of(embedding_classes(embeddings_df)) == sorted(
        [*singletons, (20, 1, 20, True), (21, 1, 20, False)]
    )


def test_empty_input_returns_no_clusters(spark):
    assert embedding_classes(make_df(spark, EMBEDDING_SCHEMA, [])).isEmpty()
