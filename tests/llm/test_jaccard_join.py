import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from rostermart.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from rostermart.llm.jobs import close_copies
from rostermart.llm.links import INNER
from rostermart.llm.runtime import prepare_workers
from rostermart.llm.voronoi import assign_regions, voronoi_regions
from rostermart.sources.folders import Folder
from rostermart.sources.scratch import get_checkpoint_root
from tests.llm.support import connected_components, documents, random_words, split_words
from tests.support import make_df, rows_of


def brute_force_clusters(texts: dict, shingle_size: int, threshold: str) -> list[tuple]:
    def hash_shingles(text):
        words = split_words(
            re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        )
        return {
            hash(tuple(words[start : start + shingle_size]))
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    def are_similar(left, right):
        overlap = len(left & right)
        return overlap and overlap >= min_similarity * (
            len(left) + len(right) - overlap
        )

    min_similarity = Fraction(threshold)
    shingle_sets = {doc_id: hash_shingles(text) for doc_id, text in texts.items()}
    components = connected_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if are_similar(*map(shingle_sets.get, pair))
        ),
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), *components[doc_id])
        for doc_id in shingle_sets
    )


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate a large near-duplicate cluster, a chain of sliding windows, shared-prefix texts and short random texts."""
    rng = random.Random(seed)

    def apply_random_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = random_words(
                rng, rng.randrange(2), vocabulary=3
            )
        return words

    base_words = random_words(rng, 150)
    chain_words = random_words(rng, 420)
    shared_prefix = random_words(rng, 60)
    texts = [apply_random_edits(base_words, rng.randrange(6)) for _ in range(130)]
    texts += [chain_words[start : start + 50] for start in range(0, 360, 2)]
    texts += [shared_prefix + random_words(rng, rng.randrange(25)) for _ in range(30)]
    texts += [random_words(rng, rng.randrange(12), vocabulary=2) for _ in range(40)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("size", "threshold", "capacity"),
    [(3, "0.9", 8192), (5, "0.8", 2**19), (1, "0.5", 16384)],
)
def test_clusters_and_link_counts_match_brute_force(spark, size, threshold, capacity):
    texts = make_near_duplicate_texts(size)
    result_df = jaccard_classes(
        documents(spark, texts), size, float(threshold), capacity=capacity
    )
    assert rows_of(result_df) == brute_force_clusters(
        dict(enumerate(texts)), size, threshold
    )


def test_clusters_match_brute_force_without_link_counts_or_broadcast(
    spark, without_broadcast
):
    texts = make_near_duplicate_texts(9)
    result_df = jaccard_classes(
        documents(spark, texts), count_links=False, capacity=16384
    )
    assert rows_of(result_df) == [
        row[:3] for row in brute_force_clusters(dict(enumerate(texts)), 5, "0.8")
    ]


def test_job_matches_brute_force(spark, corpus_dir, corpus):
    texts = {doc["doc_id"]: doc["text"] for doc in corpus}
    assert rows_of(close_copies(spark, corpus_dir)) == brute_force_clusters(
        texts, 3, "0.9"
    )


def test_regions_cover_each_close_pair_with_an_inner_point_exactly_once():
    rng = np.random.default_rng(0)
    points = rng.random((200, 2))
    is_inner = rng.random(200) < 0.7
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    member_ids, region_ids, roles = assign_regions(
        distances[:, :9], is_inner, radius=0.05
    )
    comparison_counts = np.zeros((200, 200), int)
    for region_id in range(9):
        region_members = member_ids[region_ids == region_id]
        inner_mask = roles[region_ids == region_id] == INNER
        comparison_counts[
            np.ix_(region_members, region_members)
        ] += np.logical_or.outer(inner_mask, inner_mask)
    within_radius = distances <= 0.05
    assert (
        comparison_counts[within_radius]
        == np.logical_or.outer(is_inner, is_inner)[within_radius]
    ).all()
    assert len(member_ids) < 2 * 200


def test_oversized_regions_are_split_recursively(spark):
    rows = [
        ("root", node, INNER, 1, list(range(node, node + 20))) for node in range(600)
    ]
    members_df = make_df(
        spark, "group string, node long, role int, load int, shingles array<long>", rows
    )
    regions = rows_of(
        voronoi_regions(members_df, radius=0.1, capacity=60), "group", "role", "node"
    )
    assert sorted(node for _, role, node in regions if role == INNER) == list(
        range(600)
    )
    assert max(group.count("/") for group, _, _ in regions) > 1


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(2), 100_000, vocabulary=10**9))
    rows = [
        (None, "a b"),
        (1, None),
        (2, " \n"),
        (3, "A\tB"),
        (3, "A\tB"),
        (4, " a b "),
        (4, None),
    ]
    rows += [(5, "É b"), (6, "é b")]
    rows += [
        (7, long_text),
        (8, long_text + " end"),
        (9, "1 2 3 4 5 6 7 8"),
        (10, "1 2 3 4 5 6 7 8 9"),
    ]
    docs_df = make_df(
        spark,
        "doc_id long, text string, id int, key int, row int",
        [(*row, 0, 1, 2) for row in rows],
    )
    assert rows_of(jaccard_classes(docs_df)) == [
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (3, 1, 3, 1),
        (4, 1, 3, 1),
        (5, 1, 5, 0),
        (6, 1, 6, 0),
        (7, 99_996, 7, 1),
        (8, 99_997, 7, 1),
        (9, 4, 9, 1),
        (10, 5, 9, 1),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df, "doc_id", "key", "row") == [
        (doc_id, 1, 2) for doc_id in (None, 1, 2, 3, 5, 6, 7, 9)
    ]


def test_empty_input_returns_no_clusters_and_leaves_no_intermediate_folders(spark):
    prepare_workers(spark)
    checkpoint_root = Folder(spark, get_checkpoint_root(spark))
    existing_names = set(checkpoint_root.names())
    assert jaccard_classes(documents(spark, [])).isEmpty()
    assert [
        name.partition("-")[0] for name in set(checkpoint_root.names()) - existing_names
    ] == ["jaccard_classes"]
