"""Helpers for building small test corpora, and pure-Python reference implementations of the operators."""

import random
import re
from collections import defaultdict

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    """Create a DataFrame of the texts with sequential `doc_id` values starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def column_values_by_id(df, column: str) -> list:
    """Collect the values of `column`, ordered by the DataFrame's first column."""
    return df.toArrow().sort_by(df.columns[0])[column].to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def connected_components(node_ids, edges) -> dict[int, tuple[int, int]]:
    """Map each node to (minimum ID in its component, node degree) using depth-first search."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for root in sorted(node_ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {node: (component_ids[node], len(neighbours[node])) for node in node_ids}
