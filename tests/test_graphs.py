"""Compare the hierarchy and connected-components operators with brute-force graph traversal."""

import random
from collections import defaultdict

import pytest

from rostermart.operators.components import connected_components
from rostermart.operators.hierarchy import resolve_hierarchy, sum_descendants
from tests.support import make_df, rows_of


def make_irregular_hierarchy():
    """Build a parent map with a deep chain, high fan-out, cycles with branches, and dangling and null parents."""
    rng = random.Random(3)
    parents = {f"chain{n}": f"chain{n - 1}" for n in range(1, 70)} | {
        "top": None,
        "self": "self",
    }
    parents |= {f"team{n}": "top" for n in range(150)}
    for size in (2, 3, 8, 37):
        cycle_nodes = [f"ring{size}-{n}" for n in rng.sample(range(100), size)]
        parents |= dict(zip(cycle_nodes, cycle_nodes[1:] + cycle_nodes[:1]))
    for n in range(250):
        parents[f"branch{n}"] = rng.choice(["self", *list(parents)[220:]])
    return parents


def get_ancestor_path(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


HIERARCHIES = {
    "tangled": make_irregular_hierarchy(),
    "flat": {"a": None, "b": "a", "c": "gone"},
    "empty": {},
}


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_resolve_hierarchy_matches_brute_force(spark, parents):
    def build_expected_row(node):
        path = get_ancestor_path(parents, node)
        next_parent = parents[path[-1]]
        if next_parent in parents:
            return (
                node,
                "in_cycle" if next_parent == node else "under_cycle",
                None,
                None,
            )
        return node, "broken" if next_parent else "rooted", path[-1], len(path) - 1

    nodes = make_df(spark, "node string, parent string", parents.items())
    assert rows_of(resolve_hierarchy(nodes)) == sorted(map(build_expected_row, parents))


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_sum_descendants_matches_brute_force(spark, parents):
    amounts = {node: i for i, node in enumerate(parents)}
    descendants = defaultdict(list)
    for node in parents:
        for depth, ancestor in enumerate(get_ancestor_path(parents, node)[1:], start=1):
            descendants[ancestor].append((amounts[node], depth))
    expected = [
        (node, sum(n for n, _ in rows), max(depth for _, depth in rows))
        for node, rows in descendants.items()
    ]
    nodes = make_df(
        spark,
        "node string, parent string, n bigint",
        zip(parents, parents.values(), amounts.values()),
    )
    assert rows_of(sum_descendants(nodes, ["n"])) == sorted(expected)


def test_connected_components_match_brute_force(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 2000), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 700)),
        (7, 7),
        (999, 500),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(140)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        rows_of(connected_components(make_df(spark, "a int, b int", edges), "a", "b"))
        == expected
    )
