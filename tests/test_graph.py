"""Test graph algorithms against Python reference implementations."""

import random

import pytest

from martwright.operators import graph
from tests.helpers import to_multiset, create_df, collect_tuples


def tangle():
    """Build a graph with random parents, a long chain, a long cycle with a tail and a hub node."""
    rng = random.Random(1)
    parents = {node: rng.choice([None, -99, *range(150)]) for node in range(150)}
    chain = rng.sample(range(200, 270), 70)
    cycle = rng.sample(range(300, 348), 48)
    parents |= dict(zip(chain, [None, *chain], strict=False))
    parents |= dict(zip(cycle, [cycle[36], *cycle], strict=False))
    return parents | dict.fromkeys(range(400, 600), 3) | {-1: -1}


def single_cycle():
    return {node: (node + 5) % 16 for node in range(16)}


def small_tree():
    return {1: None, 2: 1, 3: 2, 4: 2}


def get_ancestor_chain(node, parents):
    chain = [node]
    while parents[chain[-1]] in parents and parents[chain[-1]] not in chain:
        chain.append(parents[chain[-1]])
    return chain


@pytest.mark.parametrize("shape", [tangle, single_cycle, dict])
def test_find_roots(spark, shape):
    parents, expected = shape(), []
    for node in parents:
        *path, root = get_ancestor_chain(node, parents)
        expected.append(
            (node, None, None) if parents[root] in parents else (node, root, len(path))
        )
    roots = graph.find_roots(
        create_df(spark, "node long, parent long", parents.items())
    )
    assert to_multiset(roots) == to_multiset(expected)


@pytest.mark.parametrize("shape", [tangle, single_cycle, small_tree, dict])
def test_aggregate_subtrees(spark, shape):
    parents = shape()
    expected = dict.fromkeys(parents, 0)
    for node in parents:
        for ancestor in get_ancestor_chain(node, parents):
            expected[ancestor] += node * node + 1
    rows = [(node, parent, node * node + 1) for node, parent in parents.items()]
    totals = graph.aggregate_subtrees(
        create_df(spark, "node long, parent long, weight long", rows), ["weight"]
    )
    assert to_multiset(totals) == to_multiset(expected.items())


@pytest.mark.parametrize("shape", [tangle, dict])
def test_connected_components(spark, shape):
    edges = [(node, parent) for node, parent in shape().items() if parent is not None]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(group)) for node, group in components.items() if node != min(group)
    ]
    assert to_multiset(
        graph.connected_components(create_df(spark, "a long, b long", edges))
    ) == to_multiset(expected)


def test_connected_components_handles_skewed_key(spark):
    node_keys = spark.range(200_000).selectExpr("id AS node", "'placeholder' AS key")
    components = graph.connected_components(graph.edges_by_shared_key(node_keys))
    assert collect_tuples(components.groupBy("root").count()) == [(0, 199_999)]
