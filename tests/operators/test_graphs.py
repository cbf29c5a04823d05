"""Test graph operators against reference traversals and a linear solver."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from tests.support import rows_of, solve_pagerank
from tillhouse.operators.components import connected_components
from tillhouse.operators.hierarchies import subtree_totals, find_roots
from tillhouse.operators.pagerank import pagerank


def make_edge_case_hierarchy():
    """Build a long chain, a hub, a missing root and cycles of 1, 2, 5 (with a tail) and 8 nodes."""
    parents = {0: None} | {node: node - 1 for node in range(1, 40)}
    parents |= dict.fromkeys(range(100, 160), 3)
    parents |= {200: 999, 201: 200, 210: 210, 220: 221, 221: 220}
    parents |= {300 + step: 300 + (step + 1) % 5 for step in range(5)}
    parents |= {400 + step: 400 + (step + 1) % 8 for step in range(8)}
    return parents | {node: node - 1 for node in range(305, 325)}


def trace_ancestors(node, parents):
    """Return the path from a node through its ancestors, and whether it reaches a cycle."""
    path = [node]
    while (parent := parents.get(path[-1])) is not None:
        if parent in path:
            return path, True
        path.append(parent)
    return path, False


def test_connected_components(spark, at_both_scales):
    ids = random.Random(1).sample(range(-(2**61), 2**61), 260)
    chain = ids[:150]
    star = ids[150:257]
    singleton = ids[257:258]
    pair = ids[258:]
    edges = [
        *pairwise(chain),
        *[(leaf, star[0]) for leaf in star],
        singleton * 2,
        pair,
        pair[::-1],
    ]
    components = defaultdict(set)
    labels = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    for node, component in labels.collect():
        components[component].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, singleton, pair])
    )


def test_find_roots(spark, at_both_scales):
    parents = make_edge_case_hierarchy()
    expected = []
    for node in sorted(parents):
        path, has_cycle = trace_ancestors(node, parents)
        expected.append(
            (node, None, None) if has_cycle else (node, path[-1], len(path) - 1)
        )
    nodes = spark.createDataFrame(list(parents.items()), "node bigint, parent bigint")
    assert rows_of(find_roots(nodes)) == expected


@pytest.mark.parametrize(
    "parents", [make_edge_case_hierarchy(), {1: 2, 2: 3, 3: 1}, {1: None}]
)
def test_subtree_totals(spark, parents):
    expected = dict.fromkeys(parents, 0)
    for node in parents:
        for ancestor in set(trace_ancestors(node, parents)[0]) & set(parents):
            expected[ancestor] += node
    rows = [(node, parent, node) for node, parent in parents.items()]
    nodes = spark.createDataFrame(rows, "node bigint, parent bigint, value bigint")
    assert rows_of(subtree_totals(nodes, ["value"])) == sorted(expected.items())


def run_pagerank(spark, nodes, edges):
    return dict(
        pagerank(
            spark.createDataFrame([(node,) for node in nodes], "node int"),
            spark.createDataFrame(edges, "source int, target int, weight bigint"),
        ).collect()
    )


def test_pagerank_with_hub_dangling_and_isolated_nodes(spark, at_both_scales):
    rng = random.Random(1)
    edges = [(0, target, 1) for target in range(1, 70)]
    edges += [
        (source, rng.randrange(70), 1 + i) for source in range(30) for i in range(3)
    ]
    scores = run_pagerank(spark, range(75), edges)
    assert scores == pytest.approx(solve_pagerank(range(75), edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize(
    "edges", [[], [(0, 1, 1), (1, 0, 1), (2, 0, 9), (3, 2, 1), (4, 3, 1)]]
)
def test_pagerank_with_no_edges_or_a_rank_sink(spark, edges):
    expected = solve_pagerank(range(6), edges)
    assert run_pagerank(spark, range(6), edges) == pytest.approx(expected, rel=1e-3)
