"""Test graph algorithms on difficult topologies: chains, stars, cycles and dangling nodes."""

import random
from collections import defaultdict
from unittest.mock import Mock

import pytest

from searchtrail.operators import graph
from searchtrail.operators.graph import (
    connected_components,
    find_nearest_targets,
    pagerank,
)
from tests.helpers import assert_same_rows, create_df

EDGE_SCHEMA = "src string, dst string"


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [f"c{i:04d}" for i in range(1500)]
    star = ["z-hub"] + [f"s{i}" for i in range(300)]
    cycle = ["x", "y", "z"]
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, star[0]) for leaf in star],
        *zip(cycle, "yzx"),
    ]
    members = defaultdict(set)
    for node, component in connected_components(
        create_df(spark, edges * 2, EDGE_SCHEMA)
    ).collect():
        members[component].add(node)
    assert sorted(members.values(), key=len) == [set(cycle), set(star), set(chain)]


def test_nearest_targets_match_bellman_ford(spark):
    rng = random.Random(1)
    nodes = [f"n{i:02d}" for i in range(70)]
    chain = [f"c{i:02d}" for i in range(40)] + [nodes[0]]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(100)]
    edges += [
        *zip(chain, chain[1:]),
        ("c20", "c05"),
        ("loop-a", "loop-b"),
        ("loop-b", "loop-a"),
    ]
    targets = nodes[:3]
    nearest = {target: (0, target) for target in targets}
    for _ in edges:
        for src, dst in edges:
            if dst in nearest:
                candidate = (nearest[dst][0] + 1, nearest[dst][1])
                nearest[src] = min(nearest.get(src, candidate), candidate)
    actual_df = find_nearest_targets(
        create_df(spark, edges, EDGE_SCHEMA),
        create_df(spark, zip(targets), "node string"),
    )
    assert_same_rows(
        actual_df, [(node, *path) for node, path in nearest.items() if path[0]]
    )


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 3), ("a", "*", 1), ("b", "a", 1), ("b", "", 2)]
    out_weights = {"a": 4, "b": 3, "*": 0, "": 0, "alone": 0}
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(7):
        dangling_share = sum(
            scores[node] for node in out_weights if not out_weights[node]
        ) / len(out_weights)
        scores = {
            node: 0.15 / len(out_weights)
            + 0.85
            * (
                dangling_share
                + sum(scores[s] * w / out_weights[s] for s, d, w in edges if d == node)
            )
            for node in out_weights
        }
    actual_df = pagerank(
        create_df(spark, out_weights.items(), "node string, weight_out bigint"),
        create_df(spark, edges, f"{EDGE_SCHEMA}, weight bigint"),
        steps=7,
    )
    assert {row.node: row.score for row in actual_df.collect()} == pytest.approx(
        scores, rel=1e-12
    )


def test_long_chain_with_shortcuts_needs_few_materializations(spark, monkeypatch):
    length = 3000
    edges = [(str(node + 1), str(node)) for node in range(length)]
    edges += [("2500", "500"), ("7", "2000"), ("x", "y"), ("y", "z"), ("z", "x")]
    materialize_spy = Mock(wraps=graph.materialize)
    monkeypatch.setattr(graph, "materialize", materialize_spy)
    actual_df = find_nearest_targets(
        create_df(spark, edges, EDGE_SCHEMA), create_df(spark, [("0",)], "node string")
    )
    hops = {node: node if node < 2500 else node - 1999 for node in range(1, length + 1)}
    assert_same_rows(actual_df, [(str(node), hops[node], "0") for node in hops])
    assert materialize_spy.call_count < 40
