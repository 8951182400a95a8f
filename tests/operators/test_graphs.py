"""Tests for connected components."""

import random
from itertools import pairwise

from tests.support import make_df, rows_broadcast, values
from wanderscore.operators import graphs


def compute_components(spark, edges) -> dict:
    components_df = graphs.connected_components(
        make_df(spark, "a int, b int", edges), "a", "b"
    )
    pairs = values(components_df, "node", "component")
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def test_components_match_set_union_reference(spark):
    rng = random.Random(17)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [(500, spoke) for spoke in range(400, 600)] + [
        (700, 700),
        (701, 702),
        (702, 701),
    ]
    members = {}
    for a, b in edges:
        merged = members.get(a, {a}) | members.get(b, {b})
        members.update(dict.fromkeys(merged, merged))
    expected = {node: min(component) for node, component in members.items()}
    assert compute_components(spark, [*edges, (800, None)]) == expected


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    calls = []
    materialize = graphs.materialize
    monkeypatch.setattr(
        graphs, "materialize", lambda df: calls.append(1) or materialize(df)
    )
    assert compute_components(spark, list(pairwise(range(500)))) == dict.fromkeys(
        range(500), 0
    )
    assert len(calls) <= 12


def test_large_graph_is_not_broadcast(spark):
    nodes = range(30_000)
    with rows_broadcast(spark) as broadcast_sizes:
        components = compute_components(
            spark, [(node, node - 1) for node in nodes if node % 3]
        )
    assert components == {node: node - node % 3 for node in nodes}
    assert broadcast_sizes == []


def test_empty_graph_has_no_components(spark):
    assert compute_components(spark, []) == {}
