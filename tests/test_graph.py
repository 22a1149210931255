"""Test connected components and shortest paths against a plain-Python edge relaxation reference."""

from collections import Counter, defaultdict
from random import Random
from unittest.mock import Mock

import pytest

from tests.support.frames import to_row_multiset
from tillwatch.frames import create_literal_df
from tillwatch.operators import graph
from tillwatch.operators.graph import connected_components, nearest_sources


def generate_edges(chain_length):
    rng = Random(3)
    chain = [f"chain{number}" for number in rng.sample(range(9999), chain_length)]
    star = [("hub", f"spoke{number}") for number in range(60)]
    random_edges = [
        (f"n{rng.randrange(90)}", f"n{rng.randrange(90)}") for _ in range(35)
    ]
    return [
        *zip(chain, chain[1:]),
        *star,
        *star[:5],
        *random_edges,
        ("loop", "loop"),
        ("", "n1"),
    ]


def reference_shortest_paths(edges, sources):
    """Return the minimum (distance, source) pair for each reachable node."""
    best = {node: (0, node) for node in sources}
    while True:
        previous = dict(best)
        for src, dst in edges + [edge[::-1] for edge in edges]:
            if src in best:
                candidate = (best[src][0] + 1, best[src][1])
                best[dst] = min(best.get(dst, candidate), candidate)
        if best == previous:
            return best


@pytest.fixture(params=["spark", "tight_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def test_connected_components_match_reference_on_chain_star_and_random_edges(session):
    edges = generate_edges(chain_length=300)
    nodes_by_component = defaultdict(list)
    components_df = connected_components(
        create_literal_df(session, edges, "src string, dst string")
    )
    for node, component in to_row_multiset(components_df).elements():
        nodes_by_component[component].append(node)
    assert sum(map(len, nodes_by_component.values())) == len(
        {node for edge in edges for node in edge}
    )
    for nodes in nodes_by_component.values():
        assert sorted(nodes) == sorted(reference_shortest_paths(edges, nodes[:1]))


def test_nearest_sources_breaks_ties_by_smallest_source(session):
    edges = generate_edges(chain_length=11)
    sources = [edges[0][0], edges[9][1], "spoke9", "spoke10", "n1", "alone"]
    nearest_df = nearest_sources(
        create_literal_df(session, edges, "src string, dst string"),
        create_literal_df(session, [(node,) for node in sources], "node string"),
    )
    assert to_row_multiset(nearest_df) == Counter(
        (node, *best) for node, best in reference_shortest_paths(edges, sources).items()
    )


def test_long_chain_to_hub_needs_few_materializations(tight_spark, monkeypatch):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(4000)]
    spokes = [("c4000", f"spoke{n}") for n in range(2000)]
    cycle = [(f"r{n}", f"r{(n + 1) % 5}") for n in range(5)]
    monkeypatch.setattr(
        graph, "materialize", materialize_spy := Mock(wraps=graph.materialize)
    )
    nearest_df = nearest_sources(
        create_literal_df(
            tight_spark, chain + spokes + cycle, "src string, dst string"
        ),
        create_literal_df(tight_spark, [("c0",)], "node string"),
    )
    expected = [(f"c{n}", n, "c0") for n in range(4001)] + [
        (dst, 4001, "c0") for _, dst in spokes
    ]
    assert to_row_multiset(nearest_df) == Counter(expected)
    assert materialize_spy.call_count <= 22


def test_long_path_with_branch_on_every_node_needs_few_materializations(
    spark, monkeypatch
):
    path = [(f"p{n}", f"p{n + 1}") for n in range(1000)]
    branches = [(f"p{n}", f"b{n}") for n in range(1001)]
    monkeypatch.setattr(
        graph, "materialize", materialize_spy := Mock(wraps=graph.materialize)
    )
    nearest_df = nearest_sources(
        create_literal_df(spark, path + branches, "src string, dst string"),
        create_literal_df(spark, [("p0",), ("p1000",)], "node string"),
    )
    assert to_row_multiset(nearest_df) == Counter(
        (f"{prefix}{n}", min(n, 1000 - n) + extra_hops, "p0" if n <= 500 else "p1000")
        for n in range(1001)
        for extra_hops, prefix in enumerate("pb")
    )
    assert materialize_spy.call_count <= 32
