"""Tests for connected components against a brute-force implementation that merges sets edge by edge."""

import random
from collections import defaultdict

from martwright.operators.components import connected_components


def graph() -> list[tuple]:
    """Build a graph with a long chain, a star, sparse random edges, a duplicate edge, a self-loop and extreme IDs."""
    rng = random.Random(2)
    chain = [(node, node + 1) for node in range(1500)]
    star = [(2000, leaf) for leaf in range(2001, 3000)]
    sparse = [
        (rng.randrange(4000, 4400), rng.randrange(4000, 4400)) for _ in range(220)
    ]
    return [*chain, *star, *sparse, (1, 0), (-5, -5), (-(2**31), 2**31 - 1)]


def brute_force_components(edges: list[tuple]) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {nodes for nodes in component_by_node.values() if len(nodes) > 1}


def test_components_match_brute_force(frame):
    labels = connected_components(frame(graph(), "a int, b int")).collect()
    nodes_by_component = defaultdict(set)
    for row in labels:
        nodes_by_component[row.component].add(row.node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force_components(
        graph()
    )
    assert len(labels) == sum(map(len, nodes_by_component.values()))
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_graph_with_only_self_loops_has_no_components(frame):
    assert (
        connected_components(frame([(1, 1)], "a int, b int"))
        .select("node", "component")
        .collect()
        == []
    )
