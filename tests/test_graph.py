"""Test chain resolution and connected components against pure Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise

from ledgercast.operators.graph import connected_components, resolve_chains
from tests.support import frame, rows


def follow_successors(successors: dict[str, str], start: str) -> tuple:
    visited, node = set(), start
    while node in successors and node not in visited:
        visited.add(node)
        node = successors[node]
    return (start, None, None) if node in visited else (start, node, len(visited))


def reference_connected_components(edges: list[tuple[str, str]]) -> set[frozenset[str]]:
    components: dict[str, frozenset[str]] = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return {component for component in components.values() if len(component) > 1}


def test_chains_resolve_to_terminal_node_and_cycles_to_null(spark):
    rng = random.Random(3)
    successors = {f"chain{i}": f"chain{i + 1}" for i in range(130)}
    successors |= {f"ring{i}": f"ring{(i + 1) % 8}" for i in range(8)}
    successors |= {
        "tail0": "tail1",
        "tail1": "ring3",
        "pair0": "pair1",
        "pair1": "pair0",
    }
    successors |= {f"fan{i}": "chain120" for i in range(400)}
    successors |= {f"any{i}": f"any{rng.randrange(330)}" for i in range(300)}
    resolved_df = resolve_chains(
        frame(spark, "node string, successor string", successors.items())
    )
    assert rows(resolved_df, "node", "last", "hops") == Counter(
        follow_successors(successors, node) for node in successors
    )


def test_connected_components_of_long_paths_stars_and_random_edges(spark):
    rng = random.Random(4)
    edges = list(pairwise(f"sorted{i:03d}" for i in range(200)))
    edges += pairwise(f"mixed{i}" for i in rng.sample(range(200), 200))
    edges += [("hub", f"spoke{i}") for i in range(500)]
    edges += [
        (f"any{rng.randrange(300)}", f"any{rng.randrange(300)}") for _ in range(160)
    ]
    edges += [("self", "self"), ("", "blank"), *edges[:20]]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        frame(spark, "a string, b string", edges)
    ).collect():
        nodes_by_component[component].append(node)
    assert {
        frozenset(nodes) for nodes in nodes_by_component.values()
    } == reference_connected_components(edges)
    assert all(
        component in nodes and len(nodes) == len(set(nodes))
        for component, nodes in nodes_by_component.items()
    )


def test_empty_graph_returns_no_rows(spark):
    assert resolve_chains(frame(spark, "node string, successor string", [])).isEmpty()
    assert connected_components(frame(spark, "a string, b string", [])).isEmpty()
