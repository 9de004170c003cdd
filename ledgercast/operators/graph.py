"""Iterative graph algorithms that resolve paths of any length in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates lineage and lets the job survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgercast.operators.joins import HotKeys, hot_keys_from_counts, salted_join
from ledgercast.operators.relational import union_all
from ledgercast.runtime.scratch import materialize

# The graph shrinks with each iteration, so it is coalesced into fewer output files.
MIN_EDGES_PER_TASK = 100_000


def resolve_chains(successors: DataFrame) -> DataFrame:
    """Resolve each ``node -> successor`` chain to its terminal node using pointer jumping.

    ``successors`` has one row per node. Returns ``node, last, hops``, with null ``last`` and ``hops``
    for paths that never terminate. Each iteration doubles the distance covered by unresolved paths.
    A path of d hops contains nodes at every shorter distance from its terminal node, so once an
    iteration resolves no path, all remaining paths lead into cycles.
    """
    open_paths = materialize(
        successors.selectExpr(
            "node", "successor AS last", "1L AS hops", "false AS closed"
        )
    )
    closed_paths: list[DataFrame] = []
    while True:
        next_segments = union_all([open_paths, *closed_paths]).selectExpr(
            "node AS last",
            "last AS next_last",
            "hops AS next_hops",
            "closed AS next_closed",
        )
        extended_paths = materialize(
            salted_join(
                open_paths, next_segments, ["last"], spread_by="node"
            ).selectExpr(
                "node",
                "coalesce(next_last, last) AS last",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_closed, true) AS closed",
            )
        )
        closed_paths.append(extended_paths.where("closed"))
        open_paths = extended_paths.where("NOT closed")
        n_newly_closed, n_open = extended_paths.selectExpr(
            "count_if(closed)", "count_if(NOT closed)"
        ).first()
        if not n_newly_closed or not n_open:
            return union_all([*closed_paths, open_paths.select("node")]).drop("closed")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected ``edges`` (``a``, ``b``) with a ``component``, identified by a member node.

    Uses randomized contraction: each iteration merges every node into the neighbour with the lowest hash,
    itself included. Reseeding the hash each iteration shrinks chains by a constant factor regardless of
    node numbering, and finished components drop out, so the total cost is a small multiple of the first
    iteration. Nodes with only self-loops are excluded.
    """
    edges = materialize(_deduplicate_edges(edges))
    contractions: list[tuple[DataFrame, HotKeys]] = []
    while n_edges := edges.count():
        n_partitions = max(
            edges.sparkSession.sparkContext.defaultParallelism,
            n_edges // MIN_EDGES_PER_TASK,
        )
        adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        rank_template = (
            f"struct(xxhash64({len(contractions)}, {{0}}) AS draw, {{0}} AS id)"
        )
        component_sql = f"min(least({rank_template.format('node')}, {rank_template.format('neighbour')})).id AS component"
        contraction = materialize(
            adjacency.groupBy("node")
            .agg(expr(component_sql), expr("count(*) AS degree"))
            .coalesce(n_partitions)
        )
        hot_keys = hot_keys_from_counts(contraction, ["node"], "degree", 2 * n_edges)
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            node_mapping = contraction.selectExpr(
                f"node AS {endpoint}", f"component AS merged_{endpoint}"
            )
            edges = salted_join(
                edges, node_mapping, [endpoint], spread_by=other_endpoint, hot=hot_keys
            )
        edges = materialize(
            _deduplicate_edges(
                edges.selectExpr("merged_a AS a", "merged_b AS b")
            ).coalesce(n_partitions)
        )
        contractions.append((contraction.drop("degree"), hot_keys))
    components = (
        contractions.pop()[0]
        if contractions
        else edges.selectExpr("a AS node", "b AS component")
    )
    # Only high-degree nodes can have many nodes merged into them, so the same hot keys apply in the backward pass.
    for contraction, hot_keys in reversed(contractions):
        final_labels = components.selectExpr("node AS component", "component AS final")
        components = salted_join(
            contraction, final_labels, ["component"], spread_by="node", hot=hot_keys
        ).selectExpr("node", "coalesce(final, component) AS component")
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
