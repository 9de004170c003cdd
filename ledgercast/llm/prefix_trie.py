"""Build a prefix trie of conversations and compute subtree totals with time-forward processing.

A node id is the bitwise-inverted depth followed by a 128-bit hash of the node's turns, so ascending ids are in reverse
level order. Spark sorts the nodes within each *shard*, a connected subgraph of the trie. A single sweep then visits
every child before its parent and forwards it to that parent through a priority queue (Chiang et al., 1995). A second
sweep propagates totals across shard roots, and the few shards with child shards are swept again with those totals.

New shards start below every node shared by many conversations, and after a fixed number of levels. This bounds shard
size under skew, such as a first turn shared by a third of all conversations or one extremely long conversation.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    last,
    length,
    lit,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgercast.functions.keys import quoted
from ledgercast.llm.positions import row_number_within_group
from ledgercast.llm.spilling_queue import SpillingQueue
from ledgercast.llm.tasks import map_batches, sanitize_text
from ledgercast.operators.joins import broadcast_if_small, salted_join
from ledgercast.operators.relational import find_duplicate_keys, union_all
from ledgercast.runtime.scratch import materialize
from ledgercast.runtime.session import get_shuffle_partitions

ROOT_NODE_ID = bytes([0xFF] * 8 + [0] * 16)
ROWS_PER_BATCH = 10_000
# Also cap shards at 1 / SHARDS_PER_TASK of the average conversations per task, with a floor of MIN_CROWD.
SHARDS_PER_TASK, MIN_CROWD = 4, 16

# The first field is the node's priority queue key.
_Node = namedtuple(
    "_Node",
    "parent node shard depth conv_id parent_conv_id n_convs n_tokens n_children n_leaves saved_tokens",
)
_NODE_TOKENS_SAVED_SQL = "(n_convs - 1) * n_tokens"


@dataclass(frozen=True)
class ShardLimits:
    """Maximum number of ``conversations`` and ``levels`` per shard. These limits do not affect results.

    The sweep across shard roots processes one record for each shard that is split at one of these limits.
    """

    conversations: int = 16_384
    levels: int = 4_096
    queue_items: int = 100_000


class PrefixTrie(NamedTuple):
    """A trie with one row per distinct prefix in ``nodes``, and each ``conv_id``'s terminal ``node`` in ``ends``.

    Each node has a ``parent``, a ``depth`` in turns and the ``n_tokens`` of its last turn. ``n_convs`` counts the
    conversations with this prefix, ``conv_id`` is their minimum id, and ``parent_conv_id`` is the parent's
    ``conv_id``. ``n_children`` counts direct children. Over the subtree, including the node itself, ``n_leaves``
    counts the leaves and ``saved_tokens`` counts the tokens saved by processing each shared prefix only once.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    limits: ShardLimits = ShardLimits(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> PrefixTrie:
    """Build the prefix trie of all conversations. ``tokens`` is the cost per turn, by default its code point count.

    Turns are ordered by ``turn_col``, nulls first, with ties broken by role and then text. A null role or text is
    treated as empty, and duplicate rows count as repeated turns. Rows with a null id are dropped. Ids that appear
    only in ``conversations`` have no turns and end at the root. Texts are hashed map-side without truncation and are
    shuffled only to break ties. Other columns are ignored, and an input with no conversations produces no nodes.
    """
    cost = (
        length(sanitize_text(text_col)) if tokens is None else coalesce(tokens, lit(0))
    )
    columns = [
        col(quoted(id_col)),
        col(quoted(turn_col)),
        sanitize_text(role_col),
        sanitize_text(text_col),
        cost.cast("long"),
    ]
    valid_turns = (
        turns.select(columns)
        .toDF("conv_id", "turn", "role", "text", "n_tokens")
        .where("conv_id IS NOT NULL")
    )
    paths = materialize(_build_prefix_paths(valid_turns, limits.levels))
    conv_nodes = paths.select("conv_id", "node")
    if conversations is not None:
        conv_nodes = conv_nodes.union(
            conversations.select(quoted(id_col), lit(ROOT_NODE_ID)).dropna()
        )
    ends = materialize(conv_nodes.groupBy("conv_id").agg(F.min("node").alias("node")))
    root = (
        ends.selectExpr(
            "min(conv_id) AS conv_id",
            "count(*) AS n_convs",
            "0L AS depth",
            "0L AS n_tokens",
        )
        .where("n_convs > 0")
        .withColumns({"node": lit(ROOT_NODE_ID), "shard": lit(ROOT_NODE_ID)})
    )
    node_counts = paths.groupBy("node", "depth").agg(
        F.expr("min(conv_id) AS conv_id"), F.expr("count(*) AS n_convs")
    )
    target_shard_size = ends.count() // (
        SHARDS_PER_TASK * get_shuffle_partitions(turns.sparkSession)
    )
    split_threshold = min(limits.conversations, max(target_shard_size, MIN_CROWD))
    boundary_nodes = node_counts.where(
        f"n_convs > {split_threshold:d} OR depth % {limits.levels:d} = 0"
    )
    cut_nodes = materialize(union_all([boundary_nodes, root]).select("node", "conv_id"))
    nodes = union_all([_assign_shards(paths, cut_nodes), root])
    initial_totals = {
        "n_children": F.expr("0L"),
        "n_leaves": F.expr("0L"),
        "saved_tokens": F.expr(_NODE_TOKENS_SAVED_SQL),
    }
    partial_totals = materialize(_sweep(nodes.withColumns(initial_totals), limits))
    return PrefixTrie(
        _propagate_shard_totals(partial_totals, cut_nodes, limits).drop("shard"), ends
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the hash of the sorted, comma-separated integer ids that end at that node.

    Ids are concatenated in parallel, in runs of bounded length. SHA-256 is sequential, so each node's runs are then
    streamed through it in order.
    """
    runs = trie.ends.groupBy("node", F.expr("shiftright(conv_id, 12) AS run")).agg(
        F.expr(
            "array_join(CAST(sort_array(collect_list(conv_id)) AS ARRAY<STRING>), ',') AS ids"
        )
    )
    schema = StructType.fromDDL("node binary, ends_sha256 string")
    arrow_schema = to_arrow_schema(schema)

    def hash_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, str]]:
        for node, node_runs in groupby(_rows_of(batches), itemgetter(0)):
            digest = sha256(next(node_runs)[2].encode())
            for _, _, ids in node_runs:
                digest.update(f",{ids}".encode())
            yield node, digest.hexdigest()

    sorted_runs = runs.repartition("node").sortWithinPartitions("node", "run")
    digests = map_batches(
        sorted_runs,
        lambda batches: _to_record_batches(hash_runs(batches), arrow_schema),
        schema,
    )
    return trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": sha256().hexdigest()}
    )


def _build_prefix_paths(turns: DataFrame, levels: int) -> DataFrame:
    """Return each turn's ``conv_id``, ``depth`` and ``n_tokens``, with its trie ``node`` and that node's ``parent``.

    A node's hash is the XOR of the hashes of its (depth, turn) pairs. It can therefore be accumulated in bands of
    ``levels`` turns, so no window partition has to hold an entire conversation.
    """
    turns = turns.withColumn("slot", xxhash64("conv_id", "turn"))
    ties = materialize(find_duplicate_keys(turns, ["slot"]))
    digest_sql = "substring(unhex(sha2(concat(length(role), ':', role, text), 256)), 1, 16) AS digest"
    hashed_turns = turns.join(broadcast_if_small(ties), "slot", "left").selectExpr(
        "conv_id",
        "turn",
        "role",
        "IF(row_count > 1, text, NULL) AS text",
        "n_tokens",
        digest_sql,
    )
    hash_cols = ("high", "low")
    numbered_turns = row_number_within_group(
        materialize(hashed_turns),
        "conv_id",
        ["turn", "role", "text"],
        ["n_tokens", "digest"],
    )
    banded_turns = numbered_turns.selectExpr(
        "conv_id",
        "n_tokens",
        "position AS depth",
        f"(position - 1) DIV {levels:d} AS band",
        *(f"xxhash64('{name}', position, digest) AS {name}" for name in hash_cols),
    )
    long_conv_ids = broadcast_if_small(
        banded_turns.where(f"depth = {levels + 1:d}").select("conv_id")
    )
    bands = banded_turns.join(long_conv_ids, "conv_id", "left_semi").groupBy(
        "conv_id", "band"
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_hashes = bands.agg(
        *(bit_xor(name).alias(name) for name in hash_cols)
    ).select(
        "conv_id",
        "band",
        *(
            bit_xor(name).over(preceding_window).alias(f"earlier_{name}")
            for name in hash_cols
        ),
    )
    cumulative_hashes = {
        f"sum_{name}": bit_xor(name)
        .over(_cumulative_band_window())
        .bitwiseXOR(zeroifnull(f"earlier_{name}"))
        for name in hash_cols
    }
    return (
        banded_turns.join(
            broadcast_if_small(preceding_hashes), ["conv_id", "band"], "left"
        )
        .withColumns(cumulative_hashes)
        .select(
            "conv_id",
            "band",
            "depth",
            "n_tokens",
            _node_id("depth", "sum_high", "sum_low").alias("node"),
            _node_id("depth - 1", "sum_high ^ high", "sum_low ^ low").alias("parent"),
        )
    )


def _assign_shards(paths: DataFrame, cut_nodes: DataFrame) -> DataFrame:
    """Assign each non-root node a ``shard``: its nearest ancestor, or itself, whose parent is a cut node."""
    cut_parents = cut_nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    shard_root = last(
        F.expr("IF(parent_conv_id IS NULL, NULL, node)"), ignorenulls=True
    ).over(_cumulative_band_window())
    return (
        salted_join(paths, cut_parents, ["parent"], spread_by="conv_id")
        .withColumn("shard", shard_root)
        .groupBy("node", "parent", "shard", "depth", "parent_conv_id")
        .agg(
            F.expr("min(conv_id) AS conv_id"),
            F.expr("count(*) AS n_convs"),
            F.expr("max(n_tokens) AS n_tokens"),
        )
    )


def _sweep(nodes: DataFrame, limits: ShardLimits, leaf: int = 1) -> DataFrame:
    """Aggregate totals bottom-up within each shard. Nodes with no child in the shard add ``leaf`` to ``n_leaves``."""
    sorted_nodes = (
        nodes.select(*_Node._fields)
        .repartition("shard")
        .sortWithinPartitions("shard", "node")
    )
    schema = sorted_nodes.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    capacity = limits.queue_items

    def aggregate_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[_Node]:
        queue = SpillingQueue(capacity)
        for node in map(_Node._make, _rows_of(batches)):
            n_children = n_leaves = saved_tokens = 0
            while queue and queue.first.parent == node.node:
                child = queue.pop()
                n_children = n_children + 1
                n_leaves = n_leaves + child.n_leaves
                saved_tokens = saved_tokens + child.saved_tokens
                yield child._replace(parent_conv_id=node.conv_id)
            n_leaves = n_leaves if n_children else leaf
            totals = (
                node.n_children + n_children,
                node.n_leaves + n_leaves,
                node.saved_tokens + saved_tokens,
            )
            node = _Node(*node[: -len(totals)], *totals)
            if node.node == node.shard:
                yield node
            else:
                queue.push(node)

    return map_batches(
        sorted_nodes,
        lambda batches: _to_record_batches(aggregate_subtrees(batches), arrow_schema),
        schema,
    )


def _propagate_shard_totals(
    partial_totals: DataFrame, cut_nodes: DataFrame, limits: ShardLimits
) -> DataFrame:
    """Propagate per-shard partial totals across shard boundaries.

    Most shards have no child shards. Shard roots are pre-aggregated by parent, so only the shards that contain
    such a parent (a boundary node, or ``gate``) take part in the sweep across roots.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")
    ]
    shard_roots = partial_totals.where("node = shard")
    cut_shards = partial_totals.join(
        broadcast_if_small(cut_nodes.select("node")), "node", "left_semi"
    ).select("node", "shard")
    child_totals = (
        shard_roots.withColumn("n_children", lit(1))
        .groupBy(col("parent").alias("node"))
        .agg(*sum_exprs)
    )
    # A boundary node has no children in its own shard, so the first sweep counted it as a leaf.
    boundary_totals = materialize(
        child_totals.join(cut_shards, "node").withColumn(
            "n_leaves", F.expr("n_leaves - 1")
        )
    )
    parent_shards = broadcast_if_small(boundary_totals.select("shard").distinct())

    shard_edges = materialize(
        shard_roots.join(parent_shards, "shard", "left_semi")
        .drop("n_children", "n_leaves", "saved_tokens")
        .withColumnRenamed("parent", "gate")
        .join(boundary_totals.groupBy("shard").agg(*sum_exprs), "shard")
        .join(
            boundary_totals.selectExpr("node AS gate", "shard AS parent"),
            "gate",
            "left",
        )
    )
    descendant_totals = _sweep(
        shard_edges.withColumn("shard", lit(ROOT_NODE_ID)), limits, leaf=0
    ).select("node", "n_leaves", "saved_tokens")
    propagated_totals = descendant_totals.join(
        shard_edges.select("node", "gate"), "node"
    ).withColumn("node", col("gate"))
    incoming_totals = (
        union_all([boundary_totals, propagated_totals]).groupBy("node").agg(*sum_exprs)
    )
    nodes_to_recompute = (
        partial_totals.join(parent_shards, "shard", "left_semi")
        .drop("n_children", "n_leaves", "saved_tokens")
        .join(incoming_totals, "node", "left")
        .fillna(0, ["n_children", "n_leaves", "saved_tokens"])
        .withColumn("saved_tokens", F.expr(f"saved_tokens + {_NODE_TOKENS_SAVED_SQL}"))
    )
    return partial_totals.join(parent_shards, "shard", "left_anti").unionByName(
        _sweep(nodes_to_recompute, limits)
    )


def _cumulative_band_window() -> WindowSpec:
    return (
        Window.partitionBy("conv_id", "band")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _node_id(depth: str, *hashes: str) -> Column:
    hex_parts = (f"lpad(hex({expr}), 16, '0')" for expr in (f"~({depth})", *hashes))
    return F.expr(f"unhex(concat({', '.join(hex_parts)}))")


def _rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values(), strict=True)


def _to_record_batches(
    rows: Iterable[tuple], layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, ROWS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*chunk, strict=True))), layout)
