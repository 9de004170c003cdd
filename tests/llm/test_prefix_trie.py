"""All chat turns in this module are synthetic test data."""

from __future__ import annotations

import heapq
import random
import tracemalloc
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgercast.llm import prefix_trie
from ledgercast.llm.positions import row_number_within_group
from ledgercast.llm.prefix_trie import ShardLimits, build_prefix_trie, with_end_digests
from ledgercast.llm.spilling_queue import SpillingQueue
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import frame, rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
OUTPUT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)
CONFLICTING_COLUMNS = (
    "node",
    "parent",
    "shard",
    "depth",
    "position",
    "slot",
    "digest",
    "n_tokens",
    "row_count",
    "band",
)


def make_turns_df(spark, turns):
    return (
        frame(spark, TURN_SCHEMA, turns)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))
        .repartition(3, "text")
    )


def make_branching_turns() -> list[tuple]:
    """Generate many short conversations with shared prefixes, two very long conversations, and edge-case rows.

    The short conversations draw on only a few texts, and many share the same first turn.
    """
    rng = random.Random(5)
    turns = [
        (
            conv_id,
            turn,
            rng.choice(["user", "bot"]) if turn else "user",
            rng.choice(["hi", "hi", "ok!", "é日"]),
        )
        for conv_id in range(-20, 20_000, 97)
        for turn in range(rng.randint(1, 8))
    ]
    turns += [
        (conv_id, turn, "user", f"step {turn % 7}")
        for conv_id, num_turns in ((1, 400), (2, 251))
        for turn in range(num_turns)
    ]
    turns += [
        (conv_id, turn, "bot", text)
        for conv_id in (3, 4)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    turns += [(5, None, None, None), (6, 9, "", ""), (None, 0, "user", "nobody's")]
    turns += [(7, 1, "user", "hi")] * 3 + [(8, 0, "a", "bc"), (9, 0, "ab", "c")]
    return turns + [
        (10, 2, "user", "ok!"),
        (10, 2, "user", "hi"),
        (10, 2, "bot", "ok!"),
        (10, None, "user", "hi"),
    ]


def test_trie_matches_hand_computed_example(spark):
    conversations = {
        1: ["hello", "hi"],
        2: ["hello", "hi", "bye"],
        3: ["hello", "no"],
        4: ["other"],
    }
    turns_df = make_turns_df(
        spark,
        [
            (conv_id, turn, "user", text)
            for conv_id, texts in conversations.items()
            for turn, text in enumerate(texts)
        ],
    )
    trie = build_prefix_trie(
        turns_df, frame(spark, "conv_id long", [(0,), (1,), (None,)])
    )
    assert rows(trie.nodes, *OUTPUT_COLUMNS[:-1]) == Counter(
        [
            (0, 0, None, 5, 2, 3, 12),
            (1, 1, 0, 3, 2, 2, 12),
            (1, 2, 1, 2, 1, 1, 2),
            (2, 3, 1, 1, 0, 1, 0),
            (3, 2, 1, 1, 0, 1, 0),
            (4, 1, 0, 1, 0, 1, 0),
        ]
    )
    depths_df = trie.ends.join(trie.nodes.select("node", "depth"), "node").select(
        "conv_id", "depth"
    )
    assert dict(depths_df.collect()) == {0: 0} | {
        conv_id: len(texts) for conv_id, texts in conversations.items()
    }


@pytest.mark.parametrize(
    "limits", [ShardLimits(), ShardLimits(conversations=12, levels=3, queue_items=2)]
)
def test_trie_matches_recursive_reference_for_any_shard_limits(
    spark, like_a_cluster, monkeypatch, limits
):
    original_sweep = prefix_trie._sweep
    max_shard_size_dfs = []

    def sweep_spy(nodes_df, *args, **kwargs):
        max_shard_size_dfs.append(nodes_df.groupBy("shard").count().agg(F.max("count")))
        return original_sweep(nodes_df, *args, **kwargs)

    monkeypatch.setattr(prefix_trie, "_sweep", sweep_spy)
    trie = build_prefix_trie(
        make_turns_df(spark, make_branching_turns()), limits=limits
    )
    assert rows(with_end_digests(trie), *OUTPUT_COLUMNS) == Counter(
        plain.prefix_trie(plain.conversations(make_branching_turns()))
    )
    assert max_shard_size_dfs[0].first()[0] <= limits.conversations * limits.levels


def test_empty_input_produces_no_nodes(spark):
    assert with_end_digests(build_prefix_trie(make_turns_df(spark, []))).collect() == []


def test_row_numbers_are_consecutive_for_group_spanning_partitions(
    spark, like_a_cluster
):
    skewed_df = spark.range(30_000, numPartitions=5).selectExpr(
        "IF(id % 3 = 0, id % 50, 7) AS key", "id DIV 2 AS value"
    )
    group_counts, expected = Counter(), Counter()
    for key, value in sorted(skewed_df.collect()):
        group_counts[key] += 1
        expected[key, value, group_counts[key]] += 1
    assert (
        rows(row_number_within_group(skewed_df, "key", ["value"], ["value"]))
        == expected
    )


@pytest.mark.parametrize("capacity", [1, 7, 1_000])
def test_spilling_queue_matches_heapq_at_any_capacity(capacity):
    rng = random.Random(capacity)
    queue = SpillingQueue(capacity)
    heap = []
    for step in range(6_000):
        if heap and (step > 4_000 or rng.random() < 0.3):
            assert queue.first == heap[0] and queue.pop() == heapq.heappop(heap)
        else:
            queue.push(item := (rng.randrange(500), "payload"))
            heapq.heappush(heap, item)
        assert bool(queue) == bool(heap)


def test_spilling_queue_limits_peak_memory():
    queue = SpillingQueue(2_000)
    tracemalloc.start()
    for i in range(60_000):
        queue.push((-i, f"{i:>1000}"))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 30e6
    assert [queue.pop()[0] for _ in range(60_000)] == list(range(-59_999, 1))
