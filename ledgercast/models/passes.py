"""Run one pass over the training blocks to expand the open nodes of all models.

Each task aggregates its rows into a histogram per model and node, by feature and bin. The partial histograms are
shuffled by node and the split is chosen on the executor, so they never reach the driver. Once non-root nodes are
small enough, their rows are shuffled instead and each whole subtree is grown in that pass. Both strategies produce
the same tree; the second saves deep trees most of their passes and avoids many sparse histograms.

Only the smaller of two siblings is aggregated. The sums are exact, so the other sibling's histogram is derived by
subtraction from the parent's.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from ledgercast.models.binning import BLOCK_SCHEMA, Block, StoredBlocks, read_blocks
from ledgercast.models.splits import Loss, Splitter
from ledgercast.models.trees import NODE_DTYPE, Tree

# Maximum number of partial histograms a task merges per node. With more partitions, the merge runs in stages.
MERGE_FAN_IN = 1_024
# A task flushes its buffered partial results once they exceed this size.
BUFFER_BYTES = 32 << 20
# Sentinel node ID under which the loss is shuffled and aggregated like a histogram.
_LOSS_NODE_ID = 0

_MESSAGE_SCHEMA = pa.schema(
    {"model": pa.int32(), "node": pa.int64(), "content": pa.binary()}
)
_RESULT_SCHEMA = _MESSAGE_SCHEMA.append(pa.field("children", pa.binary())).append(
    pa.field("histogram", pa.binary())
)


@dataclass(frozen=True)
class PassRequest:
    """The work to do for one model in a pass.

    Attributes:
        recent: Completed trees not yet included in the blocks' scores.
        tree: The tree being grown.
        summed: IDs of the leaves to split using aggregated histograms.
        gathered: IDs of the leaves small enough to grow their whole subtree from their rows.
        measured: The ``watching`` (validation) flag of the blocks to compute the loss on, or None to skip it.
        parents: The parent histogram of each ``summed`` leaf whose sibling also needs splitting.
        keeps_histograms: Whether to return the histograms of nodes whose children can be split.
    """

    loss: Loss
    splitter: Splitter
    recent: tuple[Tree, ...]
    tree: Tree
    summed: frozenset[int]
    gathered: frozenset[int]
    measured: bool | None
    parents: Mapping[int, np.ndarray]
    keeps_histograms: bool

    @property
    def row(self) -> np.dtype:
        return np.dtype(
            [("bins", "u1", (self.splitter.features,)), ("derivatives", "f8", (2,))]
        )


@dataclass
class PassResult:
    """The output of a pass for one model: finalized nodes (``decided``), their new ``children``, and the ``loss``."""

    decided: list[np.ndarray] = field(default_factory=list)
    children: list[np.ndarray] = field(default_factory=list)
    histograms: dict[int, np.ndarray] = field(default_factory=dict)
    loss: int = 0


def run_pass(
    blocks: StoredBlocks, requests: Mapping[int, PassRequest]
) -> dict[int, PassResult]:
    """Scan the blocks once and return the result of each model's request."""
    requests_bc = blocks.rows.sparkSession.sparkContext.broadcast(requests)
    messages = _emit_messages(blocks.rows, requests_bc)
    num_partitions = blocks.partitions
    num_nodes = sum(
        len(request.summed) + len(request.gathered) for request in requests.values()
    )
    num_buckets = num_partitions
    while num_buckets > MERGE_FAN_IN:
        num_buckets = math.ceil(num_buckets / MERGE_FAN_IN)
        salted_df = messages.withColumn("part", spark_partition_id() % num_buckets)
        messages = _merge_messages(
            salted_df.repartition(
                min(num_partitions, num_nodes * num_buckets), "model", "node", "part"
            ).drop("part"),
            requests_bc,
        )
    result_rows = _reduce_messages(
        messages.repartition(min(num_partitions, num_nodes), "model", "node"),
        requests_bc,
    ).collect()
    requests_bc.destroy()
    results = defaultdict(PassResult)
    for model, node, content, children, histogram in result_rows:
        if node == _LOSS_NODE_ID:
            results[model].loss = int(np.frombuffer(content, np.int64)[0])
        else:
            results[model].decided.append(np.frombuffer(content, NODE_DTYPE))
            results[model].children.append(np.frombuffer(children, NODE_DTYPE))
        if histogram:
            results[model].histograms[node] = np.frombuffer(histogram, np.int64)
    return results


def update_block_scores(
    blocks: StoredBlocks, pending_trees: Mapping[int, tuple[Tree, ...]]
) -> StoredBlocks:
    """Return new blocks whose scores include ``pending_trees``, dropping the blocks of all other models."""
    trees_bc = blocks.rows.sparkSession.sparkContext.broadcast(pending_trees)

    def update_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            yield block._replace(
                scores=_scores(block, trees_bc.value[block.model])
            ).as_batch()

    updated_blocks = StoredBlocks(
        blocks.rows.where(col("model").isin(list(pending_trees))).mapInArrow(
            update_partition, BLOCK_SCHEMA
        )
    )
    trees_bc.destroy()
    return updated_blocks


def _scores(block: Block, pending_trees: Iterable[Tree]) -> np.ndarray:
    return sum((tree.values(block.bins) for tree in pending_trees), block.scores)


def _emit_messages(blocks_df: DataFrame, requests_bc: Broadcast) -> DataFrame:
    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = {}
        row_buffer = []
        buffered_bytes = 0
        for block in read_blocks(batches):
            request = requests_bc.value.get(block.model)
            for node, content in (
                _compute_node_contributions(block, request) if request else ()
            ):
                key = (block.model, node)
                buffered_bytes += 0 if key in partial_sums else content.nbytes
                if node in request.gathered:
                    row_buffer.append((key, content))
                else:
                    partial_sums[key] = partial_sums.get(key, 0) + content
            if buffered_bytes > BUFFER_BYTES:
                yield _build_message_batch([*partial_sums.items(), *row_buffer])
                partial_sums = {}
                row_buffer = []
                buffered_bytes = 0
        yield _build_message_batch([*partial_sums.items(), *row_buffer])

    return blocks_df.mapInArrow(map_partition, from_arrow_schema(_MESSAGE_SCHEMA))


def _compute_node_contributions(
    block: Block, request: PassRequest
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a block's contribution to each node: its loss, a partial histogram, or raw rows."""
    if block.watching == request.measured:
        block = block._replace(scores=_scores(block, request.recent))
        pending_trees = ()
        yield _LOSS_NODE_ID, np.array([request.loss.total(block.labels, block.scores)])
    else:
        pending_trees = request.recent
    if block.watching:
        return
    node_ids = request.tree.nodes["node"]
    leaf_indices = request.tree.leaves_of(block.bins)
    active_indices = np.flatnonzero(
        np.isin(node_ids, [*request.summed, *request.gathered]).take(leaf_indices)
    )
    if len(active_indices) < len(leaf_indices):
        block = block.take(active_indices)
        leaf_indices = leaf_indices.take(active_indices)
    derivatives = request.loss.derivatives(block.labels, _scores(block, pending_trees))
    if request.summed:
        is_summed = np.isin(node_ids, list(request.summed))
        # Rows of gathered leaves go into an extra histogram, which is discarded.
        histogram_indices = np.where(
            is_summed, is_summed.cumsum() - 1, len(request.summed)
        ).take(leaf_indices)
        histograms = request.splitter.histograms(
            block.bins, derivatives, histogram_indices, len(request.summed) + 1
        )
        yield from zip(node_ids[is_summed].tolist(), histograms)
    if request.gathered:
        row_indices = np.flatnonzero(
            np.isin(node_ids, list(request.gathered)).take(leaf_indices)
        )
        # Downcast so that NumPy can use radix sort, which runs in linear time.
        row_indices = row_indices[
            np.argsort(
                leaf_indices[row_indices].astype(np.min_scalar_type(len(node_ids))),
                kind="stable",
            )
        ]
        rows = np.empty(len(row_indices), request.row)
        rows["bins"], rows["derivatives"] = (
            block.bins.take(row_indices, axis=1).T,
            derivatives.take(row_indices, axis=1).T,
        )
        leaf_offsets = np.flatnonzero(np.diff(leaf_indices[row_indices], prepend=-1))
        yield from zip(
            node_ids[leaf_indices[row_indices[leaf_offsets]]].tolist(),
            np.split(rows, leaf_offsets[1:]),
        )


def _merge_messages(messages: DataFrame, requests_bc: Broadcast) -> DataFrame:
    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_message_batch([merged])
            for merged in _aggregate_by_node(batches, requests_bc.value)
        )

    return messages.sortWithinPartitions("model", "node").mapInArrow(
        merge_partition, from_arrow_schema(_MESSAGE_SCHEMA)
    )


def _reduce_messages(messages: DataFrame, requests_bc: Broadcast) -> DataFrame:
    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = []
        for (model, node), content in _aggregate_by_node(batches, requests_bc.value):
            request = requests_bc.value[model]
            results.append(
                {"model": model, **_compute_node_result(request, node, content)}
            )
            if node in request.parents:
                results.append(
                    {
                        "model": model,
                        **_compute_node_result(
                            request, node ^ 1, request.parents[node] - content
                        ),
                    }
                )
        yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)

    return messages.sortWithinPartitions("model", "node").mapInArrow(
        reduce_partition, from_arrow_schema(_RESULT_SCHEMA)
    )


def _compute_node_result(
    request: PassRequest, node: int, content: np.ndarray
) -> dict[str, int | bytes | None]:
    result = content
    children = np.empty(0, NODE_DTYPE)
    if node in request.gathered:
        result = request.splitter.subtree(
            node, content["bins"].T.copy(), content["derivatives"].T.copy()
        )
    elif node != _LOSS_NODE_ID:
        result, children = request.splitter.decide(np.array([node]), content)
    histogram_bytes = (
        content.tobytes()
        if request.keeps_histograms and request.splitter.may_split(children).any()
        else None
    )
    return {
        "node": node,
        "content": result.tobytes(),
        "children": children.tobytes(),
        "histogram": histogram_bytes,
    }


def _aggregate_by_node(
    batches: Iterable[pa.RecordBatch], requests: Mapping[int, PassRequest]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Group sorted messages by model and node, concatenating raw rows and adding up partial sums."""
    messages = (
        message
        for batch in batches
        for message in zip(*batch.to_pydict().values(), strict=True)
    )
    for (model, node), node_messages in groupby(messages, lambda message: message[:2]):
        contents = (content for _, _, content in node_messages)
        if node in requests[model].gathered:
            yield (model, node), np.frombuffer(b"".join(contents), requests[model].row)
        else:
            yield (model, node), sum(
                np.frombuffer(content, np.int64) for content in contents
            )


def _build_message_batch(contents: list[tuple[tuple, np.ndarray]]) -> pa.RecordBatch:
    messages = [
        {"model": model, "node": node, "content": content.tobytes()}
        for (model, node), content in contents
    ]
    return pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)
