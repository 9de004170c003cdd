"""Train many gradient-boosted models at once, using shared passes over the data.

Each model starts from a base score. Every tree is fitted to the gradients and Hessians of the current loss and
scaled by the learning rate. Models advance independently: in the same pass, one may start a new tree while
another splits deep nodes. The number of Spark jobs is therefore determined by the slowest model alone.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, expr, lit

from ledgercast.models.binning import (
    BinEdges,
    StoredBlocks,
    encode_blocks,
    encode_packed_blocks,
    cut_points,
    build_binned_blocks,
)
from ledgercast.models.packed_rows import PackedRows
from ledgercast.models.passes import (
    PassResult,
    PassRequest,
    update_block_scores,
    run_pass,
)
from ledgercast.models.scoring import ModelGroup, group_index, raw_feature_array
from ledgercast.models.splits import FIXED_POINT_UNIT, Loss, Splitter
from ledgercast.models.trees import LEAF, NODE_DTYPE, BoostedTrees, Tree
from ledgercast.operators.relational import union_all
from ledgercast.runtime.session import run_concurrently
from ledgercast.runtime.workers import distribute_package
from ledgercast.settings import ModelSize

logger = logging.getLogger(__name__)

# Below this many rows, a task's startup overhead exceeds its run time.
MIN_ROWS_PER_TASK = 15_000
# Above this many rows per core, blocks are binned in multiple waves of tasks.
MAX_ROWS_PER_TASK = 5_000_000
# A single task may build a non-root node's subtree if the node has at most this many rows per pass saved.
MAX_GATHERED_ROWS = 32_768
# Maximum nodes processed per model in one pass. The rest are deferred to the next pass.
MAX_OPEN_NODES = 512
# Per-model limit on histograms cached between passes. Above it, both siblings are aggregated from their rows.
MAX_CACHED_HISTOGRAM_BYTES = 1 << 20
# Rewriting the blocks costs about as much as scoring their rows with this many trees.
TREES_PER_REWRITE = 100
# Minimum relative reduction of the best loss that counts as an improvement for early stopping.
MIN_IMPROVEMENT = 1e-4


@dataclass(frozen=True)
class TrainingSpec:
    """Specifies one model of ``label`` for each of ``groups``, which are values of the ``by`` columns.

    If ``classifies`` is set, the label is 0 or 1 and the loss is logistic with balanced class weights. Otherwise
    the loss is half the squared error. ``rows`` are read once and must have an ``order_id``. Rows with a null
    label are dropped, and null or non-finite features are treated as 0. Packed rows already include their labels.
    """

    rows: DataFrame | PackedRows
    by: tuple[str, ...]
    groups: Sequence[tuple]
    features: Sequence[str]
    label: str
    classifies: bool
    size: ModelSize


def fit_boosted_trees(specs: Sequence[TrainingSpec], seed: int) -> list[ModelGroup]:
    """Fit the models of all specs together. A group with no rows gets an empty model that always scores 0."""
    rows = specs[0].rows
    spark = (rows.orders if isinstance(rows, PackedRows) else rows).sparkSession
    distribute_package(spark)
    model_specs = [spec for spec in specs for _ in spec.groups]
    model_offsets = list(accumulate((len(spec.groups) for spec in specs), initial=0))
    examples = union_all(
        _encode_examples(spec, offset, seed)
        for spec, offset in zip(specs, model_offsets)
    )
    max_bins = expr(
        f"array({', '.join(str(spec.size.bins) for spec in model_specs)})[model]"
    )
    encoded = StoredBlocks(examples, cached=False)
    try:
        cuts, totals = run_concurrently(
            spark,
            [
                partial(cut_points, encoded.rows, max_bins),
                _aggregate_model_totals(encoded.rows).collect,
            ],
        )
        states = {
            row.model: _FitState(model_specs[row.model], row, cuts) for row in totals
        }
        blocks = (
            _bin_and_distribute_blocks(
                encoded.rows, states, sum(row.row_count for row in totals)
            )
            if states
            else None
        )
    finally:
        encoded.discard()
    if blocks:
        _grow_trees(blocks, states)
    models = (
        (
            states[model_id].result()
            if model_id in states
            else BoostedTrees(0.0, (), spec.classifies)
        )
        for model_id, spec in enumerate(model_specs)
    )
    return [
        ModelGroup(spec.by, tuple(spec.features), dict(zip(spec.groups, models)))
        for spec in specs
    ]


class _FitState:
    """Training state of one model. Split thresholds are bin indices until :meth:`result` converts them."""

    def __init__(
        self,
        spec: TrainingSpec,
        totals: Row,
        cuts: Mapping[tuple[int, int], np.ndarray],
    ) -> None:
        self.size = size = spec.size
        # A model with no features gets one constant placeholder feature.
        features = range(max(len(spec.features), 1))
        self.cuts: BinEdges = [
            cuts.get((totals.model, feature), np.empty(0)) for feature in features
        ]
        # With too few rows for a validation split, early stopping falls back to the training loss.
        self.watched = max(size.min_leaf_rows, 1) <= totals.watching < totals.row_count
        train_rows = totals.row_count - self.watched * totals.watching
        self.splitter = Splitter(
            size,
            len(features),
            max(1, size.min_leaf_rows, math.ceil(size.min_leaf_share * train_rows)),
        )
        label_sum = int(totals.label_units) * FIXED_POINT_UNIT
        has_both_classes = spec.classifies and 0 < label_sum < totals.row_count
        self.loss = Loss(
            spec.classifies,
            (totals.row_count - label_sum) / label_sum if has_both_classes else 1.0,
        )
        self.base_score = 0.0 if spec.classifies else label_sum / totals.row_count
        self.trees: list[Tree] = []
        self.in_blocks, self.finished = 0, False
        self._best_loss, self._best_count = math.inf, 0
        self._begin_tree()

    @property
    def recent(self) -> tuple[Tree, ...]:
        return tuple(self.trees[self.in_blocks :])

    def step(self) -> PassRequest:
        active = self._open[:MAX_OPEN_NODES]
        passes_saved = self.size.depth - np.array(
            [node.bit_length() for node in active["node"].tolist()]
        )
        should_gather = (active["node"] > 1) & (
            active["row_count"] <= MAX_GATHERED_ROWS * passes_saved
        )
        # If any node needs more passes anyway, sharing those passes is cheaper than shuffling the other nodes' rows.
        should_gather &= should_gather.all() or len(active) < len(self._open)
        histogram_nodes, gathered_nodes = (
            frozenset(active["node"][mask].tolist())
            for mask in (~should_gather, should_gather)
        )
        eval_on_validation = self.watched if self._is_judged() else None
        cache_histograms = (
            len(histogram_nodes) * 3 * 8 * self.splitter.features * self.size.bins
            <= MAX_CACHED_HISTOGRAM_BYTES
        )
        derived_nodes = self._larger_siblings(histogram_nodes)
        parent_histograms = {
            node ^ 1: self._histograms[node // 2] for node in derived_nodes
        }
        histogram_nodes = histogram_nodes.difference(derived_nodes).union(
            parent_histograms
        )
        return PassRequest(
            self.loss,
            self.splitter,
            self.recent,
            self._tree,
            histogram_nodes,
            gathered_nodes,
            eval_on_validation,
            parent_histograms,
            cache_histograms,
        )

    def take(self, pass_result: PassResult) -> None:
        if self._is_judged():
            if pass_result.loss < self._best_loss * (1 - MIN_IMPROVEMENT):
                self._best_loss, self._best_count = pass_result.loss, len(self.trees)
            elif len(self.trees) - self._best_count >= self.size.patience:
                self.trees, self.finished = self.trees[: self._best_count], True
                return
        children, self._histograms = (
            np.concatenate(pass_result.children),
            pass_result.histograms,
        )
        self._tree = self._tree.with_nodes(
            np.concatenate([*pass_result.decided, children])
        )
        self._open = np.concatenate(
            [self._open[MAX_OPEN_NODES:], children[self.splitter.may_split(children)]]
        )
        if not len(self._open):
            self.trees.append(self._tree)
            self.finished = len(self.trees) == self.size.trees
            self._begin_tree()

    def result(self) -> BoostedTrees:
        return BoostedTrees(
            self.base_score,
            tuple(map(self._with_real_thresholds, self.trees)),
            self.loss.logistic,
        )

    def _begin_tree(self) -> None:
        self._open = np.zeros(1, NODE_DTYPE)
        self._open["node"], self._open["feature"] = 1, LEAF
        self._tree, self._histograms = Tree(self._open), {}

    def _larger_siblings(self, nodes: frozenset[int]) -> list[int]:
        """Return the ``nodes`` whose histogram is cheaper to derive by subtracting the sibling's from the parent's."""
        row_counts = dict(self._tree.nodes[["node", "row_count"]].tolist())
        with_cached_parent = (node for node in nodes if node // 2 in self._histograms)
        larger = (
            node
            for node in with_cached_parent
            if (row_counts[node], node) > (row_counts[node ^ 1], node ^ 1)
        )
        # A sibling that is too small to split remains a leaf even if its histogram is computed.
        return [
            node
            for node in larger
            if node ^ 1 in nodes or row_counts[node ^ 1] < 2 * self.splitter.min_rows
        ]

    def _is_judged(self) -> bool:
        """Return whether to check early stopping: on a tree's first pass, once the cumulative learning rate reaches 1."""
        is_warmed_up = len(self.trees) * self.size.learning_rate >= 1
        return (
            self.size.validation_percent > 0
            and is_warmed_up
            and len(self._tree.nodes) == 1
        )

    def _with_real_thresholds(self, tree: Tree) -> Tree:
        nodes, splits = tree.nodes.copy(), tree.splits
        cut_offsets = np.cumsum([0, *map(len, self.cuts)])[nodes["feature"][splits]]
        nodes["threshold"][splits] = np.concatenate(self.cuts)[
            cut_offsets + nodes["threshold"][splits].astype(int) - 1
        ]
        return Tree(nodes)


def _bin_and_distribute_blocks(
    encoded_df: DataFrame, states: Mapping[int, _FitState], rows: int
) -> StoredBlocks:
    """Repartition the blocks round-robin and bin them. Spreading each model evenly across tasks avoids stragglers."""
    num_cores = encoded_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        math.ceil(rows / MIN_ROWS_PER_TASK),
        num_cores * math.ceil(rows / (num_cores * MAX_ROWS_PER_TASK)),
    )
    uses_validation = col("model").isin(
        [model_id for model_id, state in states.items() if state.watched]
    )
    repartitioned_df = encoded_df.withColumn(
        "watching", col("watching") & uses_validation
    ).repartition(num_partitions)
    cuts = {model_id: state.cuts for model_id, state in states.items()}
    return StoredBlocks(
        build_binned_blocks(
            repartitioned_df,
            cuts,
            {model_id: state.base_score for model_id, state in states.items()},
        )
    )


def _grow_trees(blocks: StoredBlocks, states: Mapping[int, _FitState]) -> None:
    num_passes = replayed_trees = 0
    try:
        while active := {
            model_id: state for model_id, state in states.items() if not state.finished
        }:
            if replayed_trees > TREES_PER_REWRITE:
                stale_blocks, blocks = blocks, update_block_scores(
                    blocks,
                    {model_id: state.recent for model_id, state in active.items()},
                )
                stale_blocks.discard()
                replayed_trees = 0
                for state in active.values():
                    state.in_blocks = len(state.trees)
            replayed_trees += max(len(state.recent) for state in active.values())
            pass_results = run_pass(
                blocks, {model_id: state.step() for model_id, state in active.items()}
            )
            for model_id, state in active.items():
                state.take(pass_results[model_id])
            num_passes += 1
    finally:
        blocks.discard()
    num_trees = sum(len(state.trees) for state in states.values())
    logger.info(
        "Fitted %d models with %d trees in %d passes",
        len(states),
        num_trees,
        num_passes,
    )


def _encode_examples(spec: TrainingSpec, first: int, seed: int) -> DataFrame:
    if isinstance(spec.rows, PackedRows):
        model_ids = {
            group: model_id for model_id, group in enumerate(spec.groups, first)
        }
        return encode_packed_blocks(
            spec.rows, model_ids, _is_validation_row(spec, seed)
        )
    return encode_blocks(_select_examples(spec, first, seed))


def _is_validation_row(spec: TrainingSpec, seed: int) -> Column:
    return expr(
        f"pmod(xxhash64('validation:{seed:d}', order_id), 100) < {spec.size.validation_percent:d}"
    )


def _select_examples(spec: TrainingSpec, first: int, seed: int) -> DataFrame:
    return spec.rows.select(
        (group_index(spec.by, spec.groups) + first).alias("model"),
        _is_validation_row(spec, seed).alias("watching"),
        expr(f"CAST({spec.label} AS DOUBLE) AS label"),
        (raw_feature_array(spec.features) if spec.features else array(lit(0.0))).alias(
            "values"
        ),
    ).where("model IS NOT NULL AND label IS NOT NULL")


def _aggregate_model_totals(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.groupBy("model").agg(
        expr("sum(row_count) AS row_count"),
        expr("sum(IF(watching, row_count, 0)) AS watching"),
        expr("sum(label_units) AS label_units"),
    )
