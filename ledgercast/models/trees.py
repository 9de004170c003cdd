"""Boosted trees stored as NumPy arrays, with conversion to and from a human-readable node table.

Node 1 is the root. Node n routes values below its threshold to node 2n and all other values to node 2n + 1.
A feature ``matrix`` has one row per feature and one column per order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LEAF = -1
NODE_DTYPE = np.dtype(
    [
        ("node", "i8"),
        ("row_count", "i8"),
        ("gradient", "f8"),
        ("hessian", "f8"),
        ("feature", "i8"),
        ("threshold", "f8"),
        ("gain", "f8"),
        ("leaf_value", "f8"),
    ]
)
NODE_COLUMNS = ("tree", "node", "base_score", *NODE_DTYPE.names[1:])
# With at least this many orders, evaluating every split for all orders is faster than traversing each order's path.
MIN_ROWS_FOR_SWEEP = 2_000


class Tree:
    """A decision tree. ``nodes`` is sorted by node number, so the k-th split has the k-th pair of children."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes = nodes[np.argsort(nodes["node"])]

    @property
    def depth(self) -> int:
        return int(self.nodes["node"][-1]).bit_length() - 1

    @property
    def splits(self) -> np.ndarray:
        """Indices of the internal (non-leaf) nodes."""
        return np.flatnonzero(self.nodes["feature"] != LEAF)

    def with_nodes(self, nodes: np.ndarray) -> Tree:
        """Return a copy of this tree with ``nodes`` upserted by node number."""
        return Tree(
            np.concatenate(
                [self.nodes[~np.isin(self.nodes["node"], nodes["node"])], nodes]
            )
        )

    def leaves_of(self, matrix: np.ndarray) -> np.ndarray:
        """Return the index in ``nodes`` of the leaf that each order reaches."""
        return self._at_leaves(np.arange(len(self.nodes)), matrix)

    def _at_leaves(self, node_values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        if (
            matrix.shape[1] >= MIN_ROWS_FOR_SWEEP
            and 0 < len(self.splits) <= np.iinfo(np.uint8).max
        ):
            return node_values[self.nodes["feature"] == LEAF].take(self._sweep(matrix))
        return node_values.take(self._descend(matrix))

    @cached_property
    def _bottom_up(self) -> tuple[list[np.uint8], list[tuple[int, float]]]:
        """The leaf ID of each node, and the (feature, threshold) pair of each split in reverse order."""
        leaf_ids = (np.cumsum(self.nodes["feature"] == LEAF) - 1).astype(np.uint8)
        conditions = self.nodes[["feature", "threshold"]][self.splits[::-1]].tolist()
        # Use int thresholds where possible so that comparisons do not upcast binned features to float64.
        return list(leaf_ids), [
            (feature, int(cutoff) if cutoff.is_integer() else cutoff)
            for feature, cutoff in conditions
        ]

    def _sweep(self, matrix: np.ndarray) -> np.ndarray:
        """Return each order's uint8 leaf ID by evaluating the splits bottom-up, vectorized over all orders."""
        leaf_ids, conditions = self._bottom_up
        stack, features = list(leaf_ids), list(matrix)
        for split, (feature, threshold) in zip(
            self.splits[::-1].tolist(), conditions, strict=True
        ):
            right = stack.pop()
            left = stack.pop()
            selected = (features[feature] >= threshold).view(np.uint8)
            # The IDs of sibling leaves differ by one, so they need no multiplication.
            if left.ndim or right.ndim:
                selected *= right - left
            selected += left
            stack[split] = selected
        return stack[0]

    def _descend(self, matrix: np.ndarray) -> np.ndarray:
        splits, num_orders = self.splits, matrix.shape[1]
        left = np.arange(len(self.nodes))
        threshold = np.full(len(self.nodes), np.inf)
        left[splits], threshold[splits] = (
            2 * np.arange(len(splits)) + 1,
            self.nodes["threshold"][splits],
        )
        values = matrix.ravel()
        row_start = np.maximum(self.nodes["feature"], 0) * num_orders
        order_idx = np.arange(num_orders)
        node_idx = np.zeros(num_orders, np.int64)
        for _ in range(self.depth):
            node_idx = left.take(node_idx) + (
                values.take(row_start.take(node_idx) + order_idx)
                >= threshold.take(node_idx)
            )
        return node_idx

    def values(self, matrix: np.ndarray) -> np.ndarray:
        return self._at_leaves(self.nodes["leaf_value"], matrix)

    def credits(self, num_features: int) -> tuple[float, np.ndarray]:
        """Return the root value and, for each node, the feature contributions along the path from the root.

        A node's value is the mean of the leaf values in its subtree, weighted by training row count.
        """
        nodes = self.nodes
        parents = np.append(0, np.repeat(self.splits, 2))
        starts = [
            *np.searchsorted(nodes["node"], 2 ** np.arange(1, self.depth + 1)),
            len(nodes),
        ]
        levels = [np.arange(start, stop) for start, stop in zip(starts, starts[1:])]
        totals = np.where(
            nodes["feature"] == LEAF, nodes["leaf_value"] * nodes["row_count"], 0
        )
        for level in reversed(levels):
            np.add.at(totals, parents[level], totals[level])
        means = totals / nodes["row_count"]
        contributions = np.zeros((len(nodes), num_features))
        for level in levels:
            parent_idx = parents[level]
            contributions[level] = contributions[parent_idx]
            contributions[level, nodes["feature"][parent_idx]] += (
                means[level] - means[parent_idx]
            )
        return float(means[0]), contributions


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    """A tree ensemble whose score is the base score plus one leaf value per tree.

    If ``classifies`` is true, scores are the log odds of a loss.
    """

    base_score: float
    trees: tuple[Tree, ...]
    classifies: bool

    @property
    def node_count(self) -> int:
        return sum(len(tree.nodes) for tree in self.trees)

    @property
    def depth(self) -> int:
        return max((tree.depth for tree in self.trees), default=0)

    def scores(self, matrix: np.ndarray) -> np.ndarray:
        matrix, scores = np.ascontiguousarray(matrix), np.full(
            matrix.shape[1], self.base_score
        )
        for tree in self.trees:
            scores += tree.values(matrix)
        return scores

    def staged_scores(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the base scores, then the cumulative scores after each tree."""
        matrix, scores = np.ascontiguousarray(matrix), np.full(
            matrix.shape[1], self.base_score
        )
        yield scores
        for tree in self.trees:
            scores = scores + tree.values(matrix)
            yield scores

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return raw scores for a regressor. For a classifier, return 1 where the score is positive, else 0."""
        scores = self.scores(matrix)
        return (scores > 0).astype(float) if self.classifies else scores

    def explain(self, matrix: np.ndarray) -> np.ndarray:
        """Return one row per order: the score, the baseline, and each feature's contribution.

        The baseline and the contributions sum to the score.
        """
        matrix, (num_features, num_orders) = np.ascontiguousarray(matrix), matrix.shape
        scores = np.full(num_orders, self.base_score)
        baseline = self.base_score
        contributions = np.zeros((num_orders, num_features))
        for tree in self.trees:
            leaves, (root_value, node_contributions) = tree.leaves_of(
                matrix
            ), tree.credits(num_features)
            scores += tree.nodes["leaf_value"].take(leaves)
            contributions += node_contributions.take(leaves, axis=0)
            baseline += root_value
        return np.column_stack([scores, np.full(num_orders, baseline), contributions])

    def gain_shares(self, num_features: int) -> np.ndarray:
        """Return each feature's share of the total split gain, or zeros if there is no gain."""
        splits = (nodes := self._all_nodes())[nodes["feature"] != LEAF]
        return np.bincount(splits["feature"], splits["gain"], num_features) / (
            splits["gain"].sum() or 1
        )

    def to_table(self, features: Sequence[str]) -> pa.Table:
        """Serialize the model to a table of ``NODE_COLUMNS`` with one row per node.

        ``feature``, ``threshold`` and ``gain`` are null for leaves; ``leaf_value`` is null for splits.
        """
        nodes = self._all_nodes()
        tree_sizes = np.array([len(tree.nodes) for tree in self.trees], np.int64)
        is_leaf = nodes["feature"] == LEAF
        return pa.table(
            {
                "tree": np.repeat(
                    np.arange(1, len(tree_sizes) + 1, dtype=np.int32), tree_sizes
                ),
                "node": nodes["node"],
                "base_score": np.full(len(nodes), self.base_score),
                **{name: nodes[name] for name in ("row_count", "gradient", "hessian")},
                "feature": pa.array(features, pa.string()).take(
                    pa.array(nodes["feature"], mask=is_leaf)
                ),
                **{
                    name: pa.array(nodes[name], mask=is_leaf)
                    for name in ("threshold", "gain")
                },
                "leaf_value": pa.array(nodes["leaf_value"], mask=~is_leaf),
            }
        )

    @classmethod
    def from_table(
        cls, table: pa.Table, features: Sequence[str], classifies: bool
    ) -> BoostedTrees:
        """Deserialize a model from node rows in any order. An empty table gives a model that always scores 0."""
        if not table.num_rows:
            return cls(0.0, (), classifies)
        table = table.sort_by("tree")
        feature_idx = pc.index_in(
            table["feature"], pa.array(features, pa.string())
        ).fill_null(LEAF)
        nodes = np.zeros(table.num_rows, NODE_DTYPE)
        for name in NODE_DTYPE.names:
            nodes[name] = (
                feature_idx if name == "feature" else table[name].fill_null(0)
            ).to_numpy()
        trees = np.split(nodes, np.flatnonzero(np.diff(table["tree"].to_numpy())) + 1)
        return cls(table["base_score"][0].as_py(), tuple(map(Tree, trees)), classifies)

    def _all_nodes(self) -> np.ndarray:
        return np.concatenate(
            [np.empty(0, NODE_DTYPE), *(tree.nodes for tree in self.trees)]
        )


def as_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with the first ``width`` values of each list as a column.

    Missing and non-finite values become 0.
    """
    values = lists.values.to_numpy(zero_copy_only=False)
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    if not (is_finite := np.isfinite(values)).all():
        values = np.where(is_finite, values, 0)
    if len(values) == width * len(lists) and (lengths == width).all():
        return values.reshape(len(lists), width).T.astype(float, order="C")
    rows = np.zeros((len(lists), width))
    non_empty_idx = np.flatnonzero(lengths)
    if (
        len(values) == width * len(non_empty_idx)
        and (lengths[non_empty_idx] == width).all()
    ):
        rows[non_empty_idx] = values.reshape(len(non_empty_idx), width)
    else:
        rows[non_empty_idx] = values[
            lists.offsets.to_numpy()[non_empty_idx, None] + np.arange(width)
        ]
    return rows.T.copy()


def as_lists(rows: np.ndarray) -> pa.Array:
    """Convert a 2-D array to an Arrow list array with one list per row, mapping NaN to null."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(rows.ravel(), from_pandas=True))
