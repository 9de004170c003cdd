"""Numerical routines for second-order boosting: loss derivatives, gradient histograms and split finding.

Derivatives are quantized to integer multiples of ``FIXED_POINT_UNIT`` before aggregation. Integer sums are
order-independent, so training is deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledgercast.models.trees import LEAF, NODE_DTYPE
from ledgercast.settings import ModelSize

# Gives a rounding error of about 10^-7 per row and allows totals up to 2 * 10^12 in a 64-bit sum.
FIXED_POINT_UNIT = 2.0**-22
# Doubles represent every integer below this limit exactly.
_EXACT_FLOAT_LIMIT = 2.0**53


@dataclass(frozen=True)
class Loss:
    """Logistic loss with positive labels weighted by ``positive_weight``, or half squared error if not ``logistic``."""

    logistic: bool
    positive_weight: float = 1.0

    def derivatives(self, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the gradient and Hessian of each row's loss, in fixed-point units."""
        if not self.logistic:
            return _to_fixed_point(np.stack([scores - labels, np.ones(len(labels))]))
        probabilities = 0.5 + 0.5 * np.tanh(scores / 2)
        return _to_fixed_point(
            self._weights(labels)
            * np.stack([probabilities - labels, probabilities * (1 - probabilities)])
        )

    def total(self, labels: np.ndarray, scores: np.ndarray) -> np.int64:
        """Return the loss summed over all rows, in fixed-point units."""
        if self.logistic:
            losses = self._weights(labels) * (np.logaddexp(0, scores) - labels * scores)
        else:
            losses = (scores - labels) ** 2 / 2
        return _to_fixed_point(losses).astype(np.int64).sum()

    def _weights(self, labels: np.ndarray) -> np.ndarray:
        return np.where(labels == 1, self.positive_weight, 1.0)


@dataclass(frozen=True)
class Splitter:
    """Splits the nodes of one model, requiring at least ``min_rows`` rows in each child.

    ``bins`` is a matrix of bin indices, and a threshold is the first bin assigned to the right child.
    """

    size: ModelSize
    features: int
    min_rows: int

    def histograms(
        self,
        bins: np.ndarray,
        derivatives: np.ndarray,
        node_indices: np.ndarray,
        nodes: int,
    ) -> np.ndarray:
        """Sum row counts, gradients and Hessians by node, feature and bin, given each row's zero-based node index."""
        num_bins = self.size.bins
        count_bits = len(node_indices).bit_length()
        if (
            len(node_indices) > 1
            and (derivatives[1].sum() + 1) * 2**count_bits >= _EXACT_FLOAT_LIMIT
        ):
            halves = slice(len(node_indices) // 2), slice(len(node_indices) // 2, None)
            return sum(
                self.histograms(
                    bins[:, half], derivatives[:, half], node_indices[half], nodes
                )
                for half in halves
            )
        # Accumulate all three sums in one complex addition by packing the row count into the bits below the Hessian.
        row_stats = np.empty(len(node_indices), np.complex128)
        row_stats.real, row_stats.imag = (
            derivatives[0],
            derivatives[1] * 2**count_bits + 1,
        )
        sums = np.zeros((self.features, nodes * num_bins), np.complex128)
        node_offsets = node_indices * num_bins
        for feature_sums, feature_bins in zip(sums, bins, strict=True):
            np.add.at(feature_sums, node_offsets + feature_bins, row_stats)
        sums_by_node = sums.reshape(self.features, nodes, num_bins).swapaxes(0, 1)
        gradients = sums_by_node.real.astype(np.int64)
        packed = sums_by_node.imag.astype(np.int64)
        return np.stack(
            [packed & (2**count_bits - 1), gradients, packed >> count_bits], axis=1
        )

    def decide(
        self, node_ids: np.ndarray, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply each node's best split if it meets ``min_gain``, and return the nodes and their new child leaves.

        Ties are broken by the lowest feature index, then the lowest threshold.
        """
        left = (
            histograms.reshape(len(node_ids), 3, self.features, -1)
            .cumsum(axis=3)
            .reshape(len(node_ids), 3, -1)
        )
        parent = left[:, :, -1:]
        right = parent - left
        gains = self._merit(left) + self._merit(right) - self._merit(parent)
        gains[np.minimum(left[:, 0], right[:, 0]) < self.min_rows] = 0
        best_split = gains.argmax(axis=1)
        best_gain = gains.max(axis=1)
        split_indices = np.flatnonzero(
            (best_gain > 0) & (best_gain >= self.size.min_gain)
        )
        feature, last_left_bin = np.divmod(best_split[split_indices], self.size.bins)
        nodes = self._leaves(node_ids, parent[:, :, 0])
        (
            nodes["feature"][split_indices],
            nodes["threshold"][split_indices],
            nodes["gain"][split_indices],
        ) = (feature, last_left_bin + 1, best_gain[split_indices])
        nodes["leaf_value"][split_indices] = 0
        child_sums = np.stack(
            [
                side[split_indices, :, best_split[split_indices]]
                for side in (left, right)
            ],
            axis=1,
        ).reshape(-1, 3)
        return nodes, self._leaves(
            (2 * node_ids[split_indices, None] + [0, 1]).ravel(), child_sums
        )

    def may_split(self, leaves: np.ndarray) -> np.ndarray:
        return (leaves["node"] < 2**self.size.depth) & (
            leaves["row_count"] >= 2 * self.min_rows
        )

    def subtree(
        self, root_id: int, bins: np.ndarray, derivatives: np.ndarray
    ) -> np.ndarray:
        """Grow the full subtree rooted at ``root_id`` from all the rows that reach that node."""
        node_ids = np.array([root_id])
        node_indices = np.zeros(bins.shape[1], np.int64)
        subtree_nodes = []
        while True:
            nodes, children = self.decide(
                node_ids,
                self.histograms(bins, derivatives, node_indices, len(node_ids)),
            )
            is_splittable = self.may_split(children)
            subtree_nodes += [nodes, children[~is_splittable]]
            if not is_splittable.any():
                return np.concatenate(subtree_nodes)
            child_indices = np.full((len(nodes), 2), -1)
            child_indices[nodes["feature"] != LEAF] = np.where(
                is_splittable, is_splittable.cumsum() - 1, -1
            ).reshape(-1, 2)
            goes_right = bins[
                nodes["feature"].take(node_indices), np.arange(len(node_indices))
            ] >= nodes["threshold"].take(node_indices)
            node_ids = children["node"][is_splittable]
            node_indices = child_indices.take(2 * node_indices + goes_right)
            if len(active_indices := np.flatnonzero(node_indices >= 0)) < len(
                node_indices
            ):
                bins = bins.take(active_indices, axis=1)
                derivatives = derivatives.take(active_indices, axis=1)
                node_indices = node_indices[active_indices]

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        return (sums[:, 1] * FIXED_POINT_UNIT) ** 2 / self._damped(
            sums[:, 2] * FIXED_POINT_UNIT
        )

    def _damped(self, hessians: np.ndarray) -> np.ndarray:
        return hessians + (self.size.l2 or FIXED_POINT_UNIT)

    def _leaves(self, node_ids: np.ndarray, sums: np.ndarray) -> np.ndarray:
        leaves = np.zeros(len(node_ids), NODE_DTYPE)
        leaves["node"], leaves["row_count"], leaves["feature"] = (
            node_ids,
            sums[:, 0],
            LEAF,
        )
        leaves["gradient"], leaves["hessian"] = (
            sums[:, 1] * FIXED_POINT_UNIT,
            sums[:, 2] * FIXED_POINT_UNIT,
        )
        leaves["leaf_value"] = (
            -self.size.learning_rate
            * leaves["gradient"]
            / self._damped(leaves["hessian"])
            + 0.0
        )
        return leaves


def _to_fixed_point(values: np.ndarray) -> np.ndarray:
    return np.rint(values / FIXED_POINT_UNIT)
