"""Tests that leaf assignment is independent of batch size. All data is synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from ledgercast.models.trees import LEAF, MIN_ROWS_FOR_SWEEP, NODE_DTYPE, Tree


@pytest.mark.parametrize("depth", [0, 1, 6, 8, 9])
@pytest.mark.parametrize("kind, shift", [(np.uint8, 0), (float, 0), (float, 0.5)])
def test_leaf_assignment_is_independent_of_batch_size(depth, kind, shift):
    rng = np.random.default_rng(depth)
    nodes = np.zeros(2 ** (depth + 1) - 1, NODE_DTYPE)
    nodes["node"], nodes["threshold"] = (
        np.arange(len(nodes)) + 1,
        rng.integers(1, 256, len(nodes)) + shift,
    )
    nodes["feature"] = np.where(
        nodes["node"] < 2**depth, rng.integers(0, 9, len(nodes)), LEAF
    )
    tree = Tree(nodes)
    matrix = rng.integers(0, 256, (9, 2 * MIN_ROWS_FOR_SWEEP)).astype(kind)
    small_batch_leaves = np.concatenate(
        [tree.leaves_of(batch) for batch in np.split(matrix, 4, axis=1)]
    )
    assert np.array_equal(tree.leaves_of(matrix), small_batch_leaves)
