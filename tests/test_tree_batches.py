"""Tests that a tree's precomputed state is reused across scoring batches. All data is synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgercast.models.trees import (
    LEAF,
    MIN_ROWS_FOR_SWEEP,
    NODE_DTYPE,
    Tree,
    as_matrix,
)


def test_unbalanced_tree_reuses_cached_state_across_batches():
    nodes = np.zeros(9, NODE_DTYPE)
    nodes["node"] = nodes["leaf_value"] = [1, 2, 3, 6, 7, 12, 13, 26, 27]
    nodes["feature"], nodes["threshold"] = [
        0,
        LEAF,
        1,
        2,
        LEAF,
        LEAF,
        3,
        LEAF,
        LEAF,
    ], 0.5
    tree = Tree(nodes)
    cached_state = tree._bottom_up
    for matrix in np.random.default_rng(1).random((2, 4, MIN_ROWS_FOR_SWEEP)):
        a, b, c, d = matrix >= 0.5
        assert np.array_equal(
            tree.values(matrix), np.select([~a, b, ~c, ~d], [2, 7, 12, 26], 27)
        )
    assert tree._bottom_up is cached_state


def test_as_matrix_fills_null_and_infinite_values_with_zero():
    feature_lists = pa.array([[1.0, 2.0], None, [None, 4.0], [float("inf"), 6.0]])
    assert as_matrix(feature_lists, 2).tolist() == [[1, 0, 0, 0], [2, 0, 4, 6]]
    assert as_matrix(feature_lists.slice(1), 2).tolist() == [[0, 0, 0], [0, 4, 6]]
    assert as_matrix(feature_lists, 1).tolist() == [[1, 0, 0, 0]]
