"""Test that histograms are exact and built in one pass per feature. All data is synthetic."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pytest

from ledgercast import ModelSize
from ledgercast.models import splits


@pytest.mark.parametrize("bits, most_visits", [(22, 1), (30, 8)])
def test_count_gradient_and_hessian_sums_are_exact_and_computed_together(
    monkeypatch, bits, most_visits
):
    rng, num_rows = np.random.default_rng(1), 10_000
    bins = rng.integers(0, 64, (3, num_rows), np.uint8)
    node_indices = rng.integers(0, 2, num_rows)
    row_stats = np.stack(
        [
            np.ones(num_rows, int),
            *(rng.integers(low, 2**bits, num_rows) for low in (-(2**bits), 0)),
        ]
    )
    bins[0], expected = 7, np.zeros((2, 3, 3, 64), np.int64)
    for stat, feature in np.ndindex(3, 3):
        np.add.at(
            expected, (node_indices, stat, feature, bins[feature]), row_stats[stat]
        )
    numpy_spy = Mock(wraps=np, int64=np.int64, complex128=np.complex128)
    monkeypatch.setattr(splits, "np", numpy_spy)
    actual = splits.Splitter(ModelSize(1, 1), 3, 1).histograms(
        bins, row_stats[1:].astype(float), node_indices, 2
    )
    assert np.array_equal(actual, expected)
    assert (
        numpy_spy.bincount.call_count + numpy_spy.add.at.call_count <= 3 * most_visits
    )
