"""Check that exact outlier bounds are computed without sorting all risks. All data is synthetic."""

from __future__ import annotations

from ledgercast.operators import labels
from tests.test_condensed_quantiles import pool, count_sorted_values


def test_mark_outliers_sorts_only_a_small_subset_of_risks(spark, monkeypatch):
    assert (
        count_sorted_values(
            monkeypatch, lambda: labels.mark_outliers(pool(spark), 2, 0.8)
        )
        < 5_000
    )
