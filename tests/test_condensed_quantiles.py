"""Test that quartiles stay exact when only the values near them are sorted. All data is synthetic."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from ledgercast.operators import labels, scaling
from tests.support import rows


def pool(spark):
    risks_expr = "array(pmod(xxhash64(id), 90001) - 30000, IF(id % 50 = 0, NULL, id * id * id * id % 99999989)) AS risks"
    return spark.range(5_000).selectExpr("id AS order_id", risks_expr)


def count_sorted_values(monkeypatch, job) -> int:
    """Return how many values a job sorts on the large-input code path, asserting that its output is unchanged."""
    expected = rows(job())
    scalers_spy = Mock(wraps=scaling.robust_scalers)
    monkeypatch.setattr(labels, "is_small", lambda _: False)
    monkeypatch.setattr(labels, "robust_scalers", scalers_spy)
    assert rows(job()) == expected
    return scalers_spy.call_args.args[0].count()


@pytest.mark.parametrize(
    "value",
    [
        "1 + id / 1e9",
        "double(array('nan', 'inf', '-inf', NULL, '-0', '3', '-7', '1e308', '2', '1')[id % 10])",
    ],
)
def test_compression_preserves_scalers_for_clustered_and_special_values(spark, value):
    values_df = spark.range(401).selectExpr(
        "id DIV 200 AS part", f"IF(id % 3 = 0, {value}, 1D) AS value"
    )
    compressed_df = scaling.compress_for_scalers(values_df, ["part"])
    assert rows(scaling.robust_scalers(compressed_df, ["part"])) == rows(
        scaling.robust_scalers(values_df, ["part"])
    )


def test_target_scalers_sort_only_a_subset_of_values(spark, monkeypatch):
    assert (
        count_sorted_values(
            monkeypatch, lambda: labels.fit_regressor_scalers(pool(spark), 2)
        )
        < 3_000
    )
