"""Tests for the value histograms used to compute bin boundaries. All data is synthetic."""

from __future__ import annotations

from ledgercast.models import binning
from tests.support import get_physical_plan, rows


def test_counts_cells_without_exploding_values(spark):
    values_expr = "array(pow(id % 997 - 400, 3) / 1000, id / 7001, 0D) AS values"
    examples_df = spark.range(90_000, numPartitions=1).selectExpr(
        "CAST(id % 2 * 3 AS INT) AS model", values_expr
    )
    expected_df = spark.sql(
        """
        SELECT model, feature, floor(signum(value) * log1p(abs(value) * 64) * 256), count(*), min(value), max(value)
        FROM (SELECT model, posexplode(values) AS (feature, value) FROM {examples}) GROUP BY 1, 2, 3
        """,
        examples=examples_df,
    )
    cells_df = binning.count_cells(examples_df)
    assert "Generate" not in get_physical_plan(cells_df)
    assert rows(cells_df) == rows(expected_df)
