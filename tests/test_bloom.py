"""Tests for Bloom filter pre-filtering. All accounts and ledger lines are synthetic."""

from __future__ import annotations

import re

import pytest

from ledgercast.operators import bloom
from ledgercast.operators.billing import account_risk
from tests.support import get_physical_plan, rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.mark.parametrize(
    ("max_blocks", "most_others"), [(bloom.MAX_BLOCKS, 0.005), (40, 0.4), (39, 1)]
)
def test_no_false_negatives_at_any_filter_size(
    spark, monkeypatch, max_blocks, most_others
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    keys_df = spark.range(0, 100_000, 20).selectExpr("CAST(id AS INT) AS id")
    filtered_df = bloom.apply_bloom_filter(
        spark.range(100_000).selectExpr("nullif(id, 1) AS id"), keys_df, "id"
    )
    counts_df = filtered_df.selectExpr(
        "count_if(id % 20 = 0)", "count_if(id % 20 > 0)", "count_if(id IS NULL)"
    )
    true_positives, false_positives, nulls = counts_df.first()
    assert (true_positives, nulls) == (
        5_000,
        0,
    ) and false_positives <= most_others * 95_000
    assert ("Broadcast" in get_physical_plan(filtered_df)) == (most_others < 1)


def test_filters_unmatched_bills_before_shuffle_and_uses_spillable_join(
    spark, monkeypatch
):
    line_exprs = [
        "'fixed' AS ledger",
        "DATE '2022-01-01' AS bill_date",
        "1L AS line_count",
        "id AS gain",
        "0L AS loss",
    ]
    lines_df = spark.range(50_000).selectExpr(
        "concat('A', id) AS account_id", *line_exprs
    )
    accounts_df = spark.range(-50, 50_000, 50).selectExpr(
        "concat('A', id) AS account_id"
    )
    risks_df = account_risk(accounts_df, lines_df, horizons=1)
    actual = rows(risks_df)
    assert set(actual) == {
        ("A-50", None, 0, (None,)),
        *((f"A{n}", "fixed", 1, (n,)) for n in range(0, 50_000, 50)),
    }
    plan = spark._jvm.PythonSQLUtils.explainString(
        risks_df._jdf.queryExecution(), "formatted"
    )
    assert (
        1_000
        <= max(map(float, re.findall(r"QueryStage .*rowCount=([0-9.E+]+)", plan)))
        < 1_200
    )
    assert "SortMergeJoin" in plan and "ShuffledHashJoin" not in plan
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 0)
    assert rows(account_risk(accounts_df, lines_df, horizons=1)) == actual
