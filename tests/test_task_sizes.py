"""Tests that the partition count for shuffling bills by account scales with ledger size, regardless of session config."""

from __future__ import annotations

import re

import pytest

from ledgercast.operators import joins
from ledgercast.operators.billing import merge_bills_into_histories, sum_bills
from ledgercast.plans.portfolio import Portfolio
from ledgercast.runtime.scratch import materialize
from tests.support import get_physical_plan, rows


@pytest.fixture(autouse=True)
def large_ledgers(monkeypatch, like_a_cluster):
    monkeypatch.setattr(joins, "STORED_BYTES_PER_TASK", 1)
    monkeypatch.setattr(joins, "MAX_TASKS", 13)


def get_account_shuffle_partitions(df) -> list[int]:
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(account_id#\d+, (\d+)\), REPARTITION",
        get_physical_plan(df),
    )
    return list(map(int, partition_counts))


def test_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "STORED_BYTES_PER_TASK", 800)
    input_dfs = (
        spark.range(num_rows).selectExpr("CAST(id AS STRING) AS account_id")
        for num_rows in (10, 900, 1_200)
    )
    assert [
        get_account_shuffle_partitions(joins.repartition_by_size(df, "account_id"))
        for df in input_dfs
    ] == [[8], [9], [12]]


def test_merging_new_bills_into_histories_repartitions_once(spark, messy):
    lines_df = Portfolio(spark, messy).lines
    old_bills_df, new_bills_df = (
        sum_bills(lines_df.where(f"loaded_at {op} DATE '2022-06-01'"))
        for op in ("<", ">=")
    )
    merged_df = merge_bills_into_histories(
        new_bills_df,
        materialize(merge_bills_into_histories(old_bills_df, None, 11)),
        11,
    )
    assert get_account_shuffle_partitions(merged_df) == [13]
    assert rows(merged_df) == rows(
        merge_bills_into_histories(sum_bills(lines_df), None, 11)
    )
