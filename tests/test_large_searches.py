"""Test that large sets of lookup keys are not broadcast. All data is synthetic."""

from __future__ import annotations

from ledgercast.sources import sorted_tables
from tests.support import get_physical_plan, rows


def test_search_skips_broadcast_above_row_limit_and_returns_same_rows(
    spark, folder, monkeypatch
):
    table = sorted_tables.SortedTable(folder, ["account_id"], unique=True)
    table.replace(
        spark.range(9_000).selectExpr("concat('A', id) AS account_id", "id AS risk")
    )
    keys_df = spark.range(0, 12_000, 2).selectExpr("concat('A', id) AS account_id")
    for limit, is_broadcast in ((12_000, True), (3_000, False)):
        monkeypatch.setattr(sorted_tables, "MAX_BROADCAST_ROWS", limit)
        matched_df = table.search(keys_df)[0]
        assert ("Broadcast" in get_physical_plan(matched_df)) == is_broadcast
        assert rows(matched_df) == {(f"A{i}", i): 1 for i in range(0, 9_000, 2)}
