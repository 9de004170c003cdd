"""Test key lookups on a sorted table after a merge. The accounts are synthetic."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from ledgercast.sources import sorted_tables
from ledgercast.sources.sorted_tables import SortedTable, stored_rows
from ledgercast.sources.tables import DELETED_COLUMN


def test_lookup_on_previous_version_returns_old_rows_and_prunes_files(
    spark, folder, like_a_cluster
):
    table = SortedTable(folder / "risks", ["account_id"], unique=True)
    table.replace(
        spark.range(40_000).selectExpr(
            "format_string('A%05d', id) AS account_id", "id AS risk"
        )
    )
    old_version = table.version
    changes = [("A00001", -1, False), ("A00002", 2, True), ("B", 9, False)]
    changes = spark.createDataFrame(
        changes, f"account_id string, risk long, {DELETED_COLUMN} boolean"
    )
    table.merge(changes)
    old_df, current_df = (
        stored_rows(table, changes.select("account_id"), version)
        for version in (old_version, None)
    )
    assert dict(old_df.collect()) == {"A00001": 1, "A00002": 2}
    assert dict(current_df.collect()) == {"A00001": -1, "B": 9}
    assert (len(old_df.inputFiles()), len(table.read(old_version).inputFiles())) == (
        1,
        8,
    )


@pytest.mark.parametrize("compared_files, sorts", [(256, 0), (0, 1)])
def test_search_sorts_keys_only_when_candidate_files_exceed_limit(
    spark, folder, monkeypatch, compared_files, sorts
):
    accounts = spark.range(40_000).selectExpr(
        "format_string('Ä%05d', id) AS account_id", "id AS risk"
    )
    table = SortedTable(folder / "risks", ["account_id"])
    expected_df = accounts.where("risk < 12000 OR risk % 10000 = 7500")
    table.replace(accounts)
    monkeypatch.setattr(sorted_tables, "MAX_COMPARED_FILES", compared_files)
    monkeypatch.setattr(
        sorted_tables, "running_totals", Mock(wraps=sorted_tables.running_totals)
    )
    actual_df, scan_stats = table.search(expected_df.select("account_id"))
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
    assert (
        scan_stats.stored_files,
        scan_stats.probed_files,
        scan_stats.read_files,
    ) == (8, 6, 6)
    assert sorted_tables.running_totals.call_count == sorts
