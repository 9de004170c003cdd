"""Incremental merges of one batch into a stored table, shared by refresh jobs and streams.

Each function writes only the keys affected by the batch, and records ``properties`` in the same commit,
so that the caller can check whether a batch has been applied. A batch is materialized before it is joined to the
table, so Spark knows its size and can look up the keys of a small batch without shuffling the table. For a sorted
table, only the files that contain those keys are read.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from ledgercast.functions.keys import RESULT_KEY
from ledgercast.operators.billing import (
    merge_bills_into_histories,
    aggregate_candidate_bills,
)
from ledgercast.operators.encoding import (
    CATEGORY_KEY,
    sum_category_totals,
    with_encodings,
)
from ledgercast.operators.relational import null_safe_semi_join
from ledgercast.runtime.scratch import materialize
from ledgercast.sources.sorted_tables import stored_rows
from ledgercast.sources.tables import Table


def merge_bills(
    histories: Table,
    ledger_df: DataFrame,
    horizons: int,
    add_accounts: bool = True,
    **properties: Any,
) -> None:
    """Merge bills from new ledger lines into the histories. An existing table gains accounts only if ``add_accounts``."""
    bills_df = aggregate_candidate_bills(ledger_df, horizons)
    if not histories.exists():
        histories.replace(
            merge_bills_into_histories(bills_df, None, horizons), **properties
        )
        return
    bills_df = materialize(bills_df)
    existing_df = stored_rows(histories, bills_df.select("account_id"))
    updated_df = merge_bills_into_histories(bills_df, existing_df, horizons)
    histories.merge(
        (
            updated_df
            if add_accounts
            else updated_df.join(existing_df, "account_id", "left_semi")
        ),
        **properties,
    )


def merge_category_totals(
    encodings: Table, totals_df: DataFrame, horizons: int, **properties: Any
) -> None:
    """Add category totals to the stored ones, and recompute the encodings of those categories."""
    if encodings.exists():
        totals_df = materialize(totals_df)
        existing_df = null_safe_semi_join(
            encodings.read(), totals_df, CATEGORY_KEY
        ).select(totals_df.columns)
        totals_df = sum_category_totals(totals_df.unionByName(existing_df), horizons)
    encodings.merge(with_encodings(totals_df, horizons), **properties)


def upsert_uploads(table: Table, uploads_df: DataFrame, **properties: Any) -> None:
    """Upsert uploads by key, replacing a stored row only if the incoming ``(uploaded_at, upload_id)`` is greater."""
    if not table.exists():
        table.replace(uploads_df, **properties)
        return
    join_keys = list(RESULT_KEY)
    uploads_df = materialize(uploads_df)
    candidates_df = stored_rows(table, uploads_df.select("order_key"))
    existing_df = candidates_df.join(uploads_df, join_keys, "left_semi").selectExpr(
        *join_keys, "struct(uploaded_at, upload_id) AS _held"
    )
    upserts_df = uploads_df.join(existing_df, join_keys, "left").where(
        "_held IS NULL OR struct(uploaded_at, upload_id) > _held"
    )
    table.merge(upserts_df.drop("_held"), **properties)
