"""Incremental refresh of the stored account risk and category encodings.

Each table commits a high-water mark (the latest ``loaded_at`` processed) together with its data. More rows
may still arrive with that exact timestamp, so the boundary rows already processed are stored next to the
table. A refresh reads from the high-water mark inclusive and excludes those rows, which makes it idempotent.
This assumes that no row arrives with a ``loaded_at`` earlier than that of an existing row.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ledgercast.functions.amounts import from_cents
from ledgercast.functions.horizons import horizon_element, explode_horizons
from ledgercast.functions.keys import quoted
from ledgercast.operators.billing import with_risks
from ledgercast.operators.encoding import (
    CATEGORY_KEY,
    LOSS_RATE,
    MEAN_RISK,
    category_totals,
)
from ledgercast.operators.joins import (
    MAX_BROADCAST_ROWS,
    shuffle_semi_join,
    salted_join,
)
from ledgercast.operators.relational import drop_ambiguous_keys, union_all
from ledgercast.plans.portfolio import CATEGORY_SETTINGS, RISK_SETTINGS, Portfolio
from ledgercast.runtime.scratch import materialize
from ledgercast.runtime.session import run_concurrently
from ledgercast.settings import DEFAULT_SETTINGS, Settings
from ledgercast.sources.inputs import Source
from ledgercast.sources.sorted_tables import SortedTable, stored_rows
from ledgercast.sources.tables import DELETED_COLUMN, Table
from ledgercast.sources.updates import merge_bills, merge_category_totals
from ledgercast.sources.versions import StaleOutputError, pin_config

# A missing table is bootstrapped from the rows loaded before this date.
FIRST_LOAD_END = date(2023, 1, 1)


def refresh_account_risk(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    first_load_end: date = FIRST_LOAD_END,
) -> DataFrame:
    """Merge newly loaded ledger lines into the stored account risk and flag the labels that changed."""
    portfolio = Portfolio(spark, source, settings)
    portfolio.share_order_accounts()
    table = portfolio.maintained_table(
        "account_risk", ["account_id"], *RISK_SETTINGS, searched=True
    )
    if not table.exists():
        update_account_risk(
            table,
            portfolio.accounts,
            portfolio.loaded_before(first_load_end).lines,
            settings.horizons,
        )
    previous_df = table.read().selectExpr("account_id", "risks AS old_risks")
    update_account_risk(table, portfolio.accounts, portfolio.lines, settings.horizons)
    old_risk = horizon_element("old_risks")
    new_risk = horizon_element("risks")
    return explode_horizons(
        table.read().join(previous_df, "account_id", "left"), settings.horizons
    ).select(
        "account_id",
        "horizon",
        from_cents(old_risk).alias("old_risk"),
        from_cents(new_risk).alias("risk"),
        (~old_risk.eqNullSafe(new_risk)).alias("changed"),
    )


def refresh_category_encodings(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    first_load_end: date = FIRST_LOAD_END,
) -> DataFrame:
    """Update the stored encodings for new orders, account links and ledger lines, and return old and new values."""
    portfolio = Portfolio(spark, source, settings)
    table = portfolio.maintained_table(
        "category_totals", CATEGORY_KEY, *CATEGORY_SETTINGS
    )
    if not table.exists():
        update_encodings(table, portfolio.loaded_before(first_load_end))
    output_columns = [*CATEGORY_KEY, "row_count", MEAN_RISK, LOSS_RATE]
    previous_df = table.read().selectExpr(
        *(f"{name} AS old_{name}" for name in output_columns)
    )
    update_encodings(table, portfolio)
    joined_df = table.read().join(
        previous_df, expr("feature = old_feature AND category <=> old_category"), "left"
    )
    return explode_horizons(joined_df, settings.horizons).select(
        *CATEGORY_KEY,
        "horizon",
        "row_count",
        *(horizon_element(name).alias(name) for name in (MEAN_RISK, LOSS_RATE)),
        expr("coalesce(old_row_count, 0) AS old_row_count"),
        *(
            horizon_element(f"old_{name}").alias(f"old_{name}")
            for name in (MEAN_RISK, LOSS_RATE)
        ),
    )


def update_account_risk(
    table: Table, accounts: DataFrame, lines: DataFrame, horizons: int
) -> None:
    """Sync ``table`` with the risk of ``accounts``, recomputing only accounts with new lines or a changed link.

    Histories are stored for all billed accounts, so resolving an account later does not require rereading old lines.
    """
    pin_config(table.location, horizons=horizons)
    histories = SortedTable(table.location / "histories", ["account_id"], unique=True)
    tasks = [
        partial(_merge_new_lines, histories, lines, horizons),
        partial(materialize, accounts.select("account_id")),
    ]
    _, accounts = run_concurrently(table.spark, tasks)
    history_df = histories.read()
    previous_state = table.properties
    state = {
        "loaded_through": histories.properties["loaded_through"],
        "histories_version": histories.version,
        "accounts": _fingerprint_accounts(accounts),
    }
    if not table.exists():
        table.replace(with_risks(accounts, history_df.drop("label_bills")), **state)
    elif not state.items() <= previous_state.items():
        affected_dfs = [
            lines.where(_loaded_since(previous_state["loaded_through"])).select(
                "account_id"
            )
        ]
        if state["accounts"] != previous_state["accounts"]:
            affected_dfs.append(
                drop_ambiguous_keys(
                    accounts.union(table.read().select("account_id")), "account_id"
                )
            )
        affected_ids = materialize(union_all(affected_dfs).distinct())
        use_shuffle = affected_ids.count() > MAX_BROADCAST_ROWS
        accounts = (
            shuffle_semi_join(accounts, affected_ids, "account_id")
            if use_shuffle
            else accounts.join(affected_ids, "account_id", "left_semi")
        )
        history_df, stored_df = run_concurrently(
            table.spark,
            [
                partial(stored_rows, lookup_table, affected_ids)
                for lookup_table in (histories, table)
            ],
        )
        current_df = with_risks(accounts, history_df.drop("label_bills"))
        stored_df = stored_df.selectExpr(
            "account_id", "struct(ledger, bill_count, risks) AS stored"
        )
        changed_df = current_df.join(stored_df, "account_id", "full").where(
            "NOT stored <=> struct(ledger, bill_count, risks)"
        )
        table.merge(
            changed_df.selectExpr(
                *current_df.columns, f"bill_count IS NULL AS {DELETED_COLUMN}"
            ),
            **state,
        )


def update_encodings(table: Table, portfolio: Portfolio) -> None:
    """Add new orders to the stored totals, and retract and re-add processed orders whose account risk changed."""
    portfolio.check_sources()
    risk_table = SortedTable(
        table.location / "account_risk", ["account_id"], unique=True
    )
    state = table.properties
    features = state.get("features", portfolio.features)
    orders = portfolio.orders.select(
        "order_id", "account_id", "loaded_at", *map(quoted, features)
    )

    def find_new_orders() -> tuple[_IncrementalLoad, DataFrame]:
        load = _split_loads(table, orders)
        return load, materialize(load.new.select("account_id").distinct())

    def lookup_risks(accounts: DataFrame, version: int | None = None) -> DataFrame:
        return stored_rows(risk_table, accounts, version).select("account_id", "risks")

    def join_risks(
        risk_df: DataFrame, orders: DataFrame, how: str, stack_expr: str
    ) -> DataFrame:
        joined_df = salted_join(
            orders, risk_df, ["account_id"], "order_id", how, portfolio.hot_accounts
        )
        return joined_df.selectExpr(
            *map(quoted, features), f"{stack_expr} AS (risks, _weight)"
        )

    update_risks = partial(
        update_account_risk,
        risk_table,
        portfolio.accounts,
        portfolio.lines,
        portfolio.horizons,
    )
    tasks = [update_risks, find_new_orders, lambda: portfolio.hot_accounts]
    _, (load, new_order_accounts), _ = run_concurrently(table.spark, tasks)
    deltas_df = join_risks(
        lookup_risks(new_order_accounts), load.new, "left", "stack(1, risks, 1L)"
    )
    if table.exists() and state["risk_version"] != risk_table.version:
        merged_keys = materialize(risk_table.keys_merged_since(state["risk_version"]))
        lookups = [
            partial(lookup_risks, merged_keys, version)
            for version in (state["risk_version"], risk_table.version)
        ]
        previous_df, current_df = run_concurrently(table.spark, lookups)
        previous_df = previous_df.withColumnRenamed("risks", "old_risks")
        changed_df = materialize(
            current_df.join(previous_df, "account_id", "full").where(
                "NOT risks <=> old_risks"
            )
        )
        deltas_df = deltas_df.unionByName(
            join_risks(
                changed_df, load.counted, "inner", "stack(2, risks, 1L, old_risks, -1L)"
            )
        )
    totals = category_totals(deltas_df, features, portfolio.horizons, weight="_weight")
    merge_category_totals(
        table,
        totals,
        portfolio.horizons,
        features=features,
        risk_version=risk_table.version,
        **load.covered,
    )


def _merge_new_lines(histories: Table, lines: DataFrame, horizons: int) -> None:
    load = _split_loads(histories, lines)
    if not histories.exists() or not load.new.isEmpty():
        merge_bills(histories, load.new, horizons, **load.covered)


class _IncrementalLoad(NamedTuple):
    """Source rows split into processed and new, with the table properties that advance the high-water mark."""

    counted: DataFrame
    new: DataFrame
    covered: dict[str, Any]


def _split_loads(table: Table, df: DataFrame) -> _IncrementalLoad:
    state = table.properties
    boundary_table = Table(table.location / "last_instant")
    loaded_at = col("loaded_at")
    watermark = state.get("loaded_through")
    recent_df = df.where(_loaded_since(watermark))
    new_watermark = recent_df.selectExpr("CAST(max(loaded_at) AS STRING)").first()[0]
    if watermark and not new_watermark:
        raise StaleOutputError(
            f"{table.location} covers loads through {watermark}, which the source no longer reaches"
        )
    # Snapshot the boundary rows and read them back, so exactly those are processed even if more arrive meanwhile.
    recent_df = recent_df.where(loaded_at < new_watermark).unionByName(
        boundary_table.replace(recent_df.where(loaded_at == new_watermark))
    )
    properties = {
        "loaded_through": new_watermark,
        "last_instant": boundary_table.version,
    }
    if not watermark:
        return _IncrementalLoad(df.limit(0), recent_df, properties)
    seen_df = boundary_table.read(state["last_instant"])
    new_df = recent_df.where(loaded_at > watermark).unionByName(
        materialize(recent_df.where(loaded_at == watermark).exceptAll(seen_df))
    )
    return _IncrementalLoad(
        df.where(loaded_at < watermark).unionByName(seen_df), new_df, properties
    )


def _loaded_since(watermark: str | None) -> Column:
    return col("loaded_at") >= watermark if watermark else lit(True)


def _fingerprint_accounts(accounts: DataFrame) -> list[int]:
    """Return a row count and checksum that detect changes to the account set without a join."""
    return list(
        accounts.selectExpr("count(*)", "bit_xor(xxhash64(account_id))").first()
    )
