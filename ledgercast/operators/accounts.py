"""Resolve orders to billing accounts.

Everything needed about an order from the four source tables reduces to a fixed set of counts, minima and
maxima. Resolution is therefore a single aggregation over their union: it takes one shuffle, avoids join
fan-out, and tolerates skew from an order ID that is repeated millions of times. The same aggregation runs
unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from ledgercast.functions.dates import to_day, in_window, month_start
from ledgercast.functions.keys import SORT_HASH, hash_prefixed_key
from ledgercast.operators.joins import find_hot_keys, salted_join
from ledgercast.operators.relational import union_all
from ledgercast.settings import DateWindow

# Per-order aggregate expressions for each source.
_ORDER_AGGREGATES = (
    "count(ordered_on) AS window_rows",
    "max(ordered_on) AS ordered_on",
    "max(own_account_id) AS own_account_id",
    "count(in_shop) > 0 AS in_shop",
)
_FIXED_AGGREGATES = (
    "count_if(by_current) AS current_rows",
    "count_if(by_current AND fixed_account IS NULL) AS current_blanks",
    "min(IF(by_current, fixed_account, NULL)) AS current_min",
    "max(IF(by_current, fixed_account, NULL)) AS current_max",
    "min(fixed_account) AS fixed_min",
    "max(fixed_account) AS fixed_max",
)
_MOBILE_AGGREGATES = (
    "count(is_mobile) AS mobile_rows",
    "max(mobile_account) AS mobile_account",
)

# Fall back to the plain order ID when the current order ID has no match or matches a row with a null account.
_USES_PLAIN_NUMBER = "(current_rows = 0 OR current_blanks > 0)"
# If exactly one mobile row matches, its account overrides the fixed-line account, even when it is null.
_ACCOUNT_AFTER_OVERRIDE = "IF(mobile_rows = 1, mobile_account, fixed_account_id)"


def build_order_resolutions(
    orders: DataFrame,
    shop_log: DataFrame,
    subscriptions: DataFrame,
    mobile: DataFrame,
    window: DateWindow,
) -> DataFrame:
    """Return one row per order ID found in any source, with its ``account_id`` (null if unresolved)."""
    sources = [
        _select_order_rows(orders, window),
        _select_shop_rows(shop_log, window),
        _build_subscription_links(subscriptions),
        _select_mobile_rows(mobile),
    ]
    resolutions = _with_fixed_account(
        _aggregate_per_order(
            sources, *_ORDER_AGGREGATES, *_FIXED_AGGREGATES, *_MOBILE_AGGREGATES
        )
    )
    return resolutions.withColumn(
        "account_id", expr(f"IF(eligible, {_ACCOUNT_AFTER_OVERRIDE}, NULL)")
    )


def resolve_accounts(
    orders: DataFrame,
    shop_log: DataFrame,
    subscriptions: DataFrame,
    mobile: DataFrame,
    window: DateWindow,
) -> DataFrame:
    """Return ``order_id, account_id, ordered_on`` for orders in the window that resolve to exactly one account."""
    resolutions = build_order_resolutions(
        orders, shop_log, subscriptions, mobile, window
    )
    return resolutions.where("account_id IS NOT NULL").select(
        "order_id", "account_id", "ordered_on"
    )


def attach_fixed_accounts(
    orders: DataFrame, shop_log: DataFrame, subscriptions: DataFrame, window: DateWindow
) -> DataFrame:
    """Resolution step 1: return unambiguous orders with their fixed-line ``account_id`` (null if unmatched)."""
    sources = [
        _select_order_rows(orders, window),
        _select_shop_rows(shop_log, window),
        _build_subscription_links(subscriptions),
    ]
    matches = _with_fixed_account(
        _aggregate_per_order(sources, *_ORDER_AGGREGATES, *_FIXED_AGGREGATES)
    )
    return matches.where("eligible").selectExpr(
        "order_id", "fixed_account_id AS account_id"
    )


def override_accounts(order_accounts: DataFrame, mobile: DataFrame) -> DataFrame:
    """Resolution step 2: return each order's account before and after the mobile override, and the ``action``."""
    action_sql = """
        CASE WHEN mobile_rows IS NULL THEN 'unmatched'
             WHEN mobile_rows > 1 THEN 'ambiguous'
             WHEN mobile_account <=> fixed_account_id THEN 'same'
             WHEN fixed_account_id IS NULL THEN 'filled'
             WHEN mobile_account IS NULL THEN 'erased'
             ELSE 'replaced' END
    """
    return (
        order_accounts.selectExpr("order_id", "account_id AS fixed_account_id")
        .join(
            _aggregate_per_order([_select_mobile_rows(mobile)], *_MOBILE_AGGREGATES),
            "order_id",
            "left",
        )
        .selectExpr(
            "order_id",
            "fixed_account_id",
            f"{_ACCOUNT_AFTER_OVERRIDE} AS account_id",
            f"{action_sql} AS action",
        )
    )


def find_fixed_candidates(
    shop_log: DataFrame, subscriptions: DataFrame, window: DateWindow
) -> DataFrame:
    """Return every candidate fixed-line account for each web-shop order, with the order's candidate count."""
    links = _build_subscription_links(subscriptions)
    order_account_pairs = links.groupBy("order_id", "fixed_account").agg(
        expr("bool_or(by_current) AS by_current")
    )
    candidate_counts = (
        order_account_pairs.groupBy("order_id")
        .agg(
            expr("count_if(by_current) AS current_rows"),
            expr("count_if(by_current AND fixed_account IS NULL) AS current_blanks"),
            expr("count(fixed_account) AS accounts"),
        )
        .join(_select_shop_rows(shop_log, window).distinct(), "order_id", "left_semi")
        .selectExpr(
            "order_id",
            f"{_USES_PLAIN_NUMBER} AS uses_plain_number",
            f"IF({_USES_PLAIN_NUMBER}, accounts, current_rows) AS candidates",
        )
    )
    return (
        salted_join(
            order_account_pairs,
            candidate_counts,
            ["order_id"],
            "fixed_account",
            "inner",
            find_hot_keys(links, ["order_id"]),
        )
        .where("fixed_account IS NOT NULL AND (by_current OR uses_plain_number)")
        .selectExpr(
            "order_id",
            "fixed_account AS account_id",
            "IF(by_current, 'current', 'plain') AS matched_by",
            "candidates",
        )
    )


def count_resolution_outcomes(
    orders: DataFrame, resolutions: DataFrame, window: DateWindow
) -> DataFrame:
    """Count order rows by month and resolution outcome."""
    is_in_window = coalesce(in_window("recorded_at", window), lit(False))
    order_counts = orders.groupBy(
        when(is_in_window, col("order_id")).alias("order_id"),
        is_in_window.alias("inside"),
        month_start("recorded_at").alias("order_month"),
    ).agg(expr("count(*) AS copies"))
    outcome_sql = """
        CASE WHEN NOT inside THEN 'outside_window'
             WHEN order_id IS NULL THEN 'no_order_id'
             WHEN window_rows > 1 THEN 'repeated'
             WHEN several_candidates THEN 'several_candidates'
             WHEN account_id IS NULL THEN 'no_account'
             WHEN own_account_id IS NULL THEN 'own_missing'
             WHEN own_account_id != account_id THEN 'own_differs'
             ELSE 'own_agrees' END AS outcome
    """
    return (
        order_counts.join(resolutions, "order_id", "left")
        .groupBy("order_month", expr(outcome_sql))
        .agg(expr("sum(copies) AS row_count"))
    )


def _select_order_rows(orders: DataFrame, window: DateWindow) -> DataFrame:
    return orders.where(in_window("recorded_at", window)).select(
        "order_id",
        to_day("recorded_at").alias("ordered_on"),
        expr("account_id AS own_account_id"),
    )


def _select_shop_rows(shop_log: DataFrame, window: DateWindow) -> DataFrame:
    """Filter the shop log by the window start only, since an order may be logged long after it was placed."""
    return shop_log.where(col("recorded_at") >= lit(window.start)).selectExpr(
        "order_id", "true AS in_shop"
    )


def _build_subscription_links(subscriptions: DataFrame) -> DataFrame:
    """Unpivot each subscription into one row for its current order ID and one for its plain order ID."""
    return subscriptions.selectExpr(
        "stack(2, current_order_id, true, order_id, false) AS (order_id, by_current)",
        "account_id AS fixed_account",
    ).where("order_id IS NOT NULL")


def _select_mobile_rows(mobile: DataFrame) -> DataFrame:
    return mobile.selectExpr(
        "order_id", "true AS is_mobile", "account_id AS mobile_account"
    )


def _aggregate_per_order(sources: list[DataFrame], *agg_exprs: str) -> DataFrame:
    keyed_rows = union_all(sources).where("order_id IS NOT NULL")
    return (
        keyed_rows.groupBy(*hash_prefixed_key("order_id"))
        .agg(*map(expr, agg_exprs))
        .drop(SORT_HASH)
    )


def _with_fixed_account(order_aggregates: DataFrame) -> DataFrame:
    """Add the fixed-line account and eligibility flags. A candidate is unique exactly when min equals max."""

    def get_candidate(agg_name: str) -> Column:
        return expr(
            f"IF(in_shop, IF({_USES_PLAIN_NUMBER}, fixed_{agg_name}, current_{agg_name}), NULL)"
        )

    return order_aggregates.withColumns(
        {
            "fixed_account_id": get_candidate("min"),
            "several_candidates": ~get_candidate("min").eqNullSafe(
                get_candidate("max")
            ),
        }
    ).withColumn("eligible", expr("window_rows = 1 AND NOT several_candidates"))
