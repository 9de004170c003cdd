"""Jobs that resolve orders to billing accounts and find links between orders and between accounts."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ledgercast.functions.amounts import from_cents
from ledgercast.operators.accounts import (
    attach_fixed_accounts,
    find_fixed_candidates,
    override_accounts,
)
from ledgercast.operators.graph import connected_components, resolve_chains
from ledgercast.operators.joins import salted_join
from ledgercast.plans.portfolio import Portfolio
from ledgercast.runtime.scratch import materialize
from ledgercast.runtime.session import run_concurrently
from ledgercast.settings import DEFAULT_SETTINGS, Settings
from ledgercast.sources.inputs import Source
from ledgercast.sources.schemas import ORDER_TABLES


def resolve_order_accounts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resolve each order in the label window to at most one billing account, and write the mapping.

    Fixed-line subscriptions are matched first, and a unique mobile record overrides that match. Orders
    that are duplicated, match multiple fixed-line accounts, or remain unresolved are excluded.
    """
    portfolio = Portfolio(spark, source, settings)
    table = portfolio.outputs.table("order_accounts", key=["order_id"])
    return table.replace(portfolio.order_accounts.select("order_id", "account_id"))


def resolve_accounts_ignoring_case(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resolve orders as a case-insensitive warehouse would. Both ids are returned in normalized form."""
    portfolio = Portfolio(spark, source, replace(settings, ignore_id_case=True))
    return portfolio.order_accounts.select("order_id", "account_id")


def fixed_account_candidates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each e-commerce order's fixed-line accounts, matching on ``current_order_id`` first, then ``order_id``."""
    ecom_orders, subscriptions = Portfolio(spark, source, settings).tables(
        "ecom_orders", "fixed_access"
    )
    return find_fixed_candidates(ecom_orders, subscriptions, settings.label_window)


def apply_mobile_overrides(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resolve accounts in two persisted steps, and return a log of the mobile override outcome for each order.

    Writes the fixed-line mapping, merges in the mobile overrides, and finally overwrites the table with
    only the rows that have an account.
    """
    portfolio = Portfolio(spark, source, settings)
    orders, ecom_orders, subscriptions, mobile_accounts = portfolio.tables(
        *ORDER_TABLES
    )
    mapping_table = portfolio.outputs.table("order_accounts", key=["order_id"])
    fixed_mapping = mapping_table.replace(
        attach_fixed_accounts(orders, ecom_orders, subscriptions, settings.label_window)
    )
    override_log = portfolio.outputs.table("mobile_override_log").replace(
        override_accounts(fixed_mapping, mobile_accounts)
    )
    mapping_table.merge(
        override_log.where("NOT account_id <=> fixed_account_id").select(
            "order_id", "account_id"
        )
    )
    mapping_table.replace(mapping_table.read().where("account_id IS NOT NULL"))
    return override_log


def order_replacement_chains(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resolve each replaced fixed-line order to its current order, or flag a cycle in its replacement chain.

    If an order has multiple replacements, the most recently loaded is used, with ties broken by highest order id.
    """
    successors = (
        Portfolio(spark, source, settings)
        .table("fixed_access")
        .where("order_id != current_order_id")
        .groupBy(col("order_id").alias("node"))
        .agg(
            expr(
                "max(struct(loaded_at, current_order_id)).current_order_id AS successor"
            )
        )
    )
    return resolve_chains(successors).selectExpr(
        "node AS order_id",
        "last AS final_order_id",
        "CAST(hops AS INT) AS hops",
        "last IS NULL AS loops",
    )


def linked_account_groups(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group accounts that are connected through shared clients, with each group's risk at the last horizon.

    This exposes losses that are spread over several accounts. The group id is the group's smallest account id.
    """
    portfolio = Portfolio(spark, source, settings)
    portfolio.check_sources()
    members, risks = run_concurrently(
        spark,
        [
            partial(_assign_account_components, portfolio.orders),
            lambda: portfolio.account_risk,
        ],
    )
    final_risk = risks.selectExpr(
        "account_id", f"risks[{settings.horizons - 1}] AS cents"
    )
    members = materialize(members.join(final_risk, "account_id", "left"))
    group_stats = members.groupBy("component").agg(
        expr("min(account_id) AS group_id"),
        expr("count(*) AS group_accounts"),
        expr("count_if(cents < 0) AS group_loss_accounts"),
        from_cents(F.sum("cents")).alias("group_risk"),
    )
    return salted_join(members, group_stats, ["component"], "account_id", "inner").drop(
        "component", "cents"
    )


def _assign_account_components(orders: DataFrame) -> DataFrame:
    """Label each account with its connected ``component``. A client's accounts are linked in a star, not pairwise."""
    client_accounts = materialize(
        orders.where("account_id IS NOT NULL")
        .select("client_id", "account_id")
        .distinct()
    )
    known_client_accounts = client_accounts.where("client_id IS NOT NULL")
    hub_accounts = known_client_accounts.groupBy("client_id").agg(
        expr("min(account_id) AS b"), expr("count(*) AS accounts")
    )
    edges = salted_join(
        known_client_accounts,
        hub_accounts.where("accounts > 1"),
        ["client_id"],
        "account_id",
        "inner",
    )
    components = connected_components(
        edges.selectExpr("account_id AS a", "b")
    ).withColumnRenamed("node", "account_id")
    return (
        client_accounts.select("account_id")
        .distinct()
        .join(components, "account_id", "left")
        .selectExpr("account_id", "coalesce(component, account_id) AS component")
    )
