"""Data quality audits and reconciliation reports for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ledgercast.functions.amounts import cents_to_decimal
from ledgercast.functions.dates import month_start
from ledgercast.operators.accounts import (
    build_order_resolutions,
    count_resolution_outcomes,
)
from ledgercast.operators.billing import with_bill_dispositions, sum_bills
from ledgercast.operators.quality import (
    profile_columns,
    profile_duplicate_keys,
    find_spelling_collisions,
)
from ledgercast.operators.relational import union_all
from ledgercast.plans.portfolio import Portfolio
from ledgercast.settings import DEFAULT_SETTINGS, Settings
from ledgercast.sources.inputs import Source
from ledgercast.sources.schemas import INPUT_TABLES, ORDER_TABLES

# The expected unique key of each source table.
UNIQUE_KEYS = {
    "scoring_orders": ["order_id"],
    "ecom_orders": ["order_id"],
    "fixed_access": ["current_order_id"],
    "mobile_accounts": ["order_id"],
    "mobile_ledger": ["bill_ref_no", "line_no"],
    "fixed_ledger": ["bill_ref_no", "line_no"],
}


def source_column_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report null, blank and distinct counts and max length for every column of the six input tables."""
    tables = Portfolio(spark, source, settings).tables(*INPUT_TABLES)
    return union_all(
        profile_columns(df).selectExpr(f"'{table_name}' AS table_name", "*")
        for table_name, df in zip(INPUT_TABLES, tables, strict=True)
    )


def duplicate_key_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report every key that would violate a unique constraint.

    ``versions`` is 1 if the same row was simply reloaded, and greater than 1 if the rows conflict.
    """
    tables = Portfolio(spark, source, settings).tables(*UNIQUE_KEYS)
    reports = (
        profile_duplicate_keys(df.drop("loaded_at"), key_cols)
        .withColumnRenamed("current_order_id", "order_id")
        .withColumn("table_name", lit(table_name))
        for (table_name, key_cols), df in zip(UNIQUE_KEYS.items(), tables, strict=True)
    )
    return union_all(reports).select(
        "table_name", "order_id", "bill_ref_no", "line_no", "row_count", "versions"
    )


def key_spelling_collisions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report distinct raw ids that collide in the output tables, whose keys ignore case and trailing spaces."""
    return find_spelling_collisions(
        Portfolio(spark, source, settings).tables(*INPUT_TABLES)
    )


def account_resolution_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report by month why order rows are unresolved, and how often the resolved account differs from the row's own."""
    portfolio = Portfolio(spark, source, settings)
    resolutions = build_order_resolutions(
        *portfolio.tables(*ORDER_TABLES), settings.label_window
    )
    return count_resolution_outcomes(
        portfolio.orders, resolutions, settings.label_window
    )


def ledger_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report by ledger and month the line counts and amounts included in the labels, and why the rest are excluded."""
    portfolio = Portfolio(spark, source, settings)
    portfolio.check_sources()
    return (
        with_bill_dispositions(
            sum_bills(portfolio.lines), portfolio.accounts, settings.horizons
        )
        .groupBy("ledger", month_start("bill_date").alias("bill_month"), "disposition")
        .agg(
            expr("sum(line_count) AS line_count"),
            cents_to_decimal(expr("coalesce(sum(gain), 0)")).alias("gain_total"),
            cents_to_decimal(expr("coalesce(sum(loss), 0)")).alias("loss_total"),
        )
    )
