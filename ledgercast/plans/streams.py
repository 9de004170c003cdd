"""Backfills for the streaming jobs. Each replays the source tables in arrival order and returns its output table.

A job can then resume from its checkpoint as new files arrive in its landing directory or new rows in the
source. Changing the source, or any setting that affects the output table, raises ``StaleOutputError``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgercast.operators.billing import ledger_lines, explode_risk_by_horizon
from ledgercast.operators.encoding import CATEGORY_KEY, explode_encodings_by_horizon
from ledgercast.plans.billing import ACCOUNT_RISK_COLUMNS
from ledgercast.plans.labelling import LabelledPortfolio
from ledgercast.plans.portfolio import CATEGORY_SETTINGS, RISK_SETTINGS, Portfolio
from ledgercast.plans.training import load_model_encoder, load_or_train_model
from ledgercast.runtime.session import run_concurrently
from ledgercast.settings import DEFAULT_SETTINGS, Settings
from ledgercast.sources.inputs import Source
from ledgercast.sources.schemas import ORDER_TABLES
from ledgercast.sources.sorted_tables import SortedTable
from ledgercast.sources.tables import Table
from ledgercast.sources.versions import pin_config
from ledgercast.streaming import jobs
from ledgercast.streaming.io import build_stream_schema
from ledgercast.streaming.replay import replay

DEFAULT_BATCHES = 3


def stream_bill_totals(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain bill totals from a stream of invoice lines, accepting arbitrarily late data."""
    portfolio = Portfolio(spark, source, settings)
    table = portfolio.maintained_table(
        "live_bills", ["ledger", "account_id", "bill_date"], "ledgers"
    )
    bills = _backfill_ledgers(
        portfolio, table, batches, lambda lines: jobs.maintain_bills(table, lines)
    )
    return bills.select(*table.key, "line_count", "gains", "losses", "net")


def stream_account_risk(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain each resolved account's risk labels, renumbering its bills when one arrives out of order."""
    portfolio = Portfolio(spark, source, settings)
    portfolio.check_sources()
    table = portfolio.maintained_table(
        "live_account_risk",
        ["account_id"],
        *RISK_SETTINGS,
        "label_window",
        searched=True,
    )
    _check_source_sizes_unchanged(portfolio, table, ORDER_TABLES)
    risks = _backfill_ledgers(
        portfolio,
        table,
        batches,
        lambda lines: jobs.maintain_account_risk(
            table, lines, portfolio.accounts, settings
        ),
    )
    return explode_risk_by_horizon(risks, settings.horizons).select(
        *ACCOUNT_RISK_COLUMNS
    )


def stream_account_resolution(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the order-to-account mapping, retracting matches that become ambiguous."""
    portfolio = Portfolio(spark, source, settings)
    table = portfolio.maintained_table(
        "live_order_accounts", ["order_id"], "label_window"
    )
    return _backfill(
        portfolio,
        table,
        ORDER_TABLES,
        batches,
        lambda *streams: jobs.maintain_order_accounts(table, streams, settings),
    )


def stream_category_encodings(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the category encodings from a stream of orders and a static account risk table."""
    portfolio = Portfolio(spark, source, settings)
    table = portfolio.maintained_table(
        "live_encodings", CATEGORY_KEY, *CATEGORY_SETTINGS, "label_window"
    )
    _check_source_sizes_unchanged(
        portfolio, table, [*ORDER_TABLES, *portfolio.ledger_tables.values()]
    )
    risk_table = SortedTable(
        table.location / "sorted_account_risk", ["account_id"], unique=True
    )
    if not risk_table.exists():
        risk_table.replace(portfolio.derive_account_risk())

    def start_query(orders: DataFrame) -> StreamingQuery:
        return jobs.maintain_encodings(
            table, orders, risk_table, portfolio.features, settings
        )

    return explode_encodings_by_horizon(
        _backfill(portfolio, table, ["scoring_orders"], batches, start_query),
        settings.horizons,
    )


def stream_forecast_exposure(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain weekly totals of forecast gains and losses, deduplicating retried uploads by key."""
    portfolio = Portfolio(spark, source, settings)
    table = portfolio.maintained_table(
        "live_weekly_exposure", ["week_start", "horizon"], "horizons"
    )

    def start_query(uploads: DataFrame) -> StreamingQuery:
        return jobs.maintain_weekly_exposure(table, uploads, settings)

    return _backfill(portfolio, table, ["forecast_uploads"], batches, start_query)


def stream_order_scoring(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Score each incoming order exactly once, using the stored encodings and models."""
    portfolio = LabelledPortfolio(spark, source, settings)
    table = portfolio.maintained_table(
        "live_forecasts", ["order_id", "horizon"], "horizons"
    )
    model = load_or_train_model(portfolio)
    encoder = load_model_encoder(portfolio)

    def start_query(orders: DataFrame) -> StreamingQuery:
        return jobs.score_arriving_orders(table, orders, model, encoder, settings)

    return _backfill(portfolio, table, ["scoring_orders"], batches, start_query)


def _check_source_sizes_unchanged(
    portfolio: Portfolio, table: Table, table_names: Sequence[str]
) -> None:
    """Fail if the row count has changed for any source table that the stream treats as static."""
    counts = run_concurrently(
        portfolio.spark, [df.count for df in portfolio.tables(*table_names)]
    )
    pin_config(
        table.location,
        **{
            f"{name}_rows": count
            for name, count in zip(table_names, counts, strict=True)
        },
    )


def _backfill(
    portfolio: Portfolio,
    table: Table,
    table_names: Sequence[str],
    batches: int,
    start_query: Callable[..., StreamingQuery],
) -> DataFrame:
    features = portfolio.features if "scoring_orders" in table_names else ()
    source_dfs = {
        name: df.to(build_stream_schema(name, portfolio.horizons, features))
        for name, df in zip(table_names, portfolio.tables(*table_names), strict=True)
    }
    replay(
        source_dfs,
        table.location / "landing",
        lambda streams: start_query(*streams.values()),
        batches,
    )
    return table.read()


def _backfill_ledgers(
    portfolio: Portfolio,
    table: Table,
    batches: int,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> DataFrame:
    ledgers = portfolio.ledger_tables

    def start_ledger_query(*streams: DataFrame) -> StreamingQuery:
        return start_query(ledger_lines(dict(zip(ledgers, streams, strict=True))))

    return _backfill(
        portfolio, table, list(ledgers.values()), batches, start_ledger_query
    )
