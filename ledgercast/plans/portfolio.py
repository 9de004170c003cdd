"""Source tables for a single run, and the derived DataFrames that many jobs use."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ledgercast.functions.keys import fold_key, quoted
from ledgercast.models.store import ModelStore
from ledgercast.operators.accounts import resolve_accounts
from ledgercast.operators.billing import account_risk, ledger_lines
from ledgercast.operators.categories import discover_features, free_name
from ledgercast.operators.encoding import Encoder, category_totals, with_encodings
from ledgercast.operators.forecasts import filter_accepted_orders, pack_uploads
from ledgercast.operators.joins import HotKeys, find_hot_keys, salted_join
from ledgercast.operators.relational import ID_COLUMNS, drop_ambiguous_keys, union_all
from ledgercast.runtime.scratch import materialize
from ledgercast.runtime.session import run_concurrently
from ledgercast.settings import DEFAULT_SETTINGS, Settings
from ledgercast.sources.inputs import Source, read_source, get_source_identifier
from ledgercast.sources.outputs import OutputStore
from ledgercast.sources.schemas import ORDER_TABLES
from ledgercast.sources.sorted_tables import SortedTable
from ledgercast.sources.tables import Table
from ledgercast.sources.versions import pin_config

logger = logging.getLogger(__name__)

# Settings that the stored account risks and the stored category totals depend on, respectively.
RISK_SETTINGS = ("horizons", "ledgers")
CATEGORY_SETTINGS = (*RISK_SETTINGS, "ignore_category_case", "excluded_features")


class Portfolio:
    """Order and billing data for a single job. Each derived DataFrame is built at most once, on first access.

    DataFrames are lazy unless documented as materialized.
    """

    def __init__(
        self, spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.spark = spark
        self.source = source
        self.settings = settings
        self.horizons = settings.horizons
        self.outputs = OutputStore(spark, settings)
        self.model_store = ModelStore(self.outputs.folder)
        self._tables: dict[str, DataFrame] = {}

    def tables(self, *names: str) -> list[DataFrame]:
        """Return the named source tables, validating each schema on first read."""
        unread_names = [name for name in names if name not in self._tables]
        read_tasks = [
            partial(read_source, self.spark, self.source, name, self.horizons)
            for name in unread_names
        ]
        for name, df in zip(
            unread_names, run_concurrently(self.spark, read_tasks), strict=True
        ):
            self._tables[name] = self._folded(name, df)
        return [self._tables[name] for name in names]

    def table(self, name: str) -> DataFrame:
        return self.tables(name)[0]

    def check_sources(self) -> None:
        """Validate the schemas of the tables needed for labelling, to fail before anything is written."""
        self.tables(*ORDER_TABLES, *self.ledger_tables.values())

    def loaded_before(self, cutoff: date) -> Self:
        """Return a point-in-time view of rows loaded before ``cutoff``. Tables without ``loaded_at`` are not filtered."""
        self.check_sources()
        timestamped_tables = {
            name: df
            for name, df in self._tables.items()
            if "loaded_at" in map(str.lower, df.columns)
        }
        return self.with_tables(
            {
                name: df.where(col("loaded_at") < lit(cutoff))
                for name, df in timestamped_tables.items()
            }
        )

    def with_tables(self, overrides: Mapping[str, DataFrame]) -> Self:
        """Return a portfolio with the same outputs and the given source tables overridden."""
        portfolio = type(self)(
            self.spark,
            self.source,
            replace(self.settings, output_dir=self.outputs.folder.path),
        )
        portfolio._tables = self._tables | dict(overrides)
        return portfolio

    def latest_load(self) -> str | None:
        """Return the latest ``loaded_at`` timestamp across the tables needed for labelling."""
        tables = self.tables(*ORDER_TABLES, *self.ledger_tables.values())
        load_times = [
            df.select("loaded_at")
            for df in tables
            if "loaded_at" in map(str.lower, df.columns)
        ]
        return (
            union_all(load_times)
            .selectExpr("CAST(max(loaded_at) AS STRING)")
            .first()[0]
            if load_times
            else None
        )

    def maintained_table(
        self, name: str, key: Sequence[str], *setting_names: str, searched: bool = False
    ) -> Table:
        """Return an incrementally updated table, pinned to its source, ``ignore_id_case`` and the named settings.

        Later runs must use the same values. If ``searched`` is set, the table is kept sorted for per-batch key lookups.
        """
        table = (
            SortedTable(self.outputs.folder / name, key, unique=True)
            if searched
            else self.outputs.table(name, key)
        )
        settings = self.settings.to_dict()
        pinned_settings = {
            setting: settings[setting] for setting in ("ignore_id_case", *setting_names)
        }
        pin_config(
            table.location, source=get_source_identifier(self.source), **pinned_settings
        )
        return table

    @property
    def orders(self) -> DataFrame:
        return self.table("scoring_orders")

    @cached_property
    def features(self) -> list[str]:
        return discover_features(self.orders, self.settings.excluded_features)

    @property
    def ledger_tables(self) -> dict[str, str]:
        return {ledger: f"{ledger}_ledger" for ledger in self.settings.ledgers}

    @cached_property
    def lines(self) -> DataFrame:
        """The invoice lines of all ledgers."""
        return ledger_lines(
            dict(
                zip(
                    self.ledger_tables,
                    self.tables(*self.ledger_tables.values()),
                    strict=True,
                )
            )
        )

    @cached_property
    def order_accounts(self) -> DataFrame:
        """The orders in the label window with their resolved accounts."""
        return resolve_accounts(*self.tables(*ORDER_TABLES), self.settings.label_window)

    def share_order_accounts(self) -> DataFrame:
        """Materialize :attr:`order_accounts` for jobs that use it both directly and to derive account risk."""
        self.check_sources()
        self.order_accounts = materialize(self.order_accounts)
        return self.order_accounts

    @property
    def accounts(self) -> DataFrame:
        """The resolved accounts, each with its ``resolved_orders`` count."""
        return self.order_accounts.groupBy("account_id").agg(
            expr("count(*) AS resolved_orders")
        )

    def derive_account_risk(self) -> DataFrame:
        """Return the risk of each resolved account without materializing it, for jobs that read it only once."""
        self.check_sources()
        return account_risk(self.accounts, self.lines, self.horizons)

    @cached_property
    def account_risk(self) -> DataFrame:
        """The risk of each resolved account, materialized."""
        return materialize(self.derive_account_risk())

    @cached_property
    def hot_accounts(self) -> HotKeys:
        """The skewed ``account_id`` keys, such as resellers, that hold a large share of the orders."""
        return find_hot_keys(self.orders, ["account_id"])

    def attach_risks(self, orders: DataFrame, how: str = "left") -> DataFrame:
        """Join orders to account risk on their own ``account_id``, not the resolved one."""
        risks, hot_keys = self._risks_and_hot_accounts()
        return salted_join(orders, risks, ["account_id"], "order_id", how, hot_keys)

    def total_categories(self, orders: DataFrame | None = None) -> DataFrame:
        """Compute per-category totals over ``orders``, which defaults to all order rows."""
        orders_with_risks = self.attach_risks(self.orders if orders is None else orders)
        return category_totals(orders_with_risks, self.features, self.horizons)

    @cached_property
    def encoder(self) -> Encoder:
        """The target encoder fitted on all order rows, with its encodings materialized."""
        return Encoder.of(
            with_encodings(self.total_categories(), self.horizons),
            self.features,
            self.horizons,
        )

    @property
    def oversized_features(self) -> dict[str, int]:
        """The features excluded from models for reaching the cardinality limit, mapped to their cardinality."""
        limit = self.settings.cardinality_limit
        return {
            feature.name: feature.cardinality
            for feature in self.encoder.features
            if feature.cardinality >= limit
        }

    @cached_property
    def selected_features(self) -> list[str]:
        """The model features in input order: those encoded, below the cardinality limit and present in the orders."""
        if self.oversized_features:
            logger.warning(
                "Models leave out features with too many categories: %s",
                self.oversized_features,
            )
        available_names = {name.lower() for name in self.features}
        return [
            name
            for name in self.encoder.selected(self.settings.cardinality_limit)
            if name.lower() in available_names
        ]

    def feature_columns(self) -> list[Column]:
        """Return one numeric column per feature, with a null literal for each feature the models do not use."""
        selected_names = {name.lower() for name in self.selected_features}
        return [
            expr(
                f"{quoted(name) if name.lower() in selected_names else 'CAST(NULL AS DOUBLE)'} AS {quoted(name)}"
            )
            for name in self.features
        ]

    def labelled_orders(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return orders whose ``order_id`` is unique and whose own account is resolved, with ``columns`` and account risk."""
        unique_orders = drop_ambiguous_keys(
            self.orders.select("order_id", "account_id", *map(quoted, columns)),
            "order_id",
        )
        return self.attach_risks(unique_orders, "inner")

    @cached_property
    def labels(self) -> DataFrame:
        """The labelled orders without their features, materialized."""
        return materialize(
            self.labelled_orders().select("order_id", "account_id", "risks")
        )

    @cached_property
    def pool(self) -> DataFrame:
        """The training pool of labelled orders with their features, materialized."""
        columns = ["recorded_at", *self.features]
        orders_with_risks = self.labelled_orders(columns)
        return materialize(
            orders_with_risks.select(
                "order_id", "account_id", *map(quoted, columns), "risks"
            )
        )

    def prepare_training(self) -> None:
        """Build the training pool and the encoder concurrently, after the account risk that both depend on."""
        self._risks_and_hot_accounts()
        run_concurrently(self.spark, [lambda: self.pool, lambda: self.encoder])

    @cached_property
    def forecast_orders(self) -> DataFrame:
        """The orders in the forecast window that have a valid result table key."""
        return filter_accepted_orders(self.orders, self.settings.forecast_window)

    @cached_property
    def uploads(self) -> DataFrame:
        """The staged forecasts."""
        return pack_uploads(self.table("forecast_uploads"), self.horizons)

    def _folded(self, table_name: str, df: DataFrame) -> DataFrame:
        if table_name == "scoring_orders":
            df = df.toDF(*map(free_name, df.columns))
        cols_to_normalize = [
            name
            for name in df.columns
            if name.lower() in ID_COLUMNS and self.settings.ignore_id_case
        ]
        if table_name == "scoring_orders" and self.settings.ignore_category_case:
            cols_to_normalize += discover_features(df, self.settings.excluded_features)
        return (
            df.withColumns({name: fold_key(quoted(name)) for name in cols_to_normalize})
            if cols_to_normalize
            else df
        )

    def _risks_and_hot_accounts(self) -> tuple[DataFrame, HotKeys]:
        self.check_sources()
        return tuple(
            run_concurrently(
                self.spark, [lambda: self.account_risk, lambda: self.hot_accounts]
            )
        )
