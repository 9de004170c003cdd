"""The labelling job, which stores the order risk table and encodings used by training and forecasting."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgercast.functions.amounts import from_cents, to_cents
from ledgercast.functions.horizons import (
    horizon_column_names,
    pack_horizons,
    unpack_horizons,
)
from ledgercast.operators.billing import account_risk, weight_by_resolved_orders
from ledgercast.operators.encoding import Encoder
from ledgercast.operators.joins import salted_join
from ledgercast.plans.portfolio import Portfolio
from ledgercast.settings import DEFAULT_SETTINGS, Settings
from ledgercast.sources.inputs import Source
from ledgercast.sources.versions import StaleOutputError


class LabelledPortfolio(Portfolio):
    """A portfolio that reads risks and encodings from the labelling job's outputs, building them if missing."""

    def __init__(
        self, spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, source, settings)
        self.order_risk = self.outputs.table("order_risk", key=["order_id"])
        self.encodings = self.model_store.encodings

    def store_order_risk(self) -> DataFrame:
        """Build the per-order risk table from the source tables, overwriting any existing one."""
        orders = _join_orders_to_risks(self)
        wide_risks = orders.select(
            "order_id",
            "account_id",
            *unpack_horizons("risks", self.horizons, convert=from_cents),
        )
        stored_risks = self.order_risk.replace(wide_risks, horizons=self.horizons)
        self.outputs.show(self.order_risk)
        return stored_risks

    def store_encodings(self) -> DataFrame:
        """Fit the target encodings on the stored risks, overwriting any existing ones."""
        stored_encodings = self.encodings.save(
            self.total_categories(), self.features, self.horizons
        )
        self.outputs.show(self.encodings)
        return stored_encodings

    @cached_property
    def account_risk(self) -> DataFrame:
        """The stored ``risks``, deduplicated by ``account_id``. All orders of an account have the same risks."""
        if not self.order_risk.exists():
            self.store_order_risk()
        if self.order_risk.properties["horizons"] < self.horizons:
            raise StaleOutputError(
                f"{self.order_risk.location} has too few horizons; run the labelling job again"
            )
        wide_risks = self.order_risk.read().select(
            "account_id", *horizon_column_names(self.horizons)
        )
        risks = pack_horizons(self.horizons, convert=to_cents)
        return wide_risks.dropDuplicates(["account_id"]).select(
            "account_id", risks.alias("risks")
        )

    @cached_property
    def encoder(self) -> Encoder:
        """The encoder loaded from the stored encodings and feature order."""
        if not self.encodings.exists():
            self.store_encodings()
        encoder = self.encodings.encoder()
        if encoder.horizons != self.horizons:
            raise StaleOutputError(
                f"{self.encodings.location} has other horizons; run the labelling job again"
            )
        return encoder


def label_and_encode_job(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the full labelling job, storing the per-order risk table and every feature's target encodings.

    Returns the stored encodings: ``mtt_rk_NN`` is a category's mean risk at horizon NN, and
    ``mtt_rk_NN_b`` is its loss rate.
    """
    portfolio = LabelledPortfolio(spark, source, settings)
    portfolio.check_sources()
    portfolio.store_order_risk()
    return portfolio.store_encodings()


def build_order_risk_table(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the label table: each resolved order with its account's risk, one column per horizon."""
    return LabelledPortfolio(spark, source, settings).store_order_risk()


def order_weighted_risk_table(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reproduce the label table that a per-order join would give, for reconciliation with pre-migration figures.

    That join fans out every ledger line once per resolved order, multiplying the account's risk by its order count.
    """
    orders = weight_by_resolved_orders(
        _join_orders_to_risks(Portfolio(spark, source, settings)), settings.horizons
    )
    return orders.select(
        "order_id",
        "account_id",
        "resolved_orders",
        *unpack_horizons("risks", settings.horizons, convert=from_cents),
    )


def add_horizon_to_risk_table(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extend the stored label table to ``settings.horizons + 1`` horizons, preserving existing rows and values.

    The table is built first if it does not exist, and left unchanged if it already has the column.
    """
    portfolio = LabelledPortfolio(spark, source, settings)
    table = portfolio.order_risk
    target_horizons = settings.horizons + 1
    stored_risks = table.read() if table.exists() else portfolio.store_order_risk()
    stored_horizons = table.properties["horizons"]
    if stored_horizons >= target_horizons:
        return stored_risks
    risks = account_risk(
        stored_risks.select("account_id").distinct(), portfolio.lines, target_horizons
    )
    new_cols = unpack_horizons("risks", target_horizons, convert=from_cents)[
        stored_horizons:
    ]
    extended = salted_join(
        stored_risks, risks, ["account_id"], spread_by="order_id"
    ).select(*stored_risks.columns, *new_cols)
    stored_risks = table.replace(extended, horizons=target_horizons)
    portfolio.outputs.show(table)
    return stored_risks


def _join_orders_to_risks(portfolio: Portfolio) -> DataFrame:
    orders = portfolio.share_order_accounts()
    return salted_join(
        orders, portfolio.derive_account_risk(), ["account_id"], spread_by="order_id"
    )
