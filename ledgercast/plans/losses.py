"""Reports on the timing, concentration and severity of account losses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, col, element_at, expr, lit

from ledgercast.functions.amounts import exact_sum_sql, from_cents, sign_label
from ledgercast.functions.dates import month_start
from ledgercast.functions.horizons import explode_horizons
from ledgercast.operators.billing import explode_risk_by_horizon
from ledgercast.operators.ordered import top_n_per_group
from ledgercast.plans.portfolio import Portfolio
from ledgercast.settings import DEFAULT_SETTINGS, Settings
from ledgercast.sources.inputs import Source


def vintage_loss_curves(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the loss rate, mean risk and mature order count for each monthly order cohort and horizon."""
    orders = Portfolio(spark, source, settings).labelled_orders(["recorded_at"])
    return (
        explode_risk_by_horizon(
            orders.withColumn("order_month", month_start("recorded_at")),
            settings.horizons,
        )
        .groupBy("order_month", "horizon")
        .agg(
            expr("count(*) AS order_count"),
            expr("count_if(bills = horizon) AS mature_orders"),
            expr("count(risk_cents) AS known_orders"),
            expr("count_if(risk_cents < 0) AS loss_orders"),
            expr(
                "try_divide(count_if(risk_cents < 0), count(risk_cents)) AS loss_rate"
            ),
            expr(
                f"try_divide({exact_sum_sql('risk_cents')}, 100D * count(risk_cents)) AS mean_risk"
            ),
        )
    )


def loss_state_transitions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute account transition counts and rates between profit and loss across consecutive bills, per ledger."""

    def state_at(index_sql: str) -> Column:
        return coalesce(sign_label(expr(f"risks[{index_sql}]")), lit("UNKNOWN"))

    risks = Portfolio(spark, source, settings).derive_account_risk()
    transitions = (
        explode_horizons(risks, settings.horizons)
        .where("bill_count > horizon")
        .withColumns(
            {
                "from_state": state_at("horizon_index"),
                "to_state": state_at("horizon_index + 1"),
            }
        )
        .groupBy("ledger", "horizon", "from_state", "to_state")
        .agg(expr("count(*) AS accounts"))
    )
    from_state_window = Window.partitionBy("ledger", "horizon", "from_state")
    return transitions.withColumn(
        "share", col("accounts") / F.sum("accounts").over(from_state_window)
    )


def first_loss_and_recovery(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the first loss horizon, worst loss and recovery horizon, if any, of each account that is ever in loss."""

    def find_first_horizon(predicate: str) -> Column:
        return expr(
            f"CAST(nullif(array_position(transform(risks, (risk, index) -> {predicate}), true), 0) AS INT)"
        )

    return (
        Portfolio(spark, source, settings)
        .derive_account_risk()
        .withColumns(
            {
                "worst": array_min("risks"),
                "first_loss_horizon": find_first_horizon("risk < 0"),
            }
        )
        .where("worst < 0")
        .select(
            "account_id",
            "first_loss_horizon",
            find_first_horizon("index >= first_loss_horizon AND risk >= 0").alias(
                "recovery_horizon"
            ),
            find_first_horizon("risk = worst").alias("worst_horizon"),
            from_cents(col("worst")).alias("worst_risk"),
            from_cents(element_at("risks", -1)).alias("final_risk"),
            col("bill_count").alias("bills"),
        )
    )


def top_loss_accounts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    top: int = 100,
) -> DataFrame:
    """Return the ``top`` accounts by loss at each horizon, with their cumulative share of total losses."""
    risks = Portfolio(spark, source, settings).account_risk
    losses = explode_risk_by_horizon(risks, settings.horizons).where("risk_cents < 0")
    sort_cols = ["risk_cents", "account_id"]
    top_losses = top_n_per_group(losses, ["horizon"], sort_cols, top)
    totals = losses.groupBy("horizon").agg(expr("sum(risk_cents) AS all_losses"))
    cumulative_share = F.sum("risk_cents").over(
        Window.partitionBy("horizon").orderBy(*sort_cols)
    ) / col("all_losses")
    return top_losses.join(totals, "horizon").select(
        "horizon",
        "position",
        "account_id",
        "risk",
        "resolved_orders",
        cumulative_share.alias("cumulative_share"),
    )
