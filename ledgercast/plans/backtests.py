"""Backtests that compare published forecasts with actual account outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ledgercast.functions.amounts import (
    cents_to_decimal,
    exact_sum_sql,
    log_magnitude,
    sign_label,
)
from ledgercast.operators import metrics
from ledgercast.operators.forecasts import (
    attach_actual_risks,
    first_uploads,
    explode_outcomes_by_horizon,
)
from ledgercast.operators.joins import find_hot_keys
from ledgercast.operators.labels import REGRESSOR_GROUP, TARGET, fit_regressor_scalers
from ledgercast.operators.ordered import running_totals
from ledgercast.operators.scaling import attach_scalers, scale_column
from ledgercast.plans.portfolio import Portfolio
from ledgercast.plans.publishing import with_month_and_channel
from ledgercast.runtime.scratch import materialize
from ledgercast.runtime.session import run_concurrently
from ledgercast.settings import DEFAULT_SETTINGS, Settings
from ledgercast.sources.inputs import Source


def forecast_outcomes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each published forecast with its account's actual risk, one row per horizon."""
    return build_forecast_outcomes(Portfolio(spark, source, settings)).select(
        "upload_id",
        "horizon",
        "order_id",
        "account_id",
        "predicted_class",
        "predicted_amount",
        "risk",
        "is_loss",
    )


def backtest_class_metrics(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 of the published loss class per horizon."""
    return metrics.compute_class_metrics_by_horizon(
        build_forecast_outcomes(Portfolio(spark, source, settings)), settings.horizons
    )


def backtest_log_errors(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute magnitude errors of published amounts, in the regressors' scaled log units, per actual sign."""
    portfolio = Portfolio(spark, source, settings)
    outcomes = build_forecast_outcomes(portfolio, reused=True).withColumn(
        "sign", sign_label(col("risk"))
    )
    scalers = fit_regressor_scalers(portfolio.labelled_orders(), settings.horizons)
    scaled_df = attach_scalers(outcomes, scalers, [TARGET], REGRESSOR_GROUP).select(
        *REGRESSOR_GROUP,
        scale_column(TARGET, log_magnitude(col("risk"))).alias("actual"),
        scale_column(TARGET, log_magnitude(col("predicted_amount"))).alias("predicted"),
    )
    return metrics.compute_error_metrics(
        scaled_df, REGRESSOR_GROUP, "actual", "predicted"
    )


def backtest_branch_errors(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute errors of published amounts in currency units, per horizon and predicted branch."""
    return metrics.compute_branch_errors(
        build_forecast_outcomes(Portfolio(spark, source, settings), reused=True)
    )


def backtest_amount_ratios(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the ratio of published to actual amounts for gains, losses and the overall total."""
    return metrics.compute_amount_ratios(
        build_forecast_outcomes(Portfolio(spark, source, settings)), settings.horizons
    )


def backtest_report_file(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the system-level quality report for the published forecasts, then read it back and return it."""
    portfolio = Portfolio(spark, source, settings)
    report = portfolio.outputs.report("Backtest")
    report.write(
        metrics.build_system_report(
            build_forecast_outcomes(portfolio, reused=True), settings.horizons
        ),
        settings.horizons,
    )
    return report.read()


def backtest_by_month_and_channel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute classification metrics and MAE of published forecasts per order month, channel and horizon."""
    portfolio = Portfolio(spark, source, settings)
    actual_positives = "count_if(is_loss = 1)"
    predicted_positives = "count_if(predicted_class = 1)"
    true_positives = "count_if(is_loss = 1 AND predicted_class = 1)"
    return (
        explode_outcomes_by_horizon(
            with_month_and_channel(portfolio, _join_forecasts_to_risks(portfolio)),
            settings.horizons,
        )
        .groupBy("order_month", "channel", "horizon")
        .agg(
            expr("count(*) AS row_count"),
            expr(f"{actual_positives} AS actual_losses"),
            expr(f"{predicted_positives} AS predicted_losses"),
            expr(f"{true_positives} AS caught_losses"),
            expr(
                f"coalesce(try_divide(2 * {true_positives}, {actual_positives} + {predicted_positives}), 0D) AS f1_score"
            ),
            expr("avg(abs(risk - predicted_amount)) AS mae"),
        )
    )


def refusal_cutoff_curve(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each predicted-amount cutoff, compute the losses avoided and gains forgone by refusing orders at or below it."""
    aggregations = {
        "refused": "count(*)",
        "refused_losses": "count_if(risk_cents < 0)",
        "loss_avoided": exact_sum_sql("greatest(-risk_cents, 0)"),
        "gain_forgone": exact_sum_sql("greatest(risk_cents, 0)"),
    }
    totals_by_cutoff = (
        build_forecast_outcomes(Portfolio(spark, source, settings))
        .groupBy("horizon", expr("predicted_amount + 0D AS cutoff"))
        .agg(*(expr(f"{agg_sql} AS {name}") for name, agg_sql in aggregations.items()))
    )
    curve = running_totals(totals_by_cutoff, ["horizon"], "cutoff", list(aggregations))
    return curve.withColumns(
        {name: cents_to_decimal(col(name)) for name in ("loss_avoided", "gain_forgone")}
    )


def build_forecast_outcomes(portfolio: Portfolio, reused: bool = False) -> DataFrame:
    """Return the outcomes of all published forecasts. If ``reused``, materialize the joins so they run only once."""
    joined_df = _join_forecasts_to_risks(portfolio)
    if reused:
        joined_df = materialize(joined_df.select("classes", "amounts", "risks"))
    return explode_outcomes_by_horizon(joined_df, portfolio.horizons)


def _join_forecasts_to_risks(portfolio: Portfolio) -> DataFrame:
    risks, hot_keys = run_concurrently(
        portfolio.spark,
        [
            lambda: portfolio.account_risk,
            lambda: find_hot_keys(portfolio.uploads, ["account_id"]),
        ],
    )
    return attach_actual_risks(
        first_uploads(portfolio.uploads), risks, portfolio.horizons, hot_keys
    )
