"""Approximate aggregations with stated error bounds, for when exact results do not justify the shuffle cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ledgercast.functions.amounts import regressor_branch
from ledgercast.operators.labels import (
    REGRESSOR_GROUP,
    TARGET,
    build_unscaled_regressor_rows,
)
from ledgercast.operators.scaling import estimate_robust_scalers
from ledgercast.operators.sketches import (
    estimate_category_growth,
    estimate_quantiles,
    estimate_trailing_distinct,
)
from ledgercast.plans.backtests import build_forecast_outcomes
from ledgercast.plans.portfolio import Portfolio
from ledgercast.settings import DEFAULT_SETTINGS, Settings
from ledgercast.sources.inputs import Source


def approx_feature_cardinalities(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each feature's cumulative cardinality by month, to identify those approaching the cardinality limit."""
    portfolio = Portfolio(spark, source, settings)
    growth = estimate_category_growth(portfolio.orders, portfolio.features)
    return growth.withColumn(
        "below_limit", col("categories_so_far") < settings.cardinality_limit
    )


def approx_robust_scalers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the regressor scalers from quantile sketches, within a rank error of 0.1%."""
    portfolio = Portfolio(spark, source, settings)
    portfolio.prepare_training()
    features = portfolio.selected_features
    rows = build_unscaled_regressor_rows(portfolio.pool, portfolio.encoder, features)
    return estimate_robust_scalers(rows, [TARGET, *features], REGRESSOR_GROUP)


def approx_error_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate p50, p90 and p99 absolute forecast error per horizon and predicted branch, within a rank error of 0.1%."""
    errors = build_forecast_outcomes(Portfolio(spark, source, settings)).select(
        "horizon",
        regressor_branch(col("predicted_class")).alias("branch"),
        expr("abs(risk - predicted_amount) AS error"),
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return estimate_quantiles(errors, ["error"], ["horizon", "branch"], quantiles).drop(
        "col_name"
    )


def approx_accounts_in_arrears(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = 90,
) -> DataFrame:
    """Estimate, per billing date, the distinct accounts billed and in arrears over a trailing window of ``days`` days."""
    lines = Portfolio(spark, source, settings).lines.where(
        "account_id IS NOT NULL AND bill_date IS NOT NULL"
    )
    count_conditions = {
        "billed_accounts": lit(True),
        "owing_accounts": expr("loss > 0"),
    }
    return estimate_trailing_distinct(
        lines, "bill_date", "account_id", count_conditions, days
    )
