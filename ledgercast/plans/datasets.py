"""Dataset preparation steps from labelled orders to model feature matrices, each exposed as its own job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from ledgercast.functions.amounts import SIGNS, from_cents
from ledgercast.functions.dates import to_day
from ledgercast.functions.horizons import (
    all_horizons,
    horizon_element,
    explode_horizons,
    unpack_horizons,
)
from ledgercast.operators import labels
from ledgercast.operators.encoding import LOSS_RATE, MEAN_RISK, encoded_columns
from ledgercast.operators.labels import REGRESSOR_GROUP, TARGET
from ledgercast.operators.sampling import draw_holdout, draw_sample
from ledgercast.operators.scaling import apply_scalers, fit_minmax_scalers
from ledgercast.plans.portfolio import Portfolio
from ledgercast.runtime.scratch import materialize
from ledgercast.settings import DEFAULT_SETTINGS, Settings
from ledgercast.sources.inputs import Source


def labelled_orders(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the training pool: each order's account risk, loss label, sign and log magnitude per horizon."""
    orders = Portfolio(spark, source, settings).labelled_orders(["recorded_at"])
    dated_orders = orders.withColumn("recorded_date", to_day("recorded_at"))
    return labels.explode_labels_by_horizon(dated_orders, settings.horizons).select(
        "order_id",
        "horizon",
        "account_id",
        "recorded_date",
        "risk",
        "is_loss",
        "sign",
        "log_magnitude",
    )


def sample_labelled_orders(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Draw and store a deterministic sample of labelled orders, shared by all horizons.

    Returns every order in the training pool with a ``sampled`` flag.
    """
    portfolio = Portfolio(spark, source, settings)
    flagged_orders = draw_sample(
        portfolio.pool, settings.classifier_sample, settings.seed
    ).mark(portfolio.pool, "sampled")
    sample = flagged_orders.where("sampled").select(
        "*", *unpack_horizons("risks", settings.horizons, convert=from_cents)
    )
    portfolio.outputs.table("order_sample", key=["order_id"]).replace(
        sample.drop("risks", "sampled")
    )
    return flagged_orders.select("order_id", "account_id", "sampled")


def balanced_signed_sample(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag equal-sized samples of profitable and loss-making orders at each horizon."""
    order_labels = Portfolio(spark, source, settings).labels
    flagged_orders = labels.mark_signed_sample(
        order_labels, settings.horizons, settings.regressor_sample, settings.seed
    )
    return flagged_orders.select("order_id", "horizon", "sign", "risk", "sampled")


def trim_outlier_orders(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag orders excluded from classifier training because their risk is null or an outlier at any horizon."""
    return _mark_outlier_orders(Portfolio(spark, source, settings)).select(
        "order_id", "max_abs_scaled", "kept"
    )


def scaled_risk_targets(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the risk of non-outlier orders as a loss label, a robust-scaled value and a min-max scaled value."""
    inliers = _mark_outlier_orders(Portfolio(spark, source, settings)).where("kept")
    targets = labels.explode_labels_by_horizon(inliers, settings.horizons).select(
        "order_id",
        "horizon",
        "risk",
        "is_loss",
        horizon_element("scaled_risks").alias("robust_risk"),
        horizon_element("scaled_risks").alias("unit_risk"),
    )
    return apply_scalers(
        targets,
        fit_minmax_scalers(targets, ["unit_risk"], ["horizon"]),
        ["unit_risk"],
        ["horizon"],
    )


def holdout_split(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag the holdout sets used in training: ``class_test`` for all classifiers, ``amount_test`` per regressor."""
    flagged_orders = _mark_outlier_orders(Portfolio(spark, source, settings))
    rows = labels.explode_labels_by_horizon(flagged_orders, settings.horizons)
    classifier_holdout = draw_holdout(
        flagged_orders, settings.holdout_percent, settings.seed, among="kept"
    )
    regressor_holdout = draw_holdout(
        rows, settings.holdout_percent, settings.seed, REGRESSOR_GROUP
    )
    split = regressor_holdout.mark(
        classifier_holdout.mark(rows, "class_test"), "amount_test"
    )
    return split.select(
        "order_id", "horizon", "sign", "kept", "class_test", "amount_test"
    )


def class_weights(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute class counts and the balancing class weight per horizon, before and after outlier removal."""
    group_cols = ["population", "horizon"]
    populations = expr("explode(array('all', 'kept'))")
    flagged_orders = _mark_outlier_orders(
        Portfolio(spark, source, settings)
    ).withColumn("population", populations)
    rows = labels.explode_labels_by_horizon(
        flagged_orders.where("population = 'all' OR kept"), settings.horizons
    )
    return (
        all_horizons(spark, settings.horizons)
        .withColumn("population", populations)
        .join(labels.compute_class_balance(rows, group_cols), group_cols, "left")
        .fillna({"order_count": 0, "loss_count": 0, "loss_weight": 1.0})
    )


def prepare_classifier_rows(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the classifier feature matrix: non-outlier orders with loss labels and categories encoded as loss rates."""
    portfolio = Portfolio(spark, source, settings)
    portfolio.prepare_training()
    inliers = labels.drop_outliers(
        portfolio.pool, settings.horizons, settings.outlier_bound
    )
    rows = labels.build_classifier_rows(
        inliers, portfolio.encoder, portfolio.selected_features
    )
    return rows.select("order_id", "horizon", "is_loss", *portfolio.feature_columns())


def fit_robust_scalers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute and store the exact median and interquartile range of every regressor feature and target."""
    portfolio = Portfolio(spark, source, settings)
    return portfolio.model_store.scalers.replace(_fit_scalers(portfolio))


def prepare_regressor_rows(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the regressor feature matrix: mean risks and log magnitudes, robust-scaled per horizon and sign."""
    portfolio = Portfolio(spark, source, settings)
    scalers = _fit_scalers(portfolio)
    rows = labels.build_regressor_rows(
        portfolio.pool, portfolio.encoder, portfolio.selected_features, scalers
    )
    return rows.select(
        "order_id", *REGRESSOR_GROUP, TARGET, *portfolio.feature_columns()
    )


def scale_forecast_features(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Scale the mean-risk features of the orders to be scored, using the stored regressor scalers for both signs."""
    portfolio = Portfolio(spark, source, settings)
    scalers = load_or_fit_scalers(portfolio)
    means = _encode_by_horizon(
        portfolio, portfolio.forecast_orders, MEAN_RISK
    ).withColumn("sign", explode(lit(list(SIGNS))))
    scaled_means = apply_scalers(
        means, scalers, portfolio.selected_features, REGRESSOR_GROUP
    )
    return scaled_means.select(
        "order_id", *REGRESSOR_GROUP, *portfolio.feature_columns()
    )


def minmax_scale_loss_rates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Min-max scale each loss-rate feature of the orders to be scored to [0, 1] per horizon."""
    portfolio = Portfolio(spark, source, settings)
    features = portfolio.selected_features
    rates = _encode_by_horizon(
        portfolio, materialize(portfolio.forecast_orders), LOSS_RATE
    )
    if features:
        rates = apply_scalers(
            rates,
            fit_minmax_scalers(rates, features, ["horizon"]),
            features,
            ["horizon"],
        )
    return rates.select("order_id", "horizon", *portfolio.feature_columns())


def load_or_fit_scalers(portfolio: Portfolio) -> DataFrame:
    """Load the stored regressor scalers, fitting and storing them first if they do not exist."""
    table = portfolio.model_store.scalers
    return table.read() if table.exists() else table.replace(_fit_scalers(portfolio))


def _fit_scalers(portfolio: Portfolio) -> DataFrame:
    portfolio.prepare_training()
    return labels.fit_regressor_scalers(
        portfolio.pool,
        portfolio.horizons,
        portfolio.encoder,
        portfolio.selected_features,
    )


def _mark_outlier_orders(portfolio: Portfolio) -> DataFrame:
    return labels.mark_outliers(
        portfolio.labels, portfolio.horizons, portfolio.settings.outlier_bound
    )


def _encode_by_horizon(
    portfolio: Portfolio, orders: DataFrame, encoding_type: str
) -> DataFrame:
    features = portfolio.selected_features
    encoded_orders = portfolio.encoder.encode(orders, features)
    return explode_horizons(encoded_orders, portfolio.horizons).withColumns(
        encoded_columns(features, encoding_type)
    )
