"""The training job and its three stages: classifier training, regressor training and end-to-end evaluation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial
from itertools import product
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgercast.functions.horizons import (
    horizon_element,
    pack_horizons,
    explode_horizons,
)
from ledgercast.functions.keys import quoted
from ledgercast.models.boosting import fit_boosted_trees
from ledgercast.models.packed_rows import (
    PackedRows,
    pack_classifier_rows,
    pack_regressor_rows,
)
from ledgercast.models.scoring import ModelGroup, TwoStageModel
from ledgercast.models.store import CLASSIFIERS, REGRESSORS, ROLES
from ledgercast.models.training import classifier_problem, regressor_problem
from ledgercast.operators import labels, metrics
from ledgercast.operators.encoding import Encoder
from ledgercast.operators.joins import broadcast_if_small
from ledgercast.operators.labels import REGRESSOR_GROUP, TARGET
from ledgercast.operators.relational import union_all
from ledgercast.operators.sampling import SampleCutoffs, draw_holdout, draw_sample
from ledgercast.plans.labelling import LabelledPortfolio
from ledgercast.plans.portfolio import Portfolio
from ledgercast.runtime.scratch import materialize
from ledgercast.runtime.session import run_concurrently
from ledgercast.settings import DEFAULT_SETTINGS, ModelSize, Settings
from ledgercast.sources.inputs import Source
from ledgercast.sources.tables import Table
from ledgercast.sources.versions import StaleOutputError

CLASSIFIER_REPORT, REGRESSOR_REPORT, SYSTEM_REPORT = REPORTS = (
    "Classifiers",
    "Regressors",
    "Complete_System",
)


class TrainingResult(NamedTuple):
    """Newly fitted models and their predictions for the training and holdout rows."""

    models: ModelGroup
    predictions: DataFrame


class RegressorOrders(NamedTuple):
    """The regressors' input orders, with the scalers and holdout cutoffs for each horizon and sign."""

    pool: DataFrame
    scalers: DataFrame
    holdout: SampleCutoffs


def train_models_job(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the full training job: fit and save all models and scalers, and write three evaluation reports.

    Returns the reports as read back from their files, one row per report, metric and horizon.
    """
    portfolio = LabelledPortfolio(spark, source, settings)
    train_all(portfolio)
    evaluate_and_release(portfolio)
    reports = union_all(
        portfolio.outputs.report(name).read().withColumn("report", lit(name))
        for name in REPORTS
    )
    exploded_df = explode_horizons(
        reports.withColumn("cells", pack_horizons(settings.horizons)), settings.horizons
    )
    return exploded_df.select(
        "report", "metric", "horizon", horizon_element("cells").alias("value")
    )


def train_models_on_samples(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the training job on fixed-size samples, so that fitting time is independent of data volume."""
    return train_models_job(spark, source, replace(settings, train_on_samples=True))


def train_loss_classifiers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train and save one class-weighted loss classifier per horizon, and return predictions for all its orders.

    The encodings include the holdout orders (target leakage), so holdout metrics are optimistic.
    """
    portfolio = LabelledPortfolio(spark, source, settings)
    predictions = train(portfolio, [CLASSIFIERS])[CLASSIFIERS].predictions
    release(portfolio, [CLASSIFIERS])
    class_weights = broadcast_if_small(
        labels.compute_class_balance(predictions.where("NOT is_test"), ["horizon"])
    )
    return predictions.join(class_weights, "horizon", "left").selectExpr(
        "order_id",
        "horizon",
        "is_loss",
        "is_test",
        "coalesce(loss_weight, 1D) AS loss_weight",
        "predicted_class",
    )


def train_amount_regressors(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train and save a gain and a loss regressor per horizon, and return predictions in scaled log units."""
    portfolio = LabelledPortfolio(spark, source, settings)
    predictions = train(portfolio, [REGRESSORS])[REGRESSORS].predictions
    release(portfolio, [REGRESSORS])
    return predictions.select(
        "order_id", *REGRESSOR_GROUP, TARGET, "is_test", "prediction"
    )


def evaluate_two_stage_system(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score the classifiers' orders with the stored models, and write the report for the holdout set."""
    return evaluate_system(LabelledPortfolio(spark, source, settings))


def train_all(portfolio: Portfolio) -> TwoStageModel:
    """Train, save and return the classifiers and regressors without releasing them."""
    classifiers, regressors = train(portfolio, ROLES).values()
    return TwoStageModel(
        classifiers.models, regressors.models, portfolio.model_store.scalers.read()
    )


def evaluate_and_release(portfolio: Portfolio, **metadata: Any) -> int:
    """Reload the latest models and write their end-to-end report before releasing them."""
    evaluate_system(
        portfolio, held_out_only=True, versions=portfolio.model_store.newest()
    )
    return release(portfolio, [CLASSIFIERS, REGRESSORS], **metadata)


def release(portfolio: Portfolio, roles: Sequence[str], **metadata: Any) -> int:
    """Release the latest models for the given roles, recording the settings and report versions."""
    store = portfolio.model_store
    report_versions = {name: portfolio.outputs.report(name).version for name in REPORTS}
    return store.release(
        store.newest(roles),
        settings=portfolio.settings.to_dict(),
        reports=report_versions,
        **metadata,
    )


def load_or_train_model(portfolio: Portfolio) -> TwoStageModel:
    """Load the released models and scalers from storage, first training any role that is missing."""
    if missing_roles := [
        role for role in ROLES if role not in portfolio.model_store.in_use()
    ]:
        train(portfolio, missing_roles)
        release(portfolio, missing_roles)
    return portfolio.model_store.load(portfolio.horizons)


def load_or_train_classifiers(portfolio: Portfolio) -> ModelGroup:
    """Return the released classifiers, training them if they are missing."""
    store = portfolio.model_store
    if CLASSIFIERS not in store.in_use():
        result = train(portfolio, [CLASSIFIERS])[CLASSIFIERS]
        release(portfolio, [CLASSIFIERS])
        return result.models
    return store.classifiers.load(
        product(range(1, portfolio.horizons + 1)), store.in_use()[CLASSIFIERS]
    )


def load_model_encoder(
    portfolio: Portfolio, versions: Mapping[str, int] | None = None
) -> Encoder:
    """Load the encodings that the released models were trained on, regardless of later labelling runs."""
    encoder = portfolio.model_store.encoder(versions)
    if encoder.horizons != portfolio.horizons:
        raise StaleOutputError(
            f"The stored models have {encoder.horizons} horizons; run the training job again"
        )
    return encoder


def split_classifier_orders(portfolio: Portfolio) -> DataFrame:
    """Sample the classifiers' orders if configured, drop outliers, and flag the holdout set with ``is_test``."""
    settings = portfolio.settings
    pool = portfolio.pool
    if settings.train_on_samples:
        flagged_df = draw_sample(pool, settings.classifier_sample, settings.seed).mark(
            pool, "sampled"
        )
        pool = materialize(flagged_df.where("sampled").drop("sampled"))
    inliers_df = labels.drop_outliers(pool, settings.horizons, settings.outlier_bound)
    return draw_holdout(inliers_df, settings.holdout_percent, settings.seed).mark(
        inliers_df, "is_test"
    )


def load_classifier_orders(
    portfolio: Portfolio, versions: Mapping[str, int] | None = None
) -> DataFrame:
    """Load the snapshot of the orders and holdout split used to train the stored classifiers."""
    store = portfolio.model_store
    metadata = store.classifiers.record((versions or store.in_use())[CLASSIFIERS])
    return _get_classifier_orders_table(portfolio).read(metadata["orders_version"])


def build_classifier_matrix(
    encoder: Encoder, features: Sequence[str], orders: DataFrame
) -> DataFrame:
    """Build the label, holdout flag and loss-rate features for each order and horizon."""
    rows = labels.build_classifier_rows(orders, encoder, features)
    return rows.select(
        "order_id", "horizon", "is_loss", "is_test", *map(quoted, features)
    )


def prepare_classifier_training_rows(
    portfolio: Portfolio, orders: DataFrame, horizon: int | None = None
) -> DataFrame:
    """Return the classifier feature matrix of the split orders for one ``horizon``, or for all by default."""
    return _filter_to_horizon(
        build_classifier_matrix(portfolio.encoder, portfolio.selected_features, orders),
        horizon,
    )


def prepare_regressor_training_rows(
    portfolio: Portfolio,
    save_scalers: Callable[[DataFrame], DataFrame],
    horizon: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the scaled, split rows for one ``horizon`` or all, and all scalers as written by ``save_scalers``."""
    orders = split_regressor_orders(portfolio, save_scalers)
    rows = build_regressor_matrix(
        portfolio.encoder, portfolio.selected_features, orders
    )
    return _filter_to_horizon(rows, horizon), orders.scalers


def split_regressor_orders(
    portfolio: Portfolio, save_scalers: Callable[[DataFrame], DataFrame]
) -> RegressorOrders:
    """Sample the pool if configured, fit the scalers, write them with ``save_scalers``, and draw the holdout sets."""
    settings, pool = portfolio.settings, portfolio.pool
    encoder = portfolio.encoder
    features = portfolio.selected_features
    if settings.train_on_samples:
        pool = materialize(
            labels.build_signed_sample_pool(
                pool, settings.horizons, settings.regressor_sample, settings.seed
            )
        )

    def fit_scalers() -> DataFrame:
        return save_scalers(
            labels.fit_regressor_scalers(pool, settings.horizons, encoder, features)
        )

    def compute_holdout_cutoffs() -> SampleCutoffs:
        labels_df = labels.explode_labels_by_horizon(pool, settings.horizons)
        return draw_holdout(
            labels_df, settings.holdout_percent, settings.seed, REGRESSOR_GROUP
        )

    return RegressorOrders(
        pool, *run_concurrently(portfolio.spark, [fit_scalers, compute_holdout_cutoffs])
    )


def build_regressor_matrix(
    encoder: Encoder, features: Sequence[str], orders: RegressorOrders
) -> DataFrame:
    """Build the scaled target, holdout flag and scaled mean-risk features of the orders, by horizon and sign."""
    split_df = orders.holdout.mark(
        labels.build_regressor_rows(orders.pool, encoder, features, orders.scalers),
        "is_test",
    )
    return split_df.select(
        "order_id", *REGRESSOR_GROUP, TARGET, "is_test", *map(quoted, features)
    )


def made_with(portfolio: Portfolio, size: ModelSize) -> dict[str, Any]:
    """Return the training metadata saved with every model group."""
    return {
        "size": asdict(size),
        "encodings_version": portfolio.encoder.version,
        "oversized_features": portfolio.oversized_features,
    }


def train(
    portfolio: Portfolio, roles: Sequence[str], reports: bool = True
) -> dict[str, TrainingResult]:
    """Fit the given roles' models in shared passes over the data, and save them with scalers and holdout reports."""
    portfolio.prepare_training()
    spark = portfolio.spark
    settings = portfolio.settings
    store = portfolio.model_store
    orders_table = _get_classifier_orders_table(portfolio)
    features = portfolio.selected_features
    encoding_args = portfolio.encoder, features
    row_builders = {
        CLASSIFIERS: lambda: pack_classifier_rows(
            orders_table.replace(split_classifier_orders(portfolio)), *encoding_args
        ),
        REGRESSORS: lambda: pack_regressor_rows(
            *split_regressor_orders(portfolio, store.scalers.replace), *encoding_args
        ),
    }
    problem_builders = {CLASSIFIERS: classifier_problem, REGRESSORS: regressor_problem}
    rows = dict(
        zip(
            roles,
            run_concurrently(spark, [row_builders[role] for role in roles]),
            strict=True,
        )
    )
    model_groups = fit_boosted_trees(
        [
            problem_builders[role](rows[role].only(is_test=False), features, settings)
            for role in roles
        ],
        settings.seed,
    )

    results, tasks = {}, []
    for role, models in zip(roles, model_groups, strict=True):
        results[role] = TrainingResult(
            models, _build_predictions(role, models, rows[role], ["order_id"])
        )
        if role == CLASSIFIERS:
            metadata = made_with(portfolio, settings.classifier) | {
                "orders_version": orders_table.version
            }
        else:
            metadata = made_with(portfolio, settings.regressor) | {
                "scalers_version": store.scalers.version
            }
        tasks.append(partial(getattr(store, role).save, models, **metadata))
        if reports:
            held_out = _build_predictions(role, models, rows[role].only(is_test=True))
            tasks.append(partial(_write_report, portfolio, role, held_out))
    run_concurrently(spark, tasks)
    return results


def evaluate_system(
    portfolio: Portfolio,
    held_out_only: bool = False,
    versions: Mapping[str, int] | None = None,
) -> DataFrame:
    """Score the classifiers' orders with models reloaded from storage, and write the end-to-end report."""
    model = (
        portfolio.model_store.load(portfolio.horizons, versions)
        if versions
        else load_or_train_model(portfolio)
    )
    orders = load_classifier_orders(portfolio, versions)
    if held_out_only:
        orders = orders.where("is_test")
    outcomes = materialize(
        predict_outcomes(
            model, load_model_encoder(portfolio, versions), orders, ["is_test"]
        )
    )
    report = metrics.build_system_report(outcomes.where("is_test"), portfolio.horizons)
    portfolio.outputs.report(SYSTEM_REPORT).write(report, portfolio.horizons)
    return outcomes


def predict_outcomes(
    model: TwoStageModel, encoder: Encoder, orders: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return the actual risk and the predicted class and amount for each labelled order and horizon."""
    scores = model.score(
        orders, encoder, keep=["order_id", *keep, "risks", "horizon_index"]
    )
    return labels.with_labels(scores).select(
        "order_id",
        "horizon",
        "risk",
        "is_loss",
        *keep,
        "predicted_class",
        "predicted_amount",
    )


def _filter_to_horizon(rows: DataFrame, horizon: int | None) -> DataFrame:
    """Filter to ``horizon`` if given. Not materialized: re-exploding stored orders is cheaper than writing the result."""
    return rows.where(f"horizon = {horizon:d}") if horizon else rows


def _build_predictions(
    role: str, models: ModelGroup, rows: PackedRows, keep: Sequence[str] = ()
) -> DataFrame:
    predictions = models.predict_packed(rows, keep)
    if role == REGRESSORS:
        return predictions.withColumnRenamed("label", TARGET)
    return predictions.selectExpr(
        *keep,
        "horizon",
        "CAST(label AS INT) AS is_loss",
        "is_test",
        "CAST(prediction AS INT) AS predicted_class",
    )


def _write_report(portfolio: Portfolio, role: str, held_out: DataFrame) -> None:
    if role == CLASSIFIERS:
        name = CLASSIFIER_REPORT
        report = metrics.build_classifier_report(held_out, portfolio.horizons)
    else:
        predictions = materialize(
            held_out.select(*REGRESSOR_GROUP, TARGET, "prediction")
        )
        name = REGRESSOR_REPORT
        report = metrics.build_regressor_report(predictions, portfolio.horizons)
    portfolio.outputs.report(name).write(report, portfolio.horizons)


def _get_classifier_orders_table(portfolio: Portfolio) -> Table:
    return portfolio.outputs.table("classifier_orders", key=["order_id"])
