"""Check that models are unaffected by label updates, replaced atomically and independent of partitioning."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest

from ledgercast import DateWindow, ModelSize, Settings
from ledgercast.models import boosting, scoring
from ledgercast.models import training as fitting
from ledgercast.models.importance import permutation_importance
from ledgercast.plans import training
from ledgercast.plans.labelling import LabelledPortfolio
from ledgercast.runtime.scratch import materialize
from tests.support import get_data_dir, options, rows

EXTENDED_WINDOW = DateWindow(date(2021, 3, 1), date(2023, 6, 30))


def to_sorted_pandas(df, *sort_columns: str) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(list(sort_columns or ["order_id"]), ignore_index=True)
    )


def balanced_recall(outcomes: pd.DataFrame) -> float:
    return (
        (outcomes.predicted_class == (outcomes.risk < 0))
        .groupby(outcomes.risk < 0)
        .mean()
        .mean()
    )


def scores(spark, source: str, settings: Settings):
    portfolio = LabelledPortfolio(spark, source, settings)
    model = training.load_or_train_model(portfolio)
    forecasts_df = model.forecast(
        portfolio.forecast_orders, training.load_model_encoder(portfolio)
    )
    return rows(forecasts_df.drop("branch", "log_amount"))


def test_models_and_importances_are_independent_of_partitioning(spark, monkeypatch):
    features = ["a", "b", "c"]
    settings = Settings(
        horizons=1, regressor=ModelSize(3, 4), classifier=ModelSize(3, 4)
    )
    random_exprs = [
        f"pmod(xxhash64('{name}', id), 100003) / 100003 AS {name}"
        for name in [*features, "noise"]
    ]
    results = []
    for partitions, importance_partitions in ((2, 4), (8, 2_000)):
        monkeypatch.setattr(boosting, "MIN_ROWS_PER_TASK", 30_000 // partitions)
        df = (
            spark.range(30_000)
            .repartition(partitions, "id")
            .selectExpr("CAST(id AS STRING) AS order_id", *random_exprs)
        )
        labelled_df = df.selectExpr(
            "*", "1 AS horizon", "'POS' AS sign", "a * b + c / 2 + noise AS target"
        )
        with options(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
            matrix = materialize(
                labelled_df.selectExpr("*", "CAST(target > 1.2 AS INT) AS is_loss")
            )
            problem_builders = (fitting.classifier_problem, fitting.regressor_problem)
            classifiers, regressors = boosting.fit_boosted_trees(
                [build(matrix, features, settings) for build in problem_builders], 1
            )
            amounts_df = regressors.predict(matrix, "amount")
        with options(
            spark, {"spark.sql.shuffle.partitions": str(importance_partitions)}
        ):
            holdout_df = matrix.where("noise < 0.05 OR noise > 0.95")
            importances = to_sorted_pandas(
                permutation_importance(holdout_df, classifiers, 1), "feature"
            )
        results.append(
            (
                to_sorted_pandas(scoring.predict_classes(amounts_df, classifiers)),
                importances,
            )
        )
    for first, second in zip(*results, strict=True):
        pd.testing.assert_frame_equal(first, second, rtol=0, atol=1e-9)
    assert results[0][1].changed_share.min() > 0.05


def test_training_job_metrics_match_numpy(spark, tmp_path, monkeypatch):
    settings = Settings(output_dir=str(tmp_path))
    trained = []
    original_train = training.train
    monkeypatch.setattr(
        training,
        "train",
        lambda *args: trained.append(original_train(*args)) or trained[0],
    )
    reports = to_sorted_pandas(
        training.train_models_job(spark, get_data_dir("sf0.1"), settings), "horizon"
    )
    assert len(reports) == 451 and reports.value.notna().all()
    reported_metrics = (
        reports.query("report == 'Regressors'").set_index(["metric", "horizon"]).value
    )
    groups = to_sorted_pandas(
        trained[0]["regressors"].predictions.where("is_test")
    ).groupby(["horizon", "sign"])
    assert len(groups) == 22
    for (horizon, sign), group in groups:
        abs_errors = (group.target - group.prediction).abs()
        mse = (abs_errors**2).mean()
        expected_metrics = {
            "MAE": abs_errors.mean(),
            "MDE": abs_errors.median(),
            "MSE": mse,
            "RMS": mse**0.5,
        }
        for metric, value in (
            expected_metrics | {"R2S": 1 - mse / np.var(group.target)}
        ).items():
            assert reported_metrics[f"{metric}_{sign}", horizon] == round(value, 2)
        assert mse < np.var(group.target)
