"""Test learning curves against truncated models that are scored individually. All data is synthetic."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from ledgercast.models.curves import compute_learning_curves
from ledgercast.models.scoring import ModelGroup
from tests.test_boosting import (
    FEATURES,
    MODEL_SIZE,
    train_classifier_and_regressor,
    make_synthetic_orders,
)


@pytest.fixture(scope="module")
def orders(spark):
    return make_synthetic_orders(spark, 900, 12).selectExpr(
        "*", "order_id % 3 = 0 AS is_test", "7 AS horizon"
    )


@pytest.fixture(scope="module")
def models(orders) -> dict[str, ModelGroup]:
    fitted = zip(
        ("is_loss", "target"),
        train_classifier_and_regressor(orders.where("NOT is_test"), MODEL_SIZE),
    )
    return {
        label: ModelGroup(("horizon",), tuple(FEATURES), {(7,): model})
        for label, model in fitted
    }


def reference_loss_and_quality(model, pdf, label: str) -> tuple[float, float]:
    scores = model.scores(pdf[FEATURES].to_numpy().T)
    labels = pdf[label].to_numpy()
    if not model.classifies:
        mse = np.mean((scores - labels) ** 2)
        return mse / 2, 1 - mse / labels.var()
    probabilities = 1 / (1 + np.exp(-scores))
    pos_probs = probabilities[labels == 1]
    neg_probs = probabilities[labels == 0]
    return (
        -(np.log(pos_probs).mean() + np.log(1 - neg_probs).mean()) / 2,
        ((pos_probs > 0.5).mean() + (neg_probs <= 0.5).mean()) / 2,
    )


@pytest.mark.parametrize("label", ["is_loss", "target"])
def test_curve_points_match_truncated_models(orders, models, label):
    curve = (
        compute_learning_curves(orders, models[label], label).orderBy("trees").collect()
    )
    model = models[label].models[7,]
    orders_pdf = orders.toPandas()
    assert [point[:4] for point in curve] == [
        (7, num_trees, 600, 300) for num_trees in range(MODEL_SIZE.trees + 1)
    ]
    for point in curve:
        truncated = replace(model, trees=model.trees[: point.trees])
        train_loss, _ = reference_loss_and_quality(
            truncated, orders_pdf[~orders_pdf.is_test], label
        )
        expected = (
            train_loss,
            *reference_loss_and_quality(
                truncated, orders_pdf[orders_pdf.is_test], label
            ),
        )
        assert (point.train_loss, point.test_loss, point.test_quality) == pytest.approx(
            expected
        )
    assert [point for point in curve if point.is_best] == [
        min(curve, key=lambda point: point.test_loss)
    ]


def test_degenerate_evaluation_data_yields_no_quality_metric(orders, models):
    def collect_quality_and_best_flags(df, label: str) -> set:
        points = compute_learning_curves(df, models[label], label).collect()
        return {(point.test_quality, point.is_best) for point in points}

    without_target = orders.drop("target")
    assert collect_quality_and_best_flags(orders.where("NOT is_test"), "target") == {
        (None, False)
    }
    assert collect_quality_and_best_flags(orders.where("is_loss = 1"), "is_loss") == {
        (None, False),
        (None, True),
    }
    assert collect_quality_and_best_flags(
        without_target.selectExpr("*", "0.1D AS target"), "target"
    ) == {(None, False), (None, True)}
    assert (
        collect_quality_and_best_flags(
            without_target.selectExpr("*", "CAST(NULL AS DOUBLE) AS target"), "target"
        )
        == set()
    )
    assert (
        collect_quality_and_best_flags(
            orders.drop("horizon").selectExpr("*", "8 AS horizon"), "target"
        )
        == set()
    )
