"""Test that deep trees are trained in few passes over the data. All data is synthetic."""

from __future__ import annotations

from dataclasses import replace

from ledgercast.models import boosting, passes
from tests.test_boosting import (
    FEATURES,
    MODEL_SIZE,
    train_classifier_and_regressor,
    make_synthetic_orders,
)


def test_subtree_is_built_in_one_step_when_it_saves_many_passes(spark, monkeypatch):
    size = replace(MODEL_SIZE, trees=1, depth=20, min_gain=0)
    orders = make_synthetic_orders(spark, 1_500, 1_000)
    pass_calls = []
    monkeypatch.setattr(boosting, "MAX_GATHERED_ROWS", 0)
    level_wise_trees = [
        model.to_table(FEATURES)
        for model in train_classifier_and_regressor(orders, size)
    ]
    monkeypatch.setattr(boosting, "MAX_GATHERED_ROWS", 100)
    monkeypatch.setattr(
        boosting,
        "run_pass",
        lambda *args: pass_calls.append(args) or passes.run_pass(*args),
    )
    assert [
        model.to_table(FEATURES)
        for model in train_classifier_and_regressor(orders, size)
    ] == level_wise_trees
    assert len(pass_calls) == 2
