"""Test histogram subtraction: below the root, a pass aggregates only the smaller sibling. All data is synthetic."""

from __future__ import annotations

from dataclasses import replace

from ledgercast.models import boosting, passes
from tests.test_boosting import (
    FEATURES,
    MODEL_SIZE,
    train_classifier_and_regressor,
    make_synthetic_orders,
)


def test_histogram_subtraction_builds_same_trees_from_at_most_half_the_rows(
    spark, monkeypatch
):
    size = replace(MODEL_SIZE, trees=2, min_leaf_rows=60)
    orders = make_synthetic_orders(spark, 1_500, 1_000)
    row_counts = []
    expected_trees = [
        model.to_table(FEATURES)
        for model in train_classifier_and_regressor(orders, size)
    ]

    def run_pass_spy(blocks, steps):
        for step in steps.values():
            rows_per_node = dict(step.tree.nodes[["node", "row_count"]].tolist())
            row_counts.append(
                sum(rows_per_node[node] for node in step.summed if node > 1)
            )
        return passes.run_pass(blocks, steps)

    monkeypatch.setattr(boosting, "MAX_GATHERED_ROWS", 0)
    monkeypatch.setattr(boosting, "run_pass", run_pass_spy)
    assert [
        model.to_table(FEATURES)
        for model in train_classifier_and_regressor(orders, size)
    ] == expected_trees
    assert 0 < max(row_counts) <= 750
