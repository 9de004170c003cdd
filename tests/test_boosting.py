"""Test gradient boosting against a NumPy reference, across partitionings, and on degenerate groups. All data is synthetic."""

from __future__ import annotations

from dataclasses import replace
from uuid import uuid4

import numpy as np
import pandas as pd
import pytest

from ledgercast import ModelSize, Settings
from ledgercast.models import boosting, passes
from ledgercast.models.boosting import TrainingSpec, fit_boosted_trees
from ledgercast.models.training import classifier_problem, regressor_problem
from ledgercast.models.trees import BoostedTrees
from ledgercast.runtime.scratch import materialize
from tests.support import frame, options, rows

FEATURES = ["a", "b", "c"]
MODEL_SIZE = ModelSize(trees=3, depth=4, min_leaf_rows=5, min_leaf_share=0)


def make_synthetic_orders(spark, num_rows: int, values: int, num_partitions: int = 3):
    feature_exprs = [
        f"pmod(xxhash64('{name}', id), {values}) / {values} AS {name}"
        for name in FEATURES
    ]
    noise = "pmod(xxhash64('noise', id), 100003) / 100003"
    orders = (
        spark.range(num_rows)
        .repartition(num_partitions, "id")
        .selectExpr("id AS order_id", *feature_exprs, f"{noise} AS noise")
    )
    return orders.selectExpr(
        "*", "a * b - c / 2 + noise AS target", "CAST(target > 0.8 AS INT) AS is_loss"
    )


def train_classifier_and_regressor(orders, size: ModelSize) -> list[BoostedTrees]:
    specs = [
        TrainingSpec(orders, (), [()], FEATURES, label, label == "is_loss", size)
        for label in ("is_loss", "target")
    ]
    return [group.models[()] for group in fit_boosted_trees(specs, seed=1)]


def reference_boosting(
    feature_matrix: np.ndarray, labels: np.ndarray, is_classifier: bool, size: ModelSize
) -> pd.DataFrame:
    """Fit boosted trees by exhaustive split search with unquantized gradients and hessians, and return their nodes."""
    weights = (
        np.where(labels == 1, (labels == 0).sum() / (labels == 1).sum(), 1)
        if is_classifier
        else 1
    )
    scores = np.full(len(labels), 0.0 if is_classifier else labels.mean())
    nodes = []

    def node_score(mask: np.ndarray) -> float:
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + size.l2)

    def grow_node(node: int, mask: np.ndarray) -> None:
        best_gain, best_split = 0, None
        for name, values in (
            zip(FEATURES, feature_matrix) if node < 2 ** size.depth else ()
        ):
            for threshold in (np.unique(values)[1:] + np.unique(values)[:-1]) / 2:
                left = mask & (values < threshold)
                right = mask & (values >= threshold)
                if min(left.sum(), right.sum()) >= size.min_leaf_rows:
                    if (
                        gain := node_score(left) + node_score(right) - node_score(mask)
                    ) > best_gain + 1e-9:
                        best_gain = gain
                        best_split = (
                            {"feature": name, "threshold": threshold, "gain": gain},
                            left,
                            right,
                        )
        sums = {
            "row_count": mask.sum(),
            "gradient": gradients[mask].sum(),
            "hessian": hessians[mask].sum(),
        }
        if best_gain >= size.min_gain:
            nodes.append({"tree": tree, "node": node, **sums, **best_split[0]})
            grow_node(2 * node, best_split[1])
            grow_node(2 * node + 1, best_split[2])
        else:
            leaf_value = (
                -size.learning_rate * sums["gradient"] / (sums["hessian"] + size.l2)
            )
            nodes.append(
                {
                    "tree": tree,
                    "node": node,
                    **sums,
                    "feature": None,
                    "leaf_value": leaf_value,
                }
            )
            scores[mask] += leaf_value

    for tree in range(1, size.trees + 1):
        probabilities = 1 / (1 + np.exp(-scores))
        gradients = weights * ((probabilities if is_classifier else scores) - labels)
        hessians = (
            weights * probabilities * (1 - probabilities)
            if is_classifier
            else np.ones(len(labels))
        )
        grow_node(1, np.ones(len(labels), bool))
    return pd.DataFrame(nodes).sort_values(["tree", "node"], ignore_index=True)


@pytest.mark.parametrize(
    "size", [MODEL_SIZE, replace(MODEL_SIZE, learning_rate=0.7, l2=20, min_gain=0.05)]
)
def test_nodes_match_reference_implementation(spark, size):
    orders = make_synthetic_orders(spark, 900, values=12)
    orders_pdf = orders.toPandas()
    for model, label in zip(
        train_classifier_and_regressor(orders, size), ("is_loss", "target"), strict=True
    ):
        expected = reference_boosting(
            orders_pdf[FEATURES].to_numpy().T,
            orders_pdf[label].to_numpy(),
            model.classifies,
            size,
        )
        actual = model.to_table(FEATURES).to_pandas()
        pd.testing.assert_frame_equal(
            actual[expected.columns], expected, check_dtype=False, rtol=0, atol=2e-4
        )
        assert model.base_score == pytest.approx(
            0 if model.classifies else orders_pdf.target.mean(), abs=1e-7
        )
        assert 3 * 7 < len(actual) < 3 * 31


def test_trees_are_invariant_to_partitioning_growth_strategy_and_cache_eviction(
    spark, monkeypatch
):
    expected = [
        model.to_table(FEATURES)
        for model in train_classifier_and_regressor(
            make_synthetic_orders(spark, 6_000, 100_003, 1), MODEL_SIZE
        )
    ]

    def evict_cache_and_run_pass(blocks, steps):
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark._jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        return passes.run_pass(blocks, steps)

    limits = {
        "MIN_ROWS_PER_TASK": 100,
        "MAX_GATHERED_ROWS": 700,
        "MAX_OPEN_NODES": 4,
        "TREES_PER_REWRITE": 2,
    }
    for name, value in (limits | {"run_pass": evict_cache_and_run_pass}).items():
        monkeypatch.setattr(boosting, name, value)
    monkeypatch.setattr(passes, "MERGE_FAN_IN", 3)
    monkeypatch.setattr(passes, "BUFFER_BYTES", 0)
    assert [
        model.to_table(FEATURES)
        for model in train_classifier_and_regressor(
            make_synthetic_orders(spark, 6_000, 100_003, 3), MODEL_SIZE
        )
    ] == expected


def test_job_count_is_independent_of_horizon_count(spark):
    def count_jobs(horizons: int) -> int:
        settings = Settings(
            horizons=horizons, classifier=MODEL_SIZE, regressor=MODEL_SIZE
        )
        group_exprs = [
            f"explode(sequence(1, {horizons})) AS horizon",
            "IF(order_id % 2 = 0, 'POS', 'NEG') AS sign",
        ]
        orders = materialize(
            make_synthetic_orders(spark, 600, 12).selectExpr("*", *group_exprs)
        )
        job_group = uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        fitted = fit_boosted_trees(
            [
                build_spec(orders, FEATURES, settings)
                for build_spec in (classifier_problem, regressor_problem)
            ],
            1,
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert [
            len(model.trees)
            for model_group in fitted
            for model in model_group.models.values()
        ] == [3] * 3 * horizons
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    with options(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert 0 < count_jobs(11) == count_jobs(2)


def test_early_stopping_truncates_to_best_iteration(spark):
    orders = make_synthetic_orders(spark, 1_500, 1_000).selectExpr(
        "*", "pmod(xxhash64('validation:1', order_id), 100) < 30 AS aside"
    )
    size = replace(
        MODEL_SIZE,
        trees=12,
        depth=8,
        learning_rate=0.4,
        min_gain=0,
        validation_percent=30,
        patience=3,
    )
    specs = [
        TrainingSpec(orders, (), [()], FEATURES, "target", False, model_size)
        for model_size in (size, replace(size, patience=99))
    ]
    early_stopped, full_model = (
        group.models[()] for group in fit_boosted_trees(specs, seed=1)
    )
    validation_pdf = orders.where("aside").toPandas()
    errors = [
        (
            (
                replace(full_model, trees=full_model.trees[:num_trees]).scores(
                    validation_pdf[FEATURES].to_numpy().T
                )
                - validation_pdf.target
            )
            ** 2
        ).sum()
        for num_trees in range(13)
    ]
    assert (
        1 < len(early_stopped.trees) == np.argmin(errors) < 9
        and len(full_model.trees) == 12
    )
    assert early_stopped.trees[0].nodes["row_count"][0] == 1_500 - len(validation_pdf)


def test_groups_with_one_class_no_rows_or_no_usable_feature_get_constant_models(spark):
    data = [
        (1, 1, None, 1),
        (2, 1, float("nan"), 1),
        (3, 2, float("inf"), 0),
        (4, 2, 0.5, None),
        (5, 9, 0.5, 1),
    ]
    orders = frame(spark, "order_id int, horizon int, a double, label int", data)
    groups = [(1,), (2,), (3,)]
    size = replace(MODEL_SIZE, trees=2, validation_percent=50)
    specs = [
        TrainingSpec(
            orders, ("horizon",), groups, features, "label", bool(features), size
        )
        for features in (["a"], [])
    ]
    for model_group in fit_boosted_trees(specs, seed=1):
        predictions = rows(model_group.predict(orders, "found"), "order_id", "found")
        assert dict(predictions.keys()) == {1: 1, 2: 1, 3: 0, 4: 0, 5: None}
        assert [len(model.trees) for model in model_group.models.values()] == [2, 2, 0]
