"""Test permutation importance with features permuted inside each task. All data is synthetic."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import SQLTransformer

from ledgercast.models.importance import permutation_importance
from ledgercast.models.scoring import ModelGroup
from ledgercast.models.trees import LEAF, NODE_DTYPE, BoostedTrees, Tree
from tests.support import get_physical_plan, rows


def test_tree_importance_matches_equivalent_transformer_without_exploding_rows(spark):
    nodes = np.zeros(3, NODE_DTYPE)
    nodes["node"], nodes["feature"], nodes["threshold"], nodes["leaf_value"] = (
        [1, 2, 3],
        [1, LEAF, LEAF],
        3,
        [0, -1, 1],
    )
    tree_model = BoostedTrees(0.0, (Tree(nodes),), True)
    sql_model = SQLTransformer(
        statement="SELECT *, IF(b >= 3, 1, 0) AS prediction FROM __THIS__"
    )
    orders = spark.range(300).selectExpr(
        "id AS order_id", "id / 3 AS a", "nullif(id % 7, 5) * 1D AS b"
    )
    holdout = orders.selectExpr(
        "*", "stack(2, 1, CAST(b > 3 AS INT), 2, 0) AS (horizon, is_loss)"
    )
    actual, expected = (
        permutation_importance(
            holdout, ModelGroup(("horizon",), ("a", "b"), {(1,): model, (2,): model}), 1
        )
        for model in (tree_model, sql_model)
    )
    assert "Generate" not in get_physical_plan(actual)
    assert rows(actual.drop("split_share")) == rows(expected.drop("split_share"))
