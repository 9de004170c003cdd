"""Permutation feature importance for the classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    first,
    lead,
    lit,
    posexplode,
    row_number,
)

from ledgercast.functions.keys import quoted
from ledgercast.models.scoring import ModelGroup, predict_classes
from ledgercast.models.trees import BoostedTrees
from ledgercast.operators.sampling import assign_random_ranks
from ledgercast.runtime.scratch import materialize

PERMUTATION_GROUP_SIZE = 1_000

_OUTCOME_COLUMNS = ("_place", "is_loss", "_own_class", "predicted_class", "_orders")


def permutation_importance(
    holdout_df: DataFrame, classifiers: ModelGroup, seed: int
) -> DataFrame:
    """Measure how permuting each feature affects holdout predictions, per horizon.

    ``changed_share`` is the fraction of predictions that flip. ``importance`` is the drop in balanced
    recall (the mean of both classes' recalls), and is null if a class is absent. ``split_share`` is the
    gain-based importance: the feature's fraction of the total split gain on the training rows.

    Orders are ranked randomly and split into groups of ``PERMUTATION_GROUP_SIZE``. Each order takes the next order's
    values, wrapping around within its group. The last group absorbs the remainder, so no order is paired with itself.
    """
    features = list(classifiers.features)
    input_df = materialize(
        holdout_df.select("order_id", "horizon", "is_loss", *map(quoted, features))
    )
    ranked_orders = assign_random_ranks(
        input_df, "order_id", f"importance:{seed:d}", "_number"
    )
    last_group_id = max(ranked_orders.count() // PERMUTATION_GROUP_SIZE - 1, 0)
    group_id = expr(
        f"least((_number - 1) DIV {PERMUTATION_GROUP_SIZE}, {last_group_id})"
    )
    group_window = Window.partitionBy("horizon", group_id).orderBy("_number")
    original_values = array(*map(quoted, features))
    permuted_values = coalesce(
        lead(original_values).over(group_window),
        first(original_values).over(group_window),
    )
    paired = input_df.join(ranked_orders, "order_id").withColumn(
        "_borrowed", permuted_values
    )
    score_permutations = (
        _score_permutations_in_batches
        if classifiers.is_boosted and features
        else _score_permutations_as_rows
    )
    metrics_df = (
        score_permutations(paired, classifiers)
        .withColumn("feature", lit(features)[col("_place")])
        .groupBy("horizon", "feature", "_place")
        .agg(
            expr("sum(_orders) AS test_orders"),
            expr(f"{_share_sql('predicted_class != _own_class')} AS changed_share"),
            expr(f"{_balanced_recall_sql('_own_class')} AS balanced_recall"),
            expr(
                f"{_balanced_recall_sql('_own_class')} - {_balanced_recall_sql('predicted_class')} AS importance"
            ),
        )
    )
    rank_window = Window.partitionBy("horizon").orderBy(
        desc("importance"), desc("changed_share"), "_place"
    )
    return metrics_df.select(
        "horizon",
        "feature",
        row_number().over(rank_window).alias("position"),
        "importance",
        "changed_share",
        expr(f"{_gain_shares_sql(classifiers)}[horizon][_place] AS split_share"),
        "balanced_recall",
        "test_orders",
    )


def _score_permutations_in_batches(
    paired: DataFrame, classifiers: ModelGroup
) -> DataFrame:
    """Score all feature permutations with boosted trees, reading each order once and emitting only counts."""
    label = expr("CASE is_loss WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END")
    permuted_cols = (
        expr(f"CAST(_borrowed[{index}] AS DOUBLE)")
        for index in range(len(classifiers.features))
    )
    schema = ", ".join(f"{name} bigint" for name in _OUTCOME_COLUMNS)
    return classifiers.summarize(
        paired, [label, *permuted_cols], _count_outcomes, schema
    )


def _count_outcomes(
    model: BoostedTrees, matrix: np.ndarray, labels: np.ndarray, *borrowed: np.ndarray
) -> pa.RecordBatch:
    counts = np.zeros((len(borrowed), 3, 2, 2), np.int64)
    baseline_classes = model.predict(matrix).astype(int)
    for index, values in enumerate(borrowed):
        permuted_matrix = matrix.copy()
        permuted_matrix[index] = np.nan_to_num(values, posinf=0, neginf=0)
        np.add.at(
            counts[index],
            (labels, baseline_classes, model.predict(permuted_matrix).astype(int)),
            1,
        )
    return pa.record_batch(
        [*np.nonzero(counts), counts[counts > 0]], list(_OUTCOME_COLUMNS)
    )


def _score_permutations_as_rows(
    paired: DataFrame, classifiers: ModelGroup
) -> DataFrame:
    """Score permutations by exploding to one row per order and permuted feature, as a transformer requires."""
    features = list(classifiers.features)
    permuted_cols = {
        name: expr(f"IF(_place = {index}, _borrowed[{index}], {quoted(name)})")
        for index, name in enumerate(features)
    }
    baseline_df = predict_classes(paired, classifiers).withColumnRenamed(
        "predicted_class", "_own_class"
    )
    permuted_df = baseline_df.select(
        "*", posexplode(lit(features)).alias("_place", "feature")
    ).withColumns(permuted_cols)
    return (
        predict_classes(permuted_df, classifiers)
        .withColumn("_orders", lit(1))
        .select("horizon", *_OUTCOME_COLUMNS)
    )


def _share_sql(condition: str, row_filter: str = "true") -> str:
    weight = f"IF({row_filter} AND ({condition}) IS NOT NULL, _orders, NULL)"
    return f"sum({weight} * CAST({condition} AS INT)) / sum({weight})"


def _balanced_recall_sql(prediction_col: str) -> str:
    recalls = (
        _share_sql(f"{prediction_col} = {label}", f"is_loss = {label}")
        for label in (1, 0)
    )
    return f"({' + '.join(recalls)}) / 2"


def _gain_shares_sql(classifiers: ModelGroup) -> str:
    """Build a SQL map from horizon to per-feature gain shares, which are 0 except for boosted trees with a split."""
    entries = []
    num_features = len(classifiers.features)
    for (horizon,), model in classifiers.models.items():
        shares = (
            model.gain_shares(num_features).tolist()
            if isinstance(model, BoostedTrees)
            else [0.0] * num_features
        )
        entries.append(
            f"{horizon}, array({', '.join(f'{share!r}D' for share in shares)})"
        )
    return f"map({', '.join(entries)})"
