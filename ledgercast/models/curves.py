"""Learning curves: each model's train and test metrics after every boosting iteration.

Each row is scored by its model's trees once. Tasks emit only a few partial sums per tree, so neither the
rows nor their scores are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, row_number

from ledgercast.models.scoring import ModelGroup
from ledgercast.models.trees import BoostedTrees

# Label variance below this threshold is rounding error, so the labels are treated as constant.
MIN_VARIANCE = 1e-12

_GROUP_KEY_SCHEMA = "trees int, is_test boolean, is_loss boolean"
_SUM_COLUMNS = ("row_count", "loss", "hits", "labels", "squares")


def compute_learning_curves(
    df: DataFrame, models: ModelGroup, label_col: str
) -> DataFrame:
    """Return train and test metrics, split by ``is_test``, per model and number of ``trees`` starting from 0.

    Losses match the training objective: half the mean squared error, or logistic loss with balanced class
    weights. ``test_quality`` is R-squared for a regressor and balanced recall for a classifier; it is null if the
    test labels are constant. ``is_best`` marks the smallest tree count with the lowest ``test_loss``, and is always
    false for a model with no test rows. Rows with no label or model are dropped, and a model with no rows has no curve.
    """
    labeled_df = df.where(f"{label_col} IS NOT NULL")
    columns = [expr(f"CAST({label_col} AS DOUBLE)"), expr("is_test IS TRUE")]
    schema = ", ".join(
        [_GROUP_KEY_SCHEMA, *(f"{name} double" for name in _SUM_COLUMNS)]
    )
    stage_keys = [*models.by, "trees"]
    grouped_sums = models.summarize(
        labeled_df, columns, _compute_staged_sums, schema
    ).groupBy(*stage_keys, "is_test", "is_loss")
    variance = "squares / row_count - pow(labels / row_count, 2)"
    mse = f"IF(is_test AND is_loss IS NULL AND {variance} > {MIN_VARIANCE}, 2 * loss / row_count, NULL)"
    balanced_recall = (
        "IF(count_if(is_test) = 2, avg(IF(is_test, hits / row_count, NULL)), NULL)"
    )
    curves_df = (
        grouped_sums.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .groupBy(*stage_keys)
        .agg(
            expr("CAST(sum(IF(is_test, 0, row_count)) AS BIGINT) AS train_rows"),
            expr("CAST(sum(IF(is_test, row_count, 0)) AS BIGINT) AS test_rows"),
            expr("avg(IF(is_test, NULL, loss / row_count)) AS train_loss"),
            expr("avg(IF(is_test, loss / row_count, NULL)) AS test_loss"),
            expr(
                f"coalesce({balanced_recall}, 1 - max(try_divide({mse}, {variance}))) AS test_quality"
            ),
        )
    )
    loss_rank = row_number().over(
        Window.partitionBy(*models.by).orderBy("test_loss", "trees")
    )
    return curves_df.withColumn("is_best", (loss_rank == 1) & isnotnull("test_loss"))


def _compute_staged_sums(
    model: BoostedTrees, matrix: np.ndarray, labels: np.ndarray, is_test: np.ndarray
) -> pa.RecordBatch:
    """Compute ``_SUM_COLUMNS`` after each tree, grouped by train/test split and, for a classifier, by class."""
    row_group_ids = 2 * is_test + (model.classifies & (labels == 1))
    stage_sums = []
    for scores in model.staged_scores(matrix):
        loss = (
            np.logaddexp(0, scores) - labels * scores
            if model.classifies
            else (scores - labels) ** 2 / 2
        )
        terms = (np.ones(len(labels)), loss, (scores > 0) == labels, labels, labels**2)
        stage_sums.append([np.bincount(row_group_ids, term, 4) for term in terms])
    sums = np.array(stage_sums)
    tree_counts, group_ids = np.nonzero(sums[:, 0])
    is_loss = (
        pa.array(group_ids % 2 == 1)
        if model.classifies
        else pa.nulls(len(group_ids), pa.bool_())
    )
    totals = {
        name: sums[tree_counts, index, group_ids]
        for index, name in enumerate(_SUM_COLUMNS)
    }
    return pa.record_batch(
        {
            "trees": tree_counts.astype(np.int32),
            "is_test": group_ids >= 2,
            "is_loss": is_loss,
            **totals,
        }
    )
