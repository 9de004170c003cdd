"""Evaluation metrics for predicted classes and amounts.

An *outcomes* DataFrame has one row per forecast and ``horizon``, with the actual ``risk`` and ``is_loss``
and the ``predicted_class`` and ``predicted_amount``. In classification metrics, loss is the positive class.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ledgercast.functions.amounts import (
    SIGNS,
    regressor_branch,
    exact_sum_sql,
    to_cents,
)
from ledgercast.functions.horizons import all_horizons
from ledgercast.functions.keys import quoted
from ledgercast.operators.ordered import exact_quantiles

# Report row labels, in output file order, mapped to their metric columns.
CLASS_LABELS = {
    "Positives": "positives",
    "Negatives": "negatives",
    "TP": "tp",
    "TN": "tn",
    "FP": "fp",
    "FN": "fn",
    "f1_score": "f1_score",
    "precision": "loss_precision",
    "recall": "loss_recall",
}
REGRESSOR_LABELS = {
    "MAE_{}": "mae",
    "MDE_{}": "median_ae",
    "MSE_{}": "mse",
    "RMS_{}": "rmse",
    "R2S_{}": "r2",
}
BRANCH_LABELS = {
    "{} mean_absolute_error": "mae",
    "{} median_absolute_error": "median_ae",
    "{} mean_squared_error": "mse",
    "{} root_mean_squared_error": "rmse",
    "{} r2_score": "r2",
}
RATIO_LABELS = {
    "% of negative amount": "negative_ratio",
    "% of positive amount": "positive_ratio",
    "% of total amount": "total_ratio",
}

_CONFUSION_AGGREGATES = {
    cell: f"count_if(is_loss = {actual} AND predicted_class = {predicted})"
    for cell, (actual, predicted) in {
        "tp": (1, 1),
        "tn": (0, 0),
        "fp": (0, 1),
        "fn": (1, 0),
    }.items()
}
_CLASS_METRICS = {
    "positives": "tp + fn",
    "negatives": "tn + fp",
    **{cell: cell for cell in _CONFUSION_AGGREGATES},
    "loss_precision": "coalesce(try_divide(tp, tp + fp), 0D)",
    "loss_recall": "coalesce(try_divide(tp, tp + fn), 0D)",
    "f1_score": "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)",
}
_SIGN_PREDICATES = {"positive": "cents >= 0", "negative": "cents < 0", "total": "true"}
_AMOUNT_AGGREGATES = {
    **{
        f"{sign}_predicted": f"sum(IF({predicate}, predicted_amount, NULL))"
        for sign, predicate in _SIGN_PREDICATES.items()
    },
    **{
        f"{sign}_cents": exact_sum_sql(f"IF({predicate}, cents, NULL)")
        for sign, predicate in _SIGN_PREDICATES.items()
    },
}
_CAPTURE_RATIO_SQL = "try_divide({0}_predicted, CAST({0}_cents AS DOUBLE) / 100)".format
_RATIO_METRICS = {
    "positive_ratio": _CAPTURE_RATIO_SQL("positive"),
    "negative_ratio": _CAPTURE_RATIO_SQL("negative"),
    "total_ratio": f"2 - {_CAPTURE_RATIO_SQL('total')}",
}


def compute_class_metrics(
    outcomes: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute the confusion matrix and the loss class's precision, recall and F1. A zero denominator gives 0."""
    return (
        outcomes.groupBy(*group_columns)
        .agg(*_to_aliased_columns(_CONFUSION_AGGREGATES))
        .select(*group_columns, *_to_aliased_columns(_CLASS_METRICS))
    )


def compute_class_metrics_by_horizon(outcomes: DataFrame, horizons: int) -> DataFrame:
    """Apply :func:`compute_class_metrics` per horizon, filling horizons that have no outcomes with zeros."""
    metrics = compute_class_metrics(outcomes, ["horizon"])
    return (
        all_horizons(outcomes.sparkSession, horizons)
        .join(metrics, "horizon", "left")
        .fillna(0)
    )


def compute_error_metrics(
    predictions: DataFrame,
    group_columns: Sequence[str],
    actual: str,
    predicted: str,
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute MAE, exact median absolute error, MSE, RMSE and R-squared, which is null for constant actuals.

    ``extra_aggs`` maps output names to additional SQL aggregates to compute in the same pass.
    """
    extra_aggs = extra_aggs or {}
    errors = predictions.withColumns(
        {"actual": expr(actual), "value": expr(f"abs({actual} - {predicted})")}
    )
    moments = errors.groupBy(*group_columns).agg(
        expr("avg(value) AS mae"),
        expr("avg(value * value) AS mse"),
        expr("IF(min(actual) < max(actual), var_pop(actual), NULL) AS variance"),
        *_to_aliased_columns(extra_aggs),
    )
    return moments.join(
        exact_quantiles(errors, group_columns, {"median_ae": 0.5}), list(group_columns)
    ).selectExpr(
        *group_columns,
        "row_count",
        "mae",
        "median_ae",
        "mse",
        "sqrt(mse) AS rmse",
        "1 - try_divide(mse, variance) AS r2",
        *extra_aggs,
    )


def compute_branch_errors(
    outcomes: DataFrame, extra_aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute errors in currency units per horizon and predicted ``branch``, so they reflect misclassification too."""
    with_branch = outcomes.withColumn(
        "branch", regressor_branch(col("predicted_class"))
    )
    return compute_error_metrics(
        with_branch, ["horizon", "branch"], "risk", "predicted_amount", extra_aggs
    )


def compute_amount_ratios(outcomes: DataFrame, horizons: int) -> DataFrame:
    """Compute the ratio of predicted to actual amounts per horizon, separately for actual gains and losses.

    ``total_ratio`` is 2 minus that ratio over all rows, so predicting 80% of the total gives 1.2.
    """
    ratios = (
        _with_risk_cents(outcomes)
        .groupBy("horizon")
        .agg(*_to_aliased_columns(_AMOUNT_AGGREGATES))
        .select("horizon", *_to_aliased_columns(_RATIO_METRICS))
    )
    return all_horizons(outcomes.sparkSession, horizons).join(ratios, "horizon", "left")


def build_classifier_report(outcomes: DataFrame, horizons: int) -> DataFrame:
    """Return the nine classification metrics under their report labels, one row per horizon."""
    return _apply_report_labels(
        compute_class_metrics_by_horizon(outcomes, horizons), CLASS_LABELS
    )


def build_regressor_report(predictions: DataFrame, horizons: int) -> DataFrame:
    """Return five error metrics of ``prediction`` against ``target`` per actual ``sign``, one row per horizon."""
    errors = compute_error_metrics(
        predictions, ["horizon", "sign"], "target", "prediction"
    )
    pivoted = _pivot_by_sign(errors, "sign", REGRESSOR_LABELS)
    return all_horizons(predictions.sparkSession, horizons).join(
        pivoted, "horizon", "left"
    )


def build_system_report(outcomes: DataFrame, horizons: int) -> DataFrame:
    """Return the 22 end-to-end metrics for the classifier and regressors, one row per horizon.

    Everything except the medians comes from a single aggregation by horizon and branch.
    """
    additive_aggs = _CONFUSION_AGGREGATES | _AMOUNT_AGGREGATES
    branch_metrics = compute_branch_errors(_with_risk_cents(outcomes), additive_aggs)
    totals = _pivot_by_sign(
        branch_metrics,
        "branch",
        BRANCH_LABELS,
        *(F.sum(name).alias(name) for name in additive_aggs),
    )
    horizon_metrics = (
        all_horizons(outcomes.sparkSession, horizons)
        .join(totals, "horizon", "left")
        .fillna(0, list(_CONFUSION_AGGREGATES))
    )
    return horizon_metrics.select(
        "horizon",
        *_to_aliased_columns(
            {label: _CLASS_METRICS[name] for label, name in CLASS_LABELS.items()}
        ),
        *(label.format(sign) for sign in SIGNS for label in BRANCH_LABELS),
        *_to_aliased_columns(
            {label: _RATIO_METRICS[name] for label, name in RATIO_LABELS.items()}
        ),
    )


def _to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    return [expr(expression).alias(name) for name, expression in expressions.items()]


def _with_risk_cents(outcomes: DataFrame) -> DataFrame:
    return outcomes.withColumn("cents", to_cents(col("risk")))


def _apply_report_labels(metrics: DataFrame, labels: dict[str, str]) -> DataFrame:
    return metrics.selectExpr(
        "horizon", *(f"{column} AS {quoted(label)}" for label, column in labels.items())
    )


def _pivot_by_sign(
    errors: DataFrame, sign_column: str, labels: dict[str, str], *extra_aggs: Column
) -> DataFrame:
    return errors.groupBy("horizon").agg(
        *(
            expr(
                f"max(IF({sign_column} = '{sign}', {column}, NULL)) AS {quoted(label.format(sign))}"
            )
            for sign in SIGNS
            for label, column in labels.items()
        ),
        *extra_aggs,
    )
