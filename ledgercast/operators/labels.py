"""Label orders and build training rows from them.

A training *pool* has one row per order, with its features and its account's ``risks`` array. It stays in
that form through sampling, outlier removal and encoding, and is exploded by horizon only at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from ledgercast.functions.amounts import (
    NEG,
    POS,
    SIGNS,
    from_cents,
    log_magnitude,
    loss_label,
    sign_label,
)
from ledgercast.functions.horizons import (
    all_horizons,
    horizon_element,
    horizon_element_sql,
    horizon_array,
    has_all_horizons,
    explode_horizons,
)
from ledgercast.operators.encoding import (
    CATEGORY_KEY,
    LOSS_RATE,
    MEAN_RISK,
    Encoder,
    encoded_columns,
    count_orders_by_sign,
)
from ledgercast.operators.joins import is_small
from ledgercast.operators.sampling import draw_sample
from ledgercast.operators.scaling import (
    apply_scalers,
    compress_for_scalers,
    robust_scalers,
)

TARGET = "target"
REGRESSOR_GROUP = ("horizon", "sign")


def with_labels(rows: DataFrame) -> DataFrame:
    """Add the ``risk``, ``is_loss``, ``sign`` and ``log_magnitude`` at each row's ``horizon``."""
    risk = col("risk")
    return rows.withColumn("risk", from_cents(horizon_element("risks"))).withColumns(
        {
            "is_loss": loss_label(risk),
            "sign": sign_label(risk),
            "log_magnitude": log_magnitude(risk),
        }
    )


def explode_labels_by_horizon(pool: DataFrame, horizons: int) -> DataFrame:
    """Return one labelled row per order and horizon."""
    return with_labels(explode_horizons(pool, horizons))


def mark_outliers(pool: DataFrame, horizons: int, threshold: float) -> DataFrame:
    """Add ``scaled_risks``, ``max_abs_scaled`` and a ``kept`` flag that is false for outliers.

    An order is kept if its absolute scaled risk is non-null and below ``threshold`` at every horizon.
    Risks are robust-scaled per horizon in cents, where medians and quartiles are exact, so the result
    is deterministic for an order exactly on the threshold.
    """
    values = explode_horizons(pool, horizons).select(
        "horizon", horizon_element("risks").alias("value")
    )
    values = values if is_small(pool) else compress_for_scalers(values, ["horizon"])
    statistics = robust_scalers(values, ["horizon"], unit=100.0)
    scalers_by_horizon = {
        row.horizon: (row.center, row.scale) for row in statistics.collect()
    }
    scalers = [
        scalers_by_horizon.get(horizon, (0.0, 1.0))
        for horizon in range(1, horizons + 1)
    ]
    scaled_exprs = [
        f"(get(risks, {index}) - {center!r}D) / {scale!r}D"
        for index, (center, scale) in enumerate(scalers)
    ]
    abs_exprs = [f"abs({expr})" for expr in scaled_exprs]
    return pool.withColumns(
        {
            "scaled_risks": F.expr(f"array({', '.join(scaled_exprs)})"),
            "max_abs_scaled": when(
                has_all_horizons("risks", horizons),
                F.expr(f"greatest(0D, {', '.join(abs_exprs)})"),
            ),
            "kept": F.expr(
                " AND ".join(
                    f"coalesce({expr} < {threshold!r}D, false)" for expr in abs_exprs
                )
            ),
        }
    )


def drop_outliers(pool: DataFrame, horizons: int, threshold: float) -> DataFrame:
    """Return only the orders that :func:`mark_outliers` flags as ``kept``."""
    return (
        mark_outliers(pool, horizons, threshold)
        .where("kept")
        .drop("scaled_risks", "max_abs_scaled", "kept")
    )


def mark_signed_sample(
    pool: DataFrame, horizons: int, size: int, seed: int
) -> DataFrame:
    """Return the labels with a known risk, flagging up to ``size`` rows per horizon and sign as ``sampled``."""
    known_labels = explode_labels_by_horizon(pool, horizons).where("sign IS NOT NULL")
    return draw_sample(known_labels, size, seed, REGRESSOR_GROUP).mark(
        known_labels, "sampled"
    )


def build_signed_sample_pool(
    pool: DataFrame, horizons: int, size: int, seed: int
) -> DataFrame:
    """Build a pool of the orders sampled by :func:`mark_signed_sample`, with null risks at unsampled horizons."""
    sampled_risks = (
        mark_signed_sample(pool, horizons, size, seed)
        .where("sampled")
        .groupBy("order_id")
        .agg(
            horizon_array(
                "max(IF(horizon = {horizon}, risks[{index}], NULL))", horizons
            ).alias("risks")
        )
    )
    return pool.drop("risks").join(sampled_risks, "order_id")


def compute_class_balance(labels: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``order_count``, ``loss_count`` and the class-balancing ``loss_weight`` for each group."""
    counts = labels.groupBy(*by).agg(
        F.expr("count(*) AS order_count"), F.expr("count_if(is_loss = 1) AS loss_count")
    )
    weight_sql = "IF(loss_count IN (0, order_count), 1D, (order_count - loss_count) / loss_count)"
    return counts.withColumn("loss_weight", F.expr(weight_sql))


def build_classifier_rows(
    pool: DataFrame, encoder: Encoder, features: Sequence[str]
) -> DataFrame:
    """Build one labelled row per order and horizon, with each feature encoded as its category's loss rate."""
    labels = explode_labels_by_horizon(encoder.encode(pool, features), encoder.horizons)
    return labels.withColumns(encoded_columns(features, LOSS_RATE))


def build_unscaled_regressor_rows(
    pool: DataFrame, encoder: Encoder, features: Sequence[str]
) -> DataFrame:
    """Build labelled rows for known risks, with mean risks as features and the log magnitude as ``target``."""
    labels = explode_labels_by_horizon(
        encoder.encode(pool, features), encoder.horizons
    ).where("sign IS NOT NULL")
    return labels.withColumns(
        {TARGET: col("log_magnitude"), **encoded_columns(features, MEAN_RISK)}
    )


def build_regressor_rows(
    pool: DataFrame, encoder: Encoder, features: Sequence[str], scalers: DataFrame
) -> DataFrame:
    """Scale the output of :func:`build_unscaled_regressor_rows` within each horizon and sign."""
    rows = build_unscaled_regressor_rows(pool, encoder, features)
    return apply_scalers(rows, scalers, [TARGET, *features], REGRESSOR_GROUP)


def fit_regressor_scalers(
    pool: DataFrame,
    horizons: int,
    encoder: Encoder | None = None,
    features: Sequence[str] = (),
) -> DataFrame:
    """Fit robust scalers for the target and each feature, per horizon and sign. Empty groups get an identity scaler.

    A feature has one value per category, so its quartiles are computed from the categories weighted by
    order count. The orders only need to be counted, not encoded.
    """
    known_labels = explode_labels_by_horizon(pool, horizons).where("sign IS NOT NULL")
    values = known_labels.selectExpr(*REGRESSOR_GROUP, "log_magnitude AS value")
    values = (
        values.selectExpr("*", "1L AS weight")
        if is_small(pool)
        else compress_for_scalers(values, REGRESSOR_GROUP)
    )
    values = values.withColumn("col_name", lit(TARGET))
    if features:
        categories = count_orders_by_sign(pool, features, horizons).join(
            encoder.table, list(CATEGORY_KEY), "left"
        )
        weighted_values = explode_horizons(categories, horizons).selectExpr(
            "horizon",
            "feature AS col_name",
            f"coalesce({horizon_element_sql(MEAN_RISK)}, 0D) AS value",
            f"stack(2, '{POS}', {horizon_element_sql('in_profit')}, '{NEG}', {horizon_element_sql('in_loss')}) AS (sign, weight)",
        )
        values = values.unionByName(weighted_values.where("weight > 0"))
    group_columns = [*REGRESSOR_GROUP, "col_name"]
    all_groups = (
        all_horizons(pool.sparkSession, horizons)
        .withColumn("sign", explode(lit(list(SIGNS))))
        .withColumn("col_name", explode(lit([TARGET, *features])))
    )
    scalers = all_groups.join(
        robust_scalers(values, group_columns), group_columns, "left"
    )
    return scalers.fillna({"row_count": 0, "center": 0.0, "scale": 1.0})
