"""Select orders for scoring and prepare forecasts for the result tables.

An *uploads* DataFrame has one row per submitted forecast: ``upload_id``, ``uploaded_at``, both ids in raw
and result key form, a ``valid`` flag for the ids, and the per-horizon ``classes`` and ``amounts`` arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from ledgercast.functions.amounts import finite_or_null, from_cents, loss_label
from ledgercast.functions.dates import to_day, in_window
from ledgercast.functions.horizons import (
    AMOUNT_SUFFIX,
    CLASS_SUFFIX,
    horizon_element,
    has_all_horizons,
    pack_horizons,
    explode_horizons,
    unpack_horizons,
)
from ledgercast.functions.keys import (
    RESULT_KEY,
    fold_key,
    key_validation_error,
    result_key_columns,
    hash_prefixed_key,
)
from ledgercast.operators.joins import HotKeys, is_small, salted_join
from ledgercast.operators.relational import (
    find_duplicate_keys,
    null_safe_anti_join,
    drop_ambiguous_keys,
    null_safe_semi_join,
)
from ledgercast.runtime.scratch import materialize
from ledgercast.settings import DateWindow

INSERTED, REPEAT, CONFLICT, INVALID = STATUSES = (
    "inserted",
    "repeat",
    "conflict",
    "invalid",
)
REJECTED_STATUSES = (CONFLICT, INVALID)
EXPOSURE_COLUMNS = ("forecasts", "predicted_losses", "expected_gain", "expected_loss")


def filter_accepted_orders(orders: DataFrame, window: DateWindow) -> DataFrame:
    """Return the orders in ``window`` with a valid, unique key, adding ``order_key`` and ``recorded_date``."""
    unique_orders = drop_ambiguous_keys(
        _filter_orders_to_window(orders, window), "order_key"
    )
    return unique_orders.where(key_validation_error().isNull()).withColumn(
        "recorded_date", to_day("recorded_at")
    )


def filter_rejected_orders(orders: DataFrame, window: DateWindow) -> DataFrame:
    """Return the orders in ``window`` with an invalid or duplicate key, with all columns and a ``reason``."""
    window_orders = _filter_orders_to_window(orders, window)
    duplicate_keys = find_duplicate_keys(window_orders, ["order_key"]).selectExpr(
        "order_key", "'repeated_order_id' AS reason"
    )
    return (
        salted_join(
            window_orders, duplicate_keys, ["order_key"], spread_by="recorded_at"
        )
        .withColumn("reason", coalesce(key_validation_error(), "reason"))
        .where("reason IS NOT NULL")
        .drop("order_key")
    )


def pack_uploads(wide_forecasts: DataFrame, horizons: int) -> DataFrame:
    """Convert wide-format forecasts to an uploads DataFrame. NaN and infinite scores become null."""
    return wide_forecasts.select(
        col("upload_id").cast("bigint"),
        col("uploaded_at").cast("timestamp_ntz"),
        "order_id",
        "account_id",
        key_validation_error().isNull().alias("valid"),
        pack_horizons(horizons, CLASS_SUFFIX, finite_or_null).alias("classes"),
        pack_horizons(horizons, AMOUNT_SUFFIX, finite_or_null).alias("amounts"),
    ).withColumns(result_key_columns())


def pivot_scores(
    uploads: DataFrame, horizons: int, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_columns``, followed by one class column and one amount column per horizon."""
    return uploads.select(
        *passthrough_columns,
        *unpack_horizons("classes", horizons, CLASS_SUFFIX),
        *unpack_horizons("amounts", horizons, AMOUNT_SUFFIX),
    )


def first_uploads(uploads: DataFrame) -> DataFrame:
    """Return the earliest valid upload for each result key."""
    return _deduplicate_by_key(uploads, "min_by")


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest valid upload for each result key."""
    return _deduplicate_by_key(uploads, "max_by")


def with_statuses(uploads: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Add each upload's ``status`` and a ``was_stored`` flag for valid keys that already exist in ``stored``.

    The earliest valid upload of a new key is inserted. Any other valid upload is a repeat if all its
    scores match the stored or inserted scores for that key, and a conflict otherwise.
    """
    join_keys = list(RESULT_KEY)
    reference_scores = materialize(
        first_uploads(uploads).selectExpr(
            *join_keys, "upload_id AS _first_id", "struct(classes, amounts) AS _held"
        )
    ).withColumn("_is_free", lit(True))
    if stored is not None:
        stored_scores = stored.join(
            reference_scores, join_keys, "left_semi"
        ).selectExpr(*join_keys, "struct(classes, amounts) AS _stored")
        reference_scores = reference_scores.join(
            stored_scores, join_keys, "left"
        ).selectExpr(
            *join_keys,
            "_first_id",
            "coalesce(_stored, _held) AS _held",
            "_stored IS NULL AS _is_free",
        )
    status_sql = f"""
        CASE WHEN NOT valid THEN '{INVALID}'
             WHEN _is_free AND upload_id <=> _first_id THEN '{INSERTED}'
             WHEN struct(classes, amounts) = _held THEN '{REPEAT}'
             ELSE '{CONFLICT}' END AS status
    """
    joined = salted_join(
        uploads,
        reference_scores,
        join_keys,
        spread_by="upload_id",
        hot={} if is_small(uploads) else None,
    )
    return joined.selectExpr(
        *uploads.columns, status_sql, "valid AND NOT _is_free AS was_stored"
    )


def exclude_recorded_uploads(uploads: DataFrame, recorded: DataFrame) -> DataFrame:
    """Drop uploads already in ``recorded`` with the same upload id, key and scores, regardless of upload time.

    ``recorded`` is first filtered with a semi join, so a small batch does not shuffle the whole table.
    """
    join_keys = [
        name
        for name in ("upload_id", *RESULT_KEY, "classes", "amounts")
        if name in uploads.columns
    ]
    return null_safe_anti_join(
        uploads, null_safe_semi_join(recorded, uploads, join_keys), join_keys
    )


def attach_actual_risks(
    published: DataFrame,
    risks: DataFrame,
    horizons: int,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join published forecasts to their actual ``risks``, keeping accounts whose risk is known at every horizon."""
    complete_risks = risks.where(has_all_horizons("risks", horizons)).select(
        "account_id", "risks"
    )
    return salted_join(
        published, complete_risks, ["account_id"], "upload_id", "inner", hot_keys
    )


def explode_outcomes_by_horizon(
    forecasts_with_risks: DataFrame, horizons: int
) -> DataFrame:
    """Return predicted and actual values per forecast and horizon. An invalid class or amount drops only that horizon."""
    risk_cents = horizon_element("risks")
    return (
        explode_horizons(forecasts_with_risks, horizons)
        .where(
            horizon_element("classes").isin(0, 1)
            & horizon_element("amounts").isNotNull()
        )
        .withColumns(
            {
                "predicted_class": horizon_element("classes").cast("int"),
                "predicted_amount": horizon_element("amounts"),
                "risk_cents": risk_cents,
                "risk": from_cents(risk_cents),
                "is_loss": loss_label(risk_cents),
            }
        )
    )


def compute_forecast_exposure(
    published: DataFrame, horizons: int, group_columns: Sequence[str]
) -> DataFrame:
    """Count forecasts with a non-null amount and sum their expected gains and losses, per group and horizon."""
    return (
        explode_horizons(published, horizons)
        .withColumn("_amount", horizon_element("amounts"))
        .where("_amount IS NOT NULL")
        .groupBy(*group_columns, "horizon")
        .agg(
            expr("count(*) AS forecasts"),
            count_if(horizon_element("classes") == 1).alias("predicted_losses"),
            expr("sum(greatest(_amount, 0D)) AS expected_gain"),
            expr("sum(greatest(-_amount, 0D)) AS expected_loss"),
        )
    )


def _filter_orders_to_window(orders: DataFrame, window: DateWindow) -> DataFrame:
    return orders.where(in_window("recorded_at", window)).withColumn(
        "order_key", fold_key("order_id")
    )


def _deduplicate_by_key(uploads: DataFrame, agg_function: str) -> DataFrame:
    """Keep one valid upload per result key, aggregating rather than windowing so retries combine before the shuffle."""
    value_columns_sql = ", ".join(
        name for name in uploads.columns if name not in RESULT_KEY
    )
    selected_upload = expr(
        f"{agg_function}(struct({value_columns_sql}), struct(uploaded_at, upload_id)) AS chosen"
    )
    grouped = uploads.where("valid").groupBy(
        *hash_prefixed_key("order_key"), "account_key"
    )
    return grouped.agg(selected_upload).select(*RESULT_KEY, "chosen.*")
