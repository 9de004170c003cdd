"""Streaming jobs. Each takes a target table and streaming DataFrames, and returns the started query.

No job uses a watermark or depends on arrival order: however the input is split into micro-batches,
the table matches the batch job's output on the full input. ``every`` is the trigger interval passed to
:func:`ledgercast.streaming.io.start_table_updates`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, explode, expr, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from ledgercast.functions.dates import month_start, week_start
from ledgercast.functions.keys import RESULT_KEY, quoted
from ledgercast.models.scoring import TwoStageModel
from ledgercast.operators.accounts import build_order_resolutions
from ledgercast.operators.billing import (
    merge_bills_into_histories,
    sum_bills,
    with_bill_amounts,
)
from ledgercast.operators.encoding import Encoder, category_totals
from ledgercast.operators.forecasts import compute_forecast_exposure, pack_uploads
from ledgercast.operators.joins import salted_join
from ledgercast.runtime.scratch import materialize
from ledgercast.settings import Settings
from ledgercast.sources.sorted_tables import stored_rows
from ledgercast.sources.tables import DELETED_COLUMN, Table
from ledgercast.sources.updates import merge_bills, merge_category_totals
from ledgercast.sources.versions import pin_config
from ledgercast.streaming.io import is_batch_committed, start_table_updates


def maintain_bills(
    table: Table, lines_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert one row per ledger, account and date. The signed sums are held in Spark's state store."""
    bills_df = with_bill_amounts(sum_bills(lines_df.where("account_id IS NOT NULL")))
    return start_table_updates(
        table,
        bills_df,
        lambda batch_df, batch_id: table.merge(batch_df, batch=batch_id),
        every,
    )


def maintain_account_risk(
    table: Table,
    lines_df: DataFrame,
    accounts_df: DataFrame,
    settings: Settings,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain account risk for ``accounts_df``. The only state is the few bills that each label depends on."""
    pin_config(table.location, horizons=settings.horizons)
    if not table.exists():
        schema = (
            merge_bills_into_histories(sum_bills(lines_df), None, settings.horizons)
            .drop("account_id")
            .schema
        )
        unbilled_df = accounts_df.select(
            "account_id", *(lit(None).cast(c.dataType).alias(c.name) for c in schema)
        )
        table.replace(unbilled_df.fillna({"bill_count": 0}))

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_bills(
            table, batch_df, settings.horizons, add_accounts=False, batch=batch_id
        )

    return start_table_updates(table, lines_df, apply_batch, every)


def maintain_order_accounts(
    table: Table,
    sources: Sequence[DataFrame],
    settings: Settings,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each order's account, and delete the mapping if later data makes it ambiguous.

    ``sources`` are the streams of orders, shop log, subscriptions and mobile records, in that order.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        in_window_df = batch_df.where("window_rows > 0")
        table.merge(
            in_window_df.selectExpr(
                "order_id", "account_id", f"account_id IS NULL AS {DELETED_COLUMN}"
            ),
            batch=batch_id,
        )

    resolutions_df = build_order_resolutions(*sources, settings.label_window).select(
        "order_id", "account_id", "window_rows"
    )
    return start_table_updates(table, resolutions_df, apply_batch, every)


def maintain_encodings(
    table: Table,
    orders_df: DataFrame,
    risk_table: Table,
    features: Sequence[str],
    settings: Settings,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain per-category totals and encodings, using the version of ``risk_table`` current at query start.

    If ``risk_table`` is sorted by account, each batch reads only the files that contain its accounts.
    """
    pin_config(table.location, horizons=settings.horizons, features=features)
    risk_version = risk_table.version

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        accounts_df = materialize(batch_df.select("account_id").distinct())
        risks_df = stored_rows(risk_table, accounts_df, risk_version).select(
            "account_id", "risks"
        )
        labelled_df = salted_join(
            batch_df, risks_df, ["account_id"], spread_by="order_id"
        )
        totals_df = category_totals(labelled_df, features, settings.horizons)
        merge_category_totals(
            table, totals_df, settings.horizons, batch=batch_id, features=list(features)
        )

    return start_table_updates(table, orders_df, apply_batch, every)


def maintain_weekly_exposure(
    table: Table, uploads_df: DataFrame, settings: Settings, every: str | None = None
) -> StreamingQuery:
    """Maintain weekly totals over each key's first upload, which is tracked in Spark's state store.

    A late-arriving upload can replace one that was counted in another week. Affected weeks are recomputed
    rather than adjusted, because subtracting doubles would leave floating-point error. First uploads are
    partitioned by the month in which their week starts, so only the affected partitions are read.
    """
    pin_config(table.location, horizons=settings.horizons)
    first_uploads = Table(
        table.location / "first_uploads", key=RESULT_KEY, partition_by=["month"]
    )
    valid_df = (
        pack_uploads(uploads_df, settings.horizons)
        .where("valid")
        .withColumn("week_start", week_start("uploaded_at"))
    )
    changes_df = _first_rows_per_key(
        valid_df.withColumn("month", month_start("week_start")),
        RESULT_KEY,
        "uploaded_at, upload_id, _batch_time, week_start, month, classes, amounts",
        expr("collect_set(month) AS months"),
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        if not is_batch_committed(first_uploads, batch_id):
            first_uploads.merge(
                batch_df.drop("months").hint("rebalance", "month"), batch=batch_id
            )
        stale_months = [
            month
            for (month,) in batch_df.select(explode("months")).distinct().collect()
        ]
        totals_df = compute_forecast_exposure(
            first_uploads.read().where(col("month").isin(stale_months)),
            settings.horizons,
            ["week_start"],
        )
        if table.exists():
            totals_df = totals_df.unionByName(
                table.read().where(~month_start("week_start").isin(stale_months))
            )
        table.replace(totals_df, batch=batch_id)

    return start_table_updates(table, changes_df, apply_batch, every)


def score_arriving_orders(
    table: Table,
    orders_df: DataFrame,
    model: TwoStageModel,
    encoder: Encoder,
    settings: Settings,
    every: str | None = None,
) -> StreamingQuery:
    """Score each order recorded since the start of the forecast window once, and append its forecast.

    Orders are deduplicated in Spark's state store, so the stored forecasts are never read.
    """
    pin_config(
        table.location,
        horizons=settings.horizons,
        scored_from=settings.forecast_window.start.isoformat(),
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        forecasts_df = model.forecast(materialize(batch_df), encoder)
        table.append(
            forecasts_df.select(
                "order_id", "horizon", "predicted_class", "predicted_amount"
            ),
            batch=batch_id,
        )

    is_eligible = isnotnull("order_id") & (
        col("recorded_at") >= lit(settings.forecast_window.start)
    )
    order_by = ", ".join(["_batch_time", *map(quoted, encoder.names)])
    return start_table_updates(
        table,
        _first_rows_per_key(orders_df.where(is_eligible), ["order_id"], order_by),
        apply_batch,
        every,
    )


def _first_rows_per_key(
    stream_df: DataFrame, key_columns: Sequence[str], order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Emit the ``order_by`` columns of each key's first row in that ordering, in the batch where it arrives.

    ``order_by`` must include ``_batch_time``, which is constant within a batch and across its retries. Unlike
    ``dropDuplicates``, an aggregation combines the duplicates of a hot key before the shuffle.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*key_columns)
        .agg(
            expr(f"min(struct({order_by})) AS _first"),
            expr("max(_batch_time) AS _last_seen"),
            *extra_aggs,
        )
        .where("_first._batch_time = _last_seen")
        .select("*", "_first.*")
        .drop("_first", "_last_seen", "_batch_time")
    )
