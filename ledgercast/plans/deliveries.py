"""Deliver published forecasts to consumers as weekly loads, catalog tables and sorted file exports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, isnotnull, lit, row_number
from pyspark.sql.types import StructType

from ledgercast.functions.dates import week_start
from ledgercast.functions.horizons import (
    AMOUNT_SUFFIX,
    CLASS_SUFFIX,
    horizon_column_names,
)
from ledgercast.operators.forecasts import (
    CONFLICT,
    INSERTED,
    INVALID,
    REPEAT,
    first_uploads,
    pivot_scores,
)
from ledgercast.operators.joins import broadcast_if_small
from ledgercast.plans.labelling import LabelledPortfolio
from ledgercast.plans.portfolio import Portfolio
from ledgercast.runtime.scratch import materialize
from ledgercast.runtime.session import run_concurrently
from ledgercast.settings import DEFAULT_SETTINGS, Settings
from ledgercast.sources.inputs import Source
from ledgercast.sources.outputs import OutputStore
from ledgercast.sources.results import ResultTables
from ledgercast.sources.sorted_tables import FILE_PATH_EXPR, ScanStats, SortedTable
from ledgercast.sources.tables import Table

# Uploads before these cutoff dates form the initial load of empty result tables.
FIRST_WEEK = date(2023, 1, 2)
FIRST_LOAD_END = date(2022, 7, 1)

_ID_COLUMNS = ["order_id", "account_id"]
_LOAD_COUNT_AGGREGATES = {
    "uploads": "count(*)",
    "inserted": f"count_if(status = '{INSERTED}')",
    "repeats": f"count_if(status = '{REPEAT}')",
    "conflicts": f"count_if(status = '{CONFLICT}')",
    "invalid": f"count_if(status = '{INVALID}')",
    "matched_history": "count_if(was_stored)",
}


def append_weekly_forecasts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    first_week: date = FIRST_WEEK,
) -> DataFrame:
    """Append staged forecasts to the result tables in one batch per calendar week, and log each load.

    Empty tables are first backfilled with all uploads before ``first_week``. Returns the stored load log, which has per
    week the upload counts by status, the number matching a previously loaded key, and the stored key count after the
    load. The ``weekly_loads`` table also records how much history each load scanned. Reloading a week is idempotent,
    and late-arriving uploads are added to their week's entry.
    """
    portfolio = Portfolio(spark, source, settings)
    uploads = portfolio.uploads
    results = portfolio.outputs.results
    load_log = portfolio.outputs.table("weekly_loads")
    if not results.log.exists():
        results.load(uploads.where(F.col("uploaded_at") < lit(first_week)))
    metric_cols = [*_LOAD_COUNT_AGGREGATES, "stored_keys", *ScanStats._fields]
    load_log.create(
        StructType.fromDDL(
            ", ".join(["week_start date", *(f"{name} bigint" for name in metric_cols)])
        )
    )
    recent_uploads = uploads.where(F.col("uploaded_at") >= lit(first_week)).withColumn(
        "week_start", week_start("uploaded_at")
    )
    weekly_uploads = materialize(recent_uploads, partition_by=["week_start"])
    for (week,) in sorted(weekly_uploads.select("week_start").distinct().collect()):
        results.load(
            weekly_uploads.where(F.col("week_start") == week).drop("week_start")
        )
        _log_loads(load_log, results, first_week)
    return load_log.read().drop(*ScanStats._fields)


def publish_catalog_tables(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    first_load_end: date = FIRST_LOAD_END,
) -> DataFrame:
    """Register the result tables, risk table and encodings in the catalog, and query the forecasts back with SQL.

    Tables are registered in ``settings.namespace``, which defaults to a namespace derived from the output folder. Empty
    result tables are first backfilled with the uploads before ``first_load_end``. The remaining uploads are loaded in two
    passes, with the first stopping between the two result tables, so every run also exercises recovery from an
    interrupted load. Returns each published forecast with its order's resolved account and actual risks.
    """
    folder = OutputStore(spark, settings).folder
    namespace = (
        settings.namespace
        or f"ledgercast_{sha256(folder.uri.encode()).hexdigest()[:12]}"
    )
    settings = replace(settings, output_dir=folder.path, namespace=namespace)
    portfolio = LabelledPortfolio(spark, source, settings)
    portfolio.check_sources()
    uploads = portfolio.uploads
    results = portfolio.outputs.results

    def run_labelling() -> None:
        portfolio.store_order_risk()
        portfolio.store_encodings()

    def load_forecasts(pending_uploads: DataFrame) -> None:
        results.create()
        if not results.log.exists():
            results.load(
                pending_uploads.where(F.col("uploaded_at") < lit(first_load_end))
            )
            pending_uploads = pending_uploads.where(
                F.col("uploaded_at") >= lit(first_load_end)
            )
        results.stage(pending_uploads)
        results.deliver_amounts()
        OutputStore(spark, settings).results.deliver()

    run_concurrently(spark, [run_labelling, partial(load_forecasts, uploads)])
    get_table_name = portfolio.outputs.names.name
    score_cols = [
        col
        for suffix in (CLASS_SUFFIX, AMOUNT_SUFFIX, "")
        for col in horizon_column_names(settings.horizons, suffix)
    ]
    return spark.sql(f"""
        SELECT classes.order_id, classes.account_id, risks.account_id AS resolved_account_id, {", ".join(score_cols)}
        FROM {get_table_name(results.classes)} classes
        JOIN {get_table_name(results.amounts)} amounts
          ON amounts.order_id = classes.order_id AND amounts.account_id <=> classes.account_id
        LEFT JOIN {get_table_name(portfolio.order_risk)} risks ON risks.order_id = classes.order_id
        """)


def export_sorted_forecasts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    max_files: int = 8,
) -> DataFrame:
    """Export the published forecasts as files sorted by order and account, overwriting any previous export.

    An order never spans two files, so :func:`find_exported_forecasts` reads one file per order. Returns the rows read
    back from the export, with their ``file_no`` and overall ``position``.
    """
    portfolio = Portfolio(spark, source, settings)
    export_table = _get_export_table(portfolio.outputs, max_files)
    rows = export_table.replace(
        materialize(
            pivot_scores(
                first_uploads(portfolio.uploads), settings.horizons, _ID_COLUMNS
            )
        )
    )
    # There is only one row per file, so a single window partition is safe.
    file_window = Window.partitionBy(expr("row_count > 0")).orderBy("first_key")
    file_offsets = export_table.ranges().select(
        "file",
        row_number().over(file_window).alias("file_no"),
        (F.sum("row_count").over(file_window) - F.col("row_count")).alias(
            "rows_before"
        ),
    )
    indexed_rows = rows.selectExpr("*", FILE_PATH_EXPR, "_metadata.row_index").join(
        broadcast_if_small(file_offsets), "file"
    )
    return indexed_rows.selectExpr(
        "rows_before + row_index + 1 AS position", "file_no", *rows.columns
    )


def find_exported_forecasts(
    spark: SparkSession, settings: Settings, order_ids: Sequence[str]
) -> DataFrame:
    """Look up exported forecasts by exact order ID, reading only files whose key range contains a requested ID."""
    lookup_keys = spark.range(1, numPartitions=1).select(
        explode(lit(list(order_ids)).cast("array<string>"))
    )
    return _get_export_table(OutputStore(spark, settings)).search(lookup_keys)[0]


def _get_export_table(
    outputs: OutputStore, max_files: int | None = None
) -> SortedTable:
    return SortedTable(outputs.folder / "forecast_export", _ID_COLUMNS, max_files)


def _log_loads(load_log: Table, results: ResultTables, first_week: date) -> None:
    """Record metrics for loads not yet logged. They are derived from the forecast log, so they survive interruptions."""
    # Skip version 1 of the forecast log, which is the empty table.
    for version in range(
        load_log.properties.get("log_version", 1) + 1, results.log.version + 1
    ):
        rows, metadata = results.logged_in(version)
        load_stats = {"stored_keys": metadata["stored_keys"], **metadata["reading"]}
        entries = (
            rows.where(
                isnotnull("upload_id") & (F.col("uploaded_at") >= lit(first_week))
            )
            .groupBy(week_start("uploaded_at").alias("week_start"))
            .agg(
                *(
                    expr(f"{count_sql} AS {name}")
                    for name, count_sql in _LOAD_COUNT_AGGREGATES.items()
                )
            )
            .selectExpr(
                "*", *(f"{value:d}L AS {name}" for name, value in load_stats.items())
            )
        )
        agg_exprs = (
            f"{'max' if name.startswith('stored_') else 'sum'}({name}) AS {name}"
            for name in entries.columns[1:]
        )
        merged_entries = (
            load_log.read()
            .unionByName(entries)
            .groupBy("week_start")
            .agg(*map(expr, agg_exprs))
        )
        load_log.replace(merged_entries, log_version=version)
