"""Resumable end-to-end pipeline for labelling, training and forecasting."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgercast.operators.labels import REGRESSOR_GROUP
from ledgercast.operators.relational import union_all
from ledgercast.plans import training
from ledgercast.plans.forecasting import stage_new_forecasts
from ledgercast.plans.labelling import LabelledPortfolio
from ledgercast.settings import DEFAULT_SETTINGS, Settings
from ledgercast.sources.inputs import Source, get_source_identifier
from ledgercast.sources.outputs import OutputStore
from ledgercast.sources.versions import VersionedOutput
from ledgercast.sources.warehouse import Warehouse
from ledgercast.sources.warehouse_results import WarehouseResults

logger = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession,
    source: Source,
    settings: Settings,
    stop_after: str | None = None,
    warehouse: Warehouse | str | None = None,
) -> list[str]:
    """Run the stages not yet completed in ``settings.output_dir`` and return their names.

    Stages exchange data only through stored outputs. Each is checkpointed with its source and settings once its
    outputs are published. If the source or settings change, that stage and all downstream stages rerun, so
    changing only the forecast window reuses the labels and models. When an incomplete run is resumed, open-ended
    windows still end on the date that run began. If ``warehouse`` is given, a final stage loads the forecasts
    into its result tables.
    """
    folder = OutputStore(spark, settings).folder
    progress = VersionedOutput(folder / "progress")
    checkpoint = progress.record() if progress.exists() else {"finished": []}
    run_date = checkpoint.get("unfinished_since") or date.today().isoformat()
    settings = _with_closed_windows(
        replace(settings, output_dir=folder.path), date.fromisoformat(run_date)
    )
    portfolio = LabelledPortfolio(spark, source, settings)
    portfolio.check_sources()
    stages = _build_stages(portfolio, warehouse)
    if stop_after is not None and stop_after not in stages:
        raise ValueError(f"stop_after must be one of {list(stages)}")
    completed, executed = [], []
    for name, run_stage in stages.items():
        source_id = get_source_identifier(warehouse if name == "warehouse" else source)
        completed.append(
            {
                "stage": name,
                "place": source_id,
                "settings": _get_stage_settings(name, settings),
            }
        )
        if completed != checkpoint["finished"][: len(completed)]:
            logger.info("Starting the stage %s", name)
            run_stage()
            executed.append(name)
            progress.publish(
                {
                    "finished": completed,
                    "unfinished_since": (
                        run_date if len(completed) < len(stages) else None
                    ),
                }
            )
        if name == stop_after:
            break
    # Register the tables again, since the catalog may have been created after the skipped stages ran.
    portfolio.outputs.show(portfolio.order_risk, portfolio.encodings)
    portfolio.outputs.results.show()
    return executed


def full_scoring_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    pause_after: str = "forecast_amount",
) -> DataFrame:
    """Run labelling, training and forecasting in two passes, and summarize the stored outputs.

    The first pass stops after ``pause_after``, by default between the two result table writes, the worst point
    for an interruption. ``reused`` indicates that the second pass left an output unchanged, so every run
    also exercises resumption. Use :func:`run_stages` to run the same pipeline in a single pass.
    """
    portfolio = LabelledPortfolio(spark, source, settings)
    settings = replace(settings, output_dir=portfolio.outputs.folder.path)
    model_store = portfolio.model_store
    results = portfolio.outputs.results
    outputs = {
        ("label", "order_risk"): [portfolio.order_risk],
        ("label", "encodings"): [portfolio.encodings],
        ("train", "models"): [model_store.classifiers, model_store.regressors],
        ("train", "scalers"): [model_store.scalers],
        ("train", "reports"): [
            portfolio.outputs.report(name) for name in training.REPORTS
        ],
        ("forecast", "forecast_amount"): [results.amounts],
        ("forecast", "forecast_class"): [results.classes],
    }
    run_stages(spark, source, settings, stop_after=pause_after)
    versions_at_pause = {
        key: [part.version for part in parts] for key, parts in outputs.items()
    }
    run_stages(spark, source, settings)
    return union_all(
        _list_output_entries(spark, output, parts).selectExpr(
            f"'{stage}' AS stage",
            f"'{output}' AS output",
            "count(*) AS entries",
            f"{versions_at_pause[stage, output] == [part.version for part in parts]} AS reused",
        )
        for (stage, output), parts in outputs.items()
    )


def _build_stages(
    portfolio: LabelledPortfolio, warehouse: Warehouse | str | None
) -> dict[str, Callable[[], object]]:
    results = portfolio.outputs.results
    return {
        "order_risk": portfolio.store_order_risk,
        "encodings": portfolio.store_encodings,
        "models": lambda: training.train_all(portfolio),
        "evaluation": lambda: training.evaluate_and_release(portfolio),
        "scoring": lambda: stage_new_forecasts(portfolio),
        "forecast_amount": results.deliver_amounts,
        "forecast_class": results.deliver_classes,
        "quarantine": results.deliver_refusals,
        "verification": results.verify,
        **(
            {"warehouse": lambda: _load_new_forecasts(warehouse, portfolio.outputs)}
            if warehouse
            else {}
        ),
    }


def _load_new_forecasts(warehouse: Warehouse | str, outputs: OutputStore) -> None:
    """Incrementally load the forecasts inserted into the result tables since this warehouse's last load."""
    log = outputs.results.log
    deliveries = VersionedOutput(outputs.folder / "warehouse_deliveries")
    delivered_versions = deliveries.record() if deliveries.exists() else {}
    new_forecasts = outputs.results.inserted_since(
        delivered_versions.get(get_source_identifier(warehouse), 0)
    )
    WarehouseResults(warehouse, outputs.folder, outputs.results.horizons).load(
        new_forecasts
    )
    deliveries.publish(
        delivered_versions | {get_source_identifier(warehouse): log.version}
    )


def _with_closed_windows(settings: Settings, run_date: date) -> Settings:
    windows = {
        name: getattr(settings, name) for name in ("label_window", "forecast_window")
    }
    closed_windows = {
        name: replace(window, end=window.end or max(run_date, window.start))
        for name, window in windows.items()
    }
    return replace(settings, **closed_windows)


def _get_stage_settings(stage: str, settings: Settings) -> dict[str, Any]:
    """Return the settings that a stage's outputs depend on."""
    ignored_keys = {"output_dir", "namespace"} | (
        set() if stage == "scoring" else {"forecast_window"}
    )
    return {
        name: value
        for name, value in settings.to_dict().items()
        if name not in ignored_keys
    }


def _list_output_entries(spark: SparkSession, output: str, parts: list) -> DataFrame:
    """Return one row per stored entry of an output: a model, report, scaler group or table row."""
    if output == "models":
        files = [
            part.location / model["path"]
            for part in parts
            for model in part.record()["models"]
        ]
    elif output == "reports":
        files = [report.file for report in parts]
    else:
        rows = parts[0].read()
        return rows.select(*REGRESSOR_GROUP).distinct() if output == "scalers" else rows
    return spark.range(sum(file.exists() for file in files), numPartitions=1)
