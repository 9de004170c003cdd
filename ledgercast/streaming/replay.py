"""Backfill a streaming job by replaying historical data in arrival order."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgercast.operators.relational import arrival_period_index
from ledgercast.runtime.files import Location
from ledgercast.runtime.session import run_concurrently
from ledgercast.sources.schemas import get_arrival_column
from ledgercast.sources.versions import StaleOutputError, VersionedOutput
from ledgercast.streaming.io import read_stream

# Periods with more Parquet data than this are split into several batches to limit the work lost on a restart.
MAX_BATCH_BYTES = 64 << 30


def replay(
    history: Mapping[str, DataFrame],
    landing: Location,
    start_query: Callable[[dict[str, DataFrame]], StreamingQuery],
    periods: int,
) -> None:
    """Publish source tables to ``landing`` one period at a time, running the streaming job after each.

    ``start_query`` receives one stream per table and returns a query that stops once it has caught up. It
    is called for every period and resumes from its checkpoint. The history is partitioned only once and
    each period is published atomically, so an interrupted replay is safe to rerun. Rows added to the
    history since it was partitioned are published as one extra increment; removed rows raise an error.
    """
    spark = landing.spark
    pending_dir = landing / "waiting"
    row_counts = dict(
        zip(
            history,
            run_concurrently(spark, [df.count for df in history.values()]),
            strict=True,
        )
    )
    if not pending_dir.exists():
        staging_dir = landing.new_child("draft")
        run_concurrently(
            spark,
            [
                partial(_cut, df, name, staging_dir / name, periods)
                for name, df in history.items()
            ],
        )
        VersionedOutput(staging_dir / "sizes").publish(row_counts)
        staging_dir.publish_as(pending_dir)
    for name in history:
        (landing / name).make_folder()
    streams = {
        name: read_stream(
            spark,
            (landing / name).path,
            df.schema,
            maxBytesPerTrigger=str(MAX_BATCH_BYTES),
        )
        for name, df in history.items()
    }
    for period in range(periods):
        for name in history:
            period_dir = pending_dir / name / f"arrival_period={period}"
            if period_dir.exists():
                period_dir.publish_as(landing / name / f"period-{period}")
        start_query(streams).awaitTermination()
    replayed_counts = VersionedOutput(pending_dir / "sizes")
    if changed_tables := [
        name for name in history if row_counts[name] != replayed_counts.record()[name]
    ]:
        run_concurrently(
            spark,
            [
                partial(_deliver_new_rows, history[name], landing, name)
                for name in changed_tables
            ],
        )
        replayed_counts.publish(row_counts)
        start_query(streams).awaitTermination()


def _deliver_new_rows(rows: DataFrame, landing: Location, table: str) -> None:
    folder = landing / table
    reader = landing.spark.read.schema(rows.schema).option("recursiveFileLookup", True)
    replayed_df = reader.parquet(
        *(
            (folder / name).path
            for name in folder.children()
            if name.startswith("period-")
        )
    )
    if not replayed_df.exceptAll(rows).isEmpty():
        raise StaleOutputError(
            f"{table} has lost rows that were streamed; give the job a new output folder"
        )
    staging_dir = landing.new_child("period")
    rows.exceptAll(reader.parquet(folder.path)).write.parquet(staging_dir.path)
    staging_dir.publish_as(folder / staging_dir.name)


def _cut(rows: DataFrame, table: str, folder: Location, periods: int) -> None:
    """Write each arrival period with a separate scan. A single partitioned write would sort every task's rows."""
    period_col = arrival_period_index(rows, get_arrival_column(table), periods)
    non_empty_periods = {
        period for (period,) in rows.select(period_col).distinct().collect()
    }
    # Write a file even for an empty history, so that the job receives a batch and creates its table.
    for period in non_empty_periods | {0}:
        rows.where(period_col == period).write.parquet(
            (folder / f"arrival_period={period}").path
        )
