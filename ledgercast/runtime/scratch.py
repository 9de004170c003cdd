"""Intermediate results, materialized in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgercast.functions.keys import quoted
from ledgercast.runtime.files import Location, ScratchFolder

SMALL_ROW_GROUPS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

_scoped_scratch_folders: ContextVar[list[ScratchFolder]] = ContextVar(
    "short_lived_scratch"
)


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not folder and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="ledgercast-"))
    return Location(spark, folder or sc.getCheckpointDir())


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), large_rows: bool = False
) -> DataFrame:
    """Write a DataFrame to the checkpoint directory as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike a cache or an RDD checkpoint, it
    also allows column pruning downstream and gives the planner accurate size statistics.
    Set ``large_rows`` if a row may take megabytes, so that data is written and read in small row groups.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(get_checkpoint_folder(spark))
    _scoped_scratch_folders.get([]).append(folder)
    writer = rows.write.options(**SMALL_ROW_GROUPS) if large_rows else rows.write
    writer.partitionBy(*partition_by).mode("append").parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    return (
        materialized_df.selectExpr(*map(quoted, rows.columns))
        if partition_by
        else materialized_df
    )


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete everything materialized inside the block on exit. Intended for long-running applications."""
    token = _scoped_scratch_folders.set([])
    try:
        yield
    finally:
        for folder in _scoped_scratch_folders.get():
            folder.discard()
        _scoped_scratch_folders.reset(token)
