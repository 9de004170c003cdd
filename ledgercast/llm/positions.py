"""Skew-tolerant row numbering for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, spark_partition_id, struct
from pyspark.sql.types import StructType

from ledgercast.llm.tasks import map_batches
from ledgercast.operators.joins import broadcast_if_small
from ledgercast.runtime.scratch import materialize


def row_number_within_group(
    df: DataFrame, group_col: str, order_by: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return ``group_col``, the ``keep`` columns and each row's 1-based ``position`` within its group.

    Rows are ordered by ``order_by``, nulls first. A single range sort produces partitions of similar size, regardless
    of group boundaries. Each partition numbers its own rows, and a group that continues from earlier partitions is
    offset by its row count in them. ``group_col`` must not contain nulls, and ``df`` is scanned twice.
    """
    # Break ties on the input partition id, so that identical rows do not all land in one partition.
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        group_col, *order_by, "_origin"
    )
    sorted_df = partitioned_df.sortWithinPartitions(group_col, *order_by).select(
        group_col, *keep
    )

    def add_row_numbers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_position = None, 0
        for batch in filter(len, batches):
            keys = batch[group_col]
            indices = np.arange(len(batch))
            is_group_start = np.append(
                True, pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
            )
            starts = np.maximum.accumulate(np.where(is_group_start, indices, 0))
            positions = (
                indices
                - starts
                + 1
                + np.where(
                    starts == 0, last_position * (keys[0].as_py() == last_key), 0
                )
            )
            last_key = keys[-1].as_py()
            last_position = positions[-1]
            yield batch.append_column("position", pa.array(positions))

    schema = StructType([*sorted_df.schema]).add("position", "long")
    numbered_df = materialize(
        map_batches(sorted_df, add_row_numbers, schema).withColumn(
            "_slice", spark_partition_id()
        )
    )
    # Only the last row of each partition is kept, so a single window over all of them is safe.
    last_rows_df = (
        numbered_df.groupBy("_slice")
        .agg(F.max(struct(group_col, "position")).alias("tail"))
        .select("_slice", "tail.*")
    )
    offsets_df = last_rows_df.select(
        group_col,
        lead("_slice")
        .over(Window.partitionBy(expr("position > 0")).orderBy("_slice"))
        .alias("_slice"),
        F.sum("position")
        .over(Window.partitionBy(group_col).orderBy("_slice"))
        .alias("_earlier"),
    )
    joined_df = numbered_df.join(
        broadcast_if_small(offsets_df), [group_col, "_slice"], "left"
    )
    return joined_df.select(
        group_col, *keep, expr("position + coalesce(_earlier, 0) AS position")
    )
