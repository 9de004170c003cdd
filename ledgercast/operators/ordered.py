"""Exact running totals, ranks and quantiles for groups that are too large for a single task.

A window partitioned by horizon would sort one eleventh of all rows in one task, and ``percentile`` would
hold them in that task's memory. Instead, the sort order is split into slices. Per-slice totals give each
slice's starting offset, so no window has to span more than one slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from ledgercast.operators.joins import broadcast_if_small
from ledgercast.runtime.scratch import materialize
from ledgercast.runtime.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"
# Log-scale buckets, 0.4% wide, whose index is non-decreasing in the value. Spark sorts NaN last.
_VALUE_CELL_SQL = (
    "floor(nanvl(signum(value) * log1p(abs(value * 64D)) * 256, double('inf')))"
)


def running_totals(
    rows: DataFrame, by: Sequence[str], order: str, amounts: Sequence[str]
) -> DataFrame:
    """Replace each column in ``amounts`` with its cumulative sum per group, including the current row.

    ``rows`` must be unique on ``by`` and ``order``, with no nulls in ``by`` or ``amounts``.
    """
    sliced_df = _slice_by_range(rows, [*by, order])
    slice_totals = sliced_df.groupBy(*by, SLICE_COLUMN).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    offset_window = Window.partitionBy(*by).orderBy(SLICE_COLUMN)
    slice_offsets = slice_totals.select(
        *by,
        SLICE_COLUMN,
        *(
            (F.sum(name).over(offset_window) - col(name)).alias(f"_start_{name}")
            for name in amounts
        ),
    )
    cumulative_window = _cumulative_slice_window(by, [order])
    partial_sums = sliced_df.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in amounts}
    )
    return partial_sums.join(
        broadcast_if_small(slice_offsets), [*by, SLICE_COLUMN]
    ).selectExpr(
        *(
            f"{name} + _start_{name} AS {name}" if name in amounts else name
            for name in rows.columns
        )
    )


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their 1-based ``position``. ``order`` must have no ties.

    Each group is pruned to candidates before it is shuffled to a single task. Spark does this per input partition,
    but only for ``n`` up to its window group limit threshold. Above that, the candidates are the top rows of
    each hash bucket.
    """

    def limit_per_group(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn("position", position).where(f"position <= {n:d}")

    spark = rows.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = limit_per_group(
            rows, *by, pmod(xxhash64(*rows.columns), lit(get_shuffle_partitions(spark)))
        )
    return limit_per_group(rows, *by)


def select_rows_at_ranks(
    sliced_df: DataFrame, by: Sequence[str], order: Sequence[str], ranks: Column
) -> DataFrame:
    """Return each group's row at each requested 1-based ``rank``, with the group's ``row_count``.

    ``sliced_df`` must have a ``SLICE_COLUMN`` that is non-decreasing along ``order``, and a ``weight``: the
    number of ranks the row occupies. ``ranks`` is an array computed from ``row_count``. Only slices that
    contain a requested rank are shuffled and sorted.
    """
    slice_sizes = sliced_df.groupBy(*by, SLICE_COLUMN).agg(expr("sum(weight) AS _size"))
    target_slices = (
        _locate_ranks(slice_sizes, by, ranks).where("_wanted").drop("_wanted")
    )
    return (
        sliced_df.join(broadcast_if_small(target_slices), [*by, SLICE_COLUMN])
        .withColumn(
            "_reach",
            col("_start") + F.sum("weight").over(_cumulative_slice_window(by, order)),
        )
        .withColumn("rank", explode("_ranks"))
        .where("rank > _reach - weight AND rank <= _reach")
        .select(*by, *order, "rank", "row_count")
    )


def exact_quantiles(
    df: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's ``row_count`` and one column per named quantile of the non-null ``value``.

    Quantile p is linearly interpolated at position ``p * (n - 1)`` of the sorted values. If a ``weight``
    column exists, each row counts that many times. Equal values are aggregated before the first shuffle,
    so even a value shared by a third of the rows causes no skew. ``by`` must not contain nulls.
    """
    weight_sql = "sum(weight)" if "weight" in df.columns else "count(*)"
    counts = (
        df.where("value IS NOT NULL")
        .groupBy(*by, "value")
        .agg(expr(f"{weight_sql} AS weight"))
    )
    positions = {
        name: _quantile_position_sql(probability)
        for name, probability in quantiles.items()
    }
    ranked_df = select_rows_at_ranks(
        _slice_by_range(counts, [*by, "value"]),
        by,
        ["value"],
        _bracketing_ranks(quantiles.values()),
    )

    def interpolate(position: str) -> Column:
        lower = f"max(IF(rank = floor({position}) + 1, value, NULL))"
        upper = f"max(IF(rank = ceil({position}) + 1, value, NULL))"
        return expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")

    return ranked_df.groupBy(*by, "row_count").agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )


def compress_for_quantiles(
    df: DataFrame, by: Sequence[str], probabilities: Iterable[float]
) -> DataFrame:
    """Compress to rows of ``by``, ``value`` and ``weight``, preserving the count and exact quantiles at ``probabilities``.

    Values are counted in narrow buckets. A bucket containing a required rank keeps all its values; any other is
    reduced to one weighted row. ``df`` must be unweighted and is scanned twice, so it should be cheap to read.
    """
    bucketed_df = df.where("value IS NOT NULL").selectExpr(
        *by, "value", f"{_VALUE_CELL_SQL} AS {SLICE_COLUMN}"
    )
    bucket_sizes = bucketed_df.groupBy(*by, SLICE_COLUMN).agg(
        expr("count(*) AS _size"), expr("min(value) AS value")
    )
    buckets = materialize(
        _locate_ranks(bucket_sizes, by, _bracketing_ranks(probabilities))
    )
    exact_df = bucketed_df.join(
        broadcast_if_small(buckets.where("_wanted").select(*by, SLICE_COLUMN)),
        [*by, SLICE_COLUMN],
        "left_semi",
    )
    aggregated_df = buckets.where("NOT _wanted").selectExpr(
        *by, "value", "_size AS weight"
    )
    return exact_df.selectExpr(*by, "value", "1L AS weight").unionByName(aggregated_df)


def _quantile_position_sql(share: float) -> str:
    return f"({share!r}D * (row_count - 1))"


def _bracketing_ranks(probabilities: Iterable[float]) -> Column:
    ranks = (
        f"floor({position}) + 1, ceil({position}) + 1"
        for position in map(_quantile_position_sql, probabilities)
    )
    return expr(f"array({', '.join(ranks)})")


def _locate_ranks(
    slice_sizes: DataFrame, by: Sequence[str], ranks: Column
) -> DataFrame:
    """Add each slice's ``_start`` offset and its group's ``row_count`` and ``_ranks``.

    ``_wanted`` flags the slices that contain one of those ranks.
    """
    group_window = Window.partitionBy(*by)
    start_offset = F.sum("_size").over(group_window.orderBy(SLICE_COLUMN)) - col(
        "_size"
    )
    return (
        slice_sizes.withColumns(
            {"_start": start_offset, "row_count": F.sum("_size").over(group_window)}
        )
        .withColumn("_ranks", array_distinct(ranks))
        .withColumn(
            "_wanted",
            expr("exists(_ranks, rank -> rank > _start AND rank <= _start + _size)"),
        )
    )


def _slice_by_range(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition into slices of similar size. The bounds are sampled, so the result is materialized."""
    return materialize(
        rows.repartitionByRange(*order).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def _cumulative_slice_window(by: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*by, SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
