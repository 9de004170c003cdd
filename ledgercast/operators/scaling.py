"""Robust and min-max scaling by group.

A *scalers* DataFrame has one row per group and ``col_name``, with a ``center`` and a ``scale``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from ledgercast.functions.keys import quoted
from ledgercast.operators.joins import broadcast_if_small
from ledgercast.operators.ordered import compress_for_quantiles, exact_quantiles
from ledgercast.operators.relational import unpivot_columns
from ledgercast.operators.sketches import estimate_quantiles

_QUARTILES = {"q25": 0.25, "center": 0.5, "q75": 0.75}
_SCALE_SQL = "IF(q75 = q25, {unit!r}D, q75 - q25) AS scale"


def robust_scalers(
    values: DataFrame, by: Sequence[str], unit: float = 1.0
) -> DataFrame:
    """Compute the exact median and interquartile range of ``value`` per group, using ``weight`` if present.

    The scale falls back to ``unit`` when the range is zero.
    """
    return exact_quantiles(values, by, _QUARTILES).selectExpr(
        *by, "row_count", "center", _SCALE_SQL.format(unit=unit)
    )


def compress_for_scalers(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compress ``values`` to fewer, weighted rows with the same :func:`robust_scalers`. Scans the input twice."""
    return compress_for_quantiles(values, by, _QUARTILES.values())


def estimate_robust_scalers(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Approximate :func:`robust_scalers` for multiple columns in a single pass, using quantile sketches."""
    quartiles = estimate_quantiles(df, columns, by, _QUARTILES)
    return quartiles.selectExpr(
        *by, "col_name", "row_count", *_QUARTILES, _SCALE_SQL.format(unit=1.0)
    )


def fit_minmax_scalers(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Fit scalers that map each column to [0, 1] within each group. A constant column maps to 0."""
    quoted_cols = list(map(quoted, columns))
    ranges = df.groupBy(*by).agg(
        *(expr(f"array(min({name}), max({name})) AS {name}") for name in quoted_cols)
    )
    return ranges.select(*by, unpivot_columns(columns, "col_name", "ends")).selectExpr(
        *by,
        "col_name",
        "ends[0] AS center",
        "IF(ends[1] = ends[0], 1D, ends[1] - ends[0]) AS scale",
    )


def attach_scalers(
    df: DataFrame, scalers: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Join each row to its group's scalers for ``columns``, for :func:`scale_column` and :func:`unscale_column`."""
    indexed_scalers = scalers.withColumn(
        "_place", array_position(lit(list(columns)), col("col_name"))
    )
    pivot_aggs = (
        expr(
            f"max(IF(_place = {index}, {statistic}, NULL)) AS {_scaler_column_name(column, statistic)}"
        )
        for index, column in enumerate(columns, 1)
        for statistic in ("center", "scale")
    )
    return df.join(
        broadcast_if_small(indexed_scalers.groupBy(*by).agg(*pivot_aggs)),
        list(by),
        "left",
    )


def scale_column(column: str, value: Column | None = None) -> Column:
    """Apply the column's ``(value - center) / scale``. ``value`` defaults to the column and must be in its units."""
    value = expr(quoted(column)) if value is None else value
    return (value - expr(_scaler_column_name(column, "center"))) / expr(
        _scaler_column_name(column, "scale")
    )


def unscale_column(column: str, value: Column) -> Column:
    """Convert a scaled ``value`` back to the column's original units."""
    return value * expr(_scaler_column_name(column, "scale")) + expr(
        _scaler_column_name(column, "center")
    )


def apply_scalers(
    df: DataFrame, scalers: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Replace ``columns`` with their scaled values, without refitting or clipping."""
    if not columns:
        return df
    joined_df = attach_scalers(df, scalers, columns, by)
    return joined_df.withColumns(
        {name: scale_column(name) for name in columns}
    ).selectExpr(*map(quoted, df.columns))


def _scaler_column_name(column: str, statistic: str) -> str:
    return quoted(f"_{statistic}_{column}")
