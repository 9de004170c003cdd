"""Conversions between the three formats for per-horizon values.

* packed: one array per row, starting at horizon 1. Used for joins and shuffles, so each key is shuffled once.
* long: one row per horizon, with a ``horizon`` column. Used by models and most results.
* wide: one column per horizon, ``mtt_rk_01``, ``mtt_rk_02``, ... Used by published tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr

# Suffixes for wide-format column names. Risk and mean risk columns have no suffix.
LOSS_RATE_SUFFIX = "_b"
CLASS_SUFFIX = "_c"
AMOUNT_SUFFIX = "_r"

ColumnConverter = Callable[[Column], Column]


def _identity(value: Column) -> Column:
    return value


def horizon_column_names(horizons: int, suffix: str = "") -> list[str]:
    """Return the wide-format column names for horizons 1 to ``horizons``."""
    return [f"mtt_rk_{horizon:02d}{suffix}" for horizon in range(1, horizons + 1)]


def horizon_array(template: str, horizons: int) -> Column:
    """Build an array by formatting a SQL template with each ``{horizon}`` and its zero-based ``{index}``."""
    elements = (
        template.format(horizon=index + 1, index=index) for index in range(horizons)
    )
    return expr(f"array({', '.join(elements)})")


def pack_horizons(
    horizons: int, suffix: str = "", convert: ColumnConverter = _identity
) -> Column:
    """Pack wide-format columns into one array."""
    return array(
        *(convert(expr(name)) for name in horizon_column_names(horizons, suffix))
    )


def unpack_horizons(
    array_col: str,
    horizons: int,
    suffix: str = "",
    convert: ColumnConverter = _identity,
) -> list[Column]:
    """Unpack an array into wide-format columns."""
    return [
        convert(expr(f"{array_col}[{index}]")).alias(name)
        for index, name in enumerate(horizon_column_names(horizons, suffix))
    ]


def explode_horizons(df: DataFrame, horizons: int) -> DataFrame:
    """Explode each row into one row per ``horizon``, without a shuffle. ``horizon_index`` indexes packed arrays."""
    return df.selectExpr(
        "*", f"posexplode(sequence(1, {horizons})) AS (horizon_index, horizon)"
    )


def horizon_element_sql(array_col: str) -> str:
    """Build SQL that selects the array element for a row produced by :func:`explode_horizons`.

    ``get`` with a precomputed index generates no overflow or bounds error handling, which keeps wide projections fast.
    """
    return f"get({array_col}, horizon_index)"


def horizon_element(array_col: str) -> Column:
    """Return :func:`horizon_element_sql` as a column."""
    return expr(horizon_element_sql(array_col))


def has_all_horizons(array_col: str, horizons: int) -> Column:
    """Check whether an array is non-null at every horizon."""
    return expr(
        " AND ".join(f"{array_col}[{index}] IS NOT NULL" for index in range(horizons))
    )


def all_horizons(spark: SparkSession, horizons: int) -> DataFrame:
    """Return one row per ``horizon``, so reports can include horizons that have no data."""
    return spark.range(1, horizons + 1, numPartitions=1).selectExpr(
        "CAST(id AS INT) AS horizon"
    )
