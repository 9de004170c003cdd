"""Relational helpers for working with keys and columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import explode, expr, isnotnull, lit, map_from_arrays

from ledgercast.functions.keys import SORT_HASH, quoted, hash_prefixed_key

ID_COLUMNS = {"order_id": "order", "current_order_id": "order", "account_id": "account"}
"""Maps each id column to the kind of id it holds."""


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Deduplicate columns by case-insensitive name, keeping the first occurrence."""
    first_index_by_name: dict[str, int] = {}
    for index, name in enumerate(df.columns):
        first_index_by_name.setdefault(name.lower(), index)
    if len(first_index_by_name) == len(df.columns):
        return df
    indexed_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    return indexed_df.selectExpr(
        *(
            f"_{index} AS {quoted(df.columns[index])}"
            for index in first_index_by_name.values()
        )
    )


def unpivot_columns(columns: Sequence[str], name_col: str, value_col: str) -> Column:
    """Return a generator expression that emits one name-value row per column. The columns must share a type."""
    values = expr(f"array({', '.join(map(quoted, columns))})")
    return explode(map_from_arrays(lit(list(columns)), values)).alias(
        name_col, value_col
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``. Nulls compare as equal."""
    return (
        df.groupBy(*key_cols).agg(expr("count(*) AS row_count")).where("row_count > 1")
    )


def find_any_row(df: DataFrame) -> Row | None:
    """Return any row of a DataFrame that is expected to be empty, or None if there is none.

    Unlike ``first``, this scans all partitions at once.
    """
    return df.selectExpr("first(struct(*))").first()[0]


def drop_ambiguous_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Keep the rows whose non-null key occurs exactly once. All rows with a duplicated key are dropped.

    Uses an aggregation rather than a window, so duplicates are combined before the shuffle.
    """
    value_aggs = [
        expr(f"first({quoted(name)}) AS {quoted(name)}")
        for name in df.columns
        if name.lower() != key_col
    ]
    return (
        df.where(isnotnull(key_col))
        .groupBy(*hash_prefixed_key(key_col))
        .agg(expr("count(*) AS _copies"), *value_aggs)
        .where("_copies = 1")
        .drop("_copies", SORT_HASH)
    )


def null_safe_semi_join(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df``. Nulls compare as equal."""
    return _null_safe_join(df, keys_df, key_cols, "left_semi")


def null_safe_anti_join(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not occur in ``keys_df``. Nulls compare as equal."""
    return _null_safe_join(df, keys_df, key_cols, "left_anti")


def sort_by_output_keys(df: DataFrame) -> DataFrame:
    """Sort globally, in ascending order, by whichever of ``order_id``, ``account_id`` and ``horizon`` are present."""
    sort_cols = [
        name for name in ("order_id", "account_id", "horizon") if name in df.columns
    ]
    return df.orderBy(*sort_cols) if sort_cols else df


def arrival_period_index(df: DataFrame, time_col: str, num_periods: int) -> Column:
    """Return each row's 0-based index among ``num_periods`` date ranges with roughly equal row counts.

    Null timestamps fall in the first period.
    """
    epoch_day = f"unix_date(CAST({time_col} AS DATE))"
    probabilities = ", ".join(
        f"{period / num_periods!r}D" for period in range(1, num_periods + 1)
    )
    end_days = (
        df.selectExpr(
            f"percentile_approx({epoch_day}, array({probabilities}), 100)"
        ).first()[0]
        or []
    )
    index_sql = " + ".join(
        ["0", *(f"CAST({epoch_day} > {end_day} AS INT)" for end_day in end_days[:-1])]
    )
    return expr(f"coalesce({index_sql}, 0)")


def _null_safe_join(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    right_df = keys_df.selectExpr(*(f"{name} AS _other_{name}" for name in key_cols))
    return df.join(
        right_df,
        expr(" AND ".join(f"{name} <=> _other_{name}" for name in key_cols)),
        how,
    )
