"""Data quality checks for the source tables, applied before a run depends on them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, expr, lit, posexplode

from ledgercast.functions.keys import fold_key, quoted
from ledgercast.operators.relational import ID_COLUMNS, union_all


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus blank count and max length for strings.

    All columns are profiled in a single scan, using one grouping set per column.
    """
    quoted_cols = list(map(quoted, df.columns))
    string_cols = [quoted(name) for name, dtype in df.dtypes if dtype == "string"]
    index_cases = " ".join(
        f"WHEN grouping({name}) = 0 THEN {index}"
        for index, name in enumerate(quoted_cols)
    )
    value_counts = (
        df.groupingSets([[name] for name in quoted_cols], *quoted_cols)
        .agg(expr(f"CASE {index_cases} END AS _place"), expr("count(*) AS _copies"))
        .selectExpr(
            "_place",
            "_copies",
            f"{' AND '.join(f'{name} IS NULL' for name in quoted_cols)} AS _is_null",
            f"coalesce({', '.join([*string_cols, 'CAST(NULL AS STRING)'])}) AS _text",
        )
    )
    column_stats = value_counts.groupBy("_place").agg(
        expr("sum(_copies) AS row_count"),
        expr("sum(IF(_is_null, _copies, 0)) AS null_count"),
        expr("count_if(NOT _is_null) AS distinct_count"),
        expr("sum(IF(rtrim(_text) = '', _copies, 0)) AS blank_count"),
        expr("max(length(_text)) AS max_length"),
    )
    is_text = [name in string_cols for name in quoted_cols]
    column_metadata = arrays_zip(
        lit(df.columns).alias("name"), lit(is_text).alias("is_text")
    )
    columns_df = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(column_metadata).alias("_place", "column")
    )
    return (
        columns_df.join(column_stats, "_place", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "blank_count"])
        .selectExpr(
            "column.name AS column_name",
            "row_count",
            "null_count",
            "distinct_count",
            "IF(column.is_text, blank_count, NULL) AS blank_count",
            "max_length",
        )
    )


def profile_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each duplicated non-null key with its ``row_count`` and number of distinct row ``versions``."""
    versions = (
        df.dropna(subset=list(key_cols))
        .groupBy(*map(quoted, df.columns))
        .agg(expr("count(*) AS _copies"))
    )
    return (
        versions.groupBy(*key_cols)
        .agg(expr("sum(_copies) AS row_count"), expr("count(*) AS versions"))
        .where("row_count > 1")
    )


def find_spelling_collisions(tables: Iterable[DataFrame]) -> DataFrame:
    """Find order and account ids with multiple spellings, and report the most frequent spelling of each."""
    id_dfs = []
    for df in tables:
        stack_args = [
            f"'{ID_COLUMNS[name.lower()]}', {name}"
            for name in df.columns
            if name.lower() in ID_COLUMNS
        ]
        id_dfs.append(
            df.selectExpr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (kind, spelling)"
            )
        )
    return (
        union_all(id_dfs)
        .where("spelling IS NOT NULL")
        .groupBy("kind", "spelling")
        .agg(expr("count(*) AS cells"))
        .groupBy("kind", fold_key("spelling").alias("folded_key"))
        .agg(
            expr("count(*) AS spellings"),
            expr("sum(cells) AS occurrences"),
            expr("min(struct(-cells, spelling)).spelling AS usual_spelling"),
        )
        .where("spellings > 1")
    )
