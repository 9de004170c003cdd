"""Approximate aggregates from mergeable sketches. Each takes one pass and shuffles sketches rather than rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    when,
    xxhash64,
)

from ledgercast.functions.dates import month_start
from ledgercast.functions.keys import quoted
from ledgercast.operators.relational import unpivot_columns

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard errors.
REGISTER_BITS = 14
# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Estimate each named quantile per group and ``col_name``, along with the exact ``row_count``."""
    quoted_cols = list(map(quoted, columns))
    probabilities = ", ".join(f"{probability!r}D" for probability in quantiles.values())
    sketches = df.groupBy(*by).agg(
        expr("count(*) AS row_count"),
        *(
            expr(
                f"percentile_approx({name}, array({probabilities}), {QUANTILE_ACCURACY}) AS {name}"
            )
            for name in quoted_cols
        ),
    )
    return sketches.select(
        *by, "row_count", unpivot_columns(columns, "col_name", "estimates")
    ).selectExpr(
        *by,
        "col_name",
        "row_count",
        *(f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)),
    )


def estimate_category_growth(orders: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct categories for each feature.

    Values are hashed first because the sketch would otherwise ignore nulls and empty strings.
    """
    quoted_cols = list(map(quoted, features))
    monthly_sketches = (
        orders.where("recorded_at IS NOT NULL")
        .groupBy(month_start("recorded_at").alias("order_month"))
        .agg(
            *(
                expr(f"hll_sketch_agg(xxhash64({name}), {REGISTER_BITS}) AS {name}")
                for name in quoted_cols
            )
        )
        .select("order_month", unpivot_columns(features, "feature", "sketch"))
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("feature").orderBy("order_month")
    )
    return monthly_sketches.select(
        "feature",
        "order_month",
        hll_sketch_estimate("sketch").alias("month_categories"),
        hll_sketch_estimate(cumulative_sketch).alias("categories_so_far"),
    )


def estimate_trailing_distinct(
    df: DataFrame,
    date_col: str,
    value_col: str,
    conditions: Mapping[str, Column],
    window_days: int,
) -> DataFrame:
    """Estimate the distinct count of ``value_col`` over the ``window_days`` days ending on each date in ``df``.

    ``conditions`` maps each output column to its row filter. Dates are split into blocks of ``window_days``,
    so every trailing window is a suffix of one block plus a prefix of the next. Two cumulative unions per
    block then cover all windows, and each daily sketch is merged twice instead of ``window_days`` times.
    """
    daily_sketches = df.groupBy(date_col).agg(
        *(
            hll_sketch_agg(when(condition, xxhash64(value_col)), REGISTER_BITS).alias(
                name
            )
            for name, condition in conditions.items()
        )
    )
    # Emit each day twice: in its own block at its date, and in the next block at the last date whose window includes it.
    block_sketches = daily_sketches.selectExpr(
        "*", "explode(array(false, true)) AS carried"
    ).selectExpr(
        "*",
        f"floor(unix_date({date_col}) / {window_days}) + CAST(carried AS INT) AS block",
        f"unix_date({date_col}) + IF(carried, {window_days - 1}, 0) AS place",
    )
    forward_window = Window.partitionBy("block").orderBy("place")
    backward_window = Window.partitionBy("block").orderBy(desc("place"))

    def estimate_distinct(name: str) -> Column:
        current_block_sketch = hll_union_agg(expr(f"IF(carried, NULL, {name})")).over(
            forward_window
        )
        has_carryover = F.max("carried").over(backward_window)
        previous_block_sketch = hll_union_agg(expr(f"IF(carried, {name}, NULL)")).over(
            backward_window
        )
        trailing_sketch = when(
            has_carryover, hll_union(current_block_sketch, previous_block_sketch)
        ).otherwise(current_block_sketch)
        return when(~col("carried"), hll_sketch_estimate(trailing_sketch)).alias(name)

    return (
        block_sketches.select(date_col, "carried", *map(estimate_distinct, conditions))
        .where("NOT carried")
        .drop("carried")
    )
