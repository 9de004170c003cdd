"""Discover and profile the categorical (string) features of orders."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit, when
from pyspark.sql.types import StringType

from ledgercast.functions.dates import to_day, month_start
from ledgercast.functions.keys import quoted
from ledgercast.operators.joins import broadcast_if_small
from ledgercast.runtime.scratch import materialize

# IDs are never used as features: a model would overfit by memorizing each account's label.
NON_FEATURE_COLUMNS = ("order_id", "account_id", "client_id")

# Columns that the jobs add alongside the features. Names that start with an underscore are also reserved.
RESERVED_NAMES = frozenset("""
    bill_count depth feature features fold horizon horizon_index is_loss is_test kept kind ledger log_magnitude
    max_abs_scaled order_key order_month predicted_class prediction reason recorded_date resolved_orders
    risk risks sampled scaled_risks sign target trees unseen_features
    """.split())


class MissingFeatureError(ValueError):
    """Raised when orders lack a feature that the encodings or models were fitted on."""


@dataclass(frozen=True)
class Feature:
    """A feature's name, its cardinality (counting null as a category), and the total byte size of its categories."""

    name: str
    cardinality: int
    text_bytes: int


def discover_features(orders: DataFrame, excluded: Iterable[str] = ()) -> list[str]:
    """Return the string feature columns of ``orders`` in schema order, which is also the model input order."""
    excluded_names = {
        name.lower() for name in (*NON_FEATURE_COLUMNS, *map(free_name, excluded))
    }
    string_cols = (
        field.name for field in orders.schema if isinstance(field.dataType, StringType)
    )
    features = [
        name for name in string_cols if free_name(name).lower() not in excluded_names
    ]
    if reserved := [name for name in features if name != free_name(name)]:
        raise ValueError(
            f"The features {reserved} have reserved names; give them their free_name, as the jobs do"
        )
    return features


def free_name(column: str) -> str:
    """Return the name the jobs use for an order column, prefixed if reserved: ``kind`` becomes ``feature_kind``."""
    return (
        f"feature_{column}"
        if column.lower() in RESERVED_NAMES or column.startswith("_")
        else column
    )


def feature_position(features: Sequence[str]) -> Column:
    """Return the 1-based index of the row's ``feature`` in ``features``."""
    return (
        array_position(lit(list(features)), col("feature"))
        .cast("int")
        .alias("feature_no")
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the feature columns into ``feature`` and ``category`` rows, so that one scan covers all features."""
    return df.unpivot(list(id_cols), list(map(quoted, features)), "feature", "category")


def list_categories(orders: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the row count and the first and last seen dates of each feature's categories, including null."""
    return (
        unpivot_features(
            orders.withColumn("_day", to_day("recorded_at")), features, ["_day"]
        )
        .groupBy("feature", "category")
        .agg(
            expr("count(*) AS row_count"),
            expr("min(_day) AS first_seen"),
            expr("max(_day) AS last_seen"),
        )
    )


def compute_feature_sizes(categories: DataFrame) -> DataFrame:
    """Compute each feature's ``cardinality`` and ``text_bytes`` from a DataFrame with one row per category."""
    return categories.groupBy("feature").agg(
        expr("count(*) AS cardinality"),
        expr("coalesce(sum(octet_length(category)), 0) AS text_bytes"),
    )


def measure_features(
    categories: DataFrame, features: Sequence[str]
) -> tuple[Feature, ...]:
    """Collect :func:`compute_feature_sizes` into :class:`Feature` objects, in the order of ``features``."""
    sizes = {name: size for name, *size in compute_feature_sizes(categories).collect()}
    return tuple(Feature(name, *sizes.get(name, (0, 0))) for name in features)


def compute_category_drift(
    orders: DataFrame, features: Sequence[str], baseline_end: date
) -> DataFrame:
    """Compare each month's category distribution with that of the orders recorded before ``baseline_end``.

    ``distance`` is the total variation distance. It equals the sum of the increases in category share, so
    categories that are absent from a month need no rows of their own.
    """
    post_baseline_month = when(
        col("recorded_at") >= lit(baseline_end), month_start("recorded_at")
    )
    dated_orders = orders.where("recorded_at IS NOT NULL").withColumn(
        "order_month", post_baseline_month
    )
    counts = materialize(
        unpivot_features(dated_orders, features, ["order_month"])
        .groupBy("feature", "category", "order_month")
        .agg(expr("count(*) AS orders"))
    )

    def sum_baseline(count_col: str, *partition_cols: str) -> Column:
        return F.sum(expr(f"IF(order_month IS NULL, {count_col}, 0)")).over(
            Window.partitionBy(*partition_cols)
        )

    totals = counts.groupBy("feature", "order_month").agg(
        expr("sum(orders) AS row_count")
    )
    totals = totals.withColumn("baseline_rows", sum_baseline("row_count", "feature"))
    share_increase_sql = (
        "greatest(orders / row_count - try_divide(baseline_orders, baseline_rows), 0D)"
    )
    return (
        counts.withColumn(
            "baseline_orders", sum_baseline("orders", "feature", "category")
        )
        .join(broadcast_if_small(totals), ["feature", "order_month"])
        .groupBy("feature", "order_month", "row_count")
        .agg(
            expr("sum(IF(category IS NULL, orders, 0)) AS null_rows"),
            expr(
                "sum(IF(category IS NOT NULL AND baseline_orders = 0, orders, 0)) AS unseen_rows"
            ),
            expr(
                f"IF(max(baseline_rows) > 0, least(sum({share_increase_sql}), 1D), NULL) AS distance"
            ),
        )
    )
