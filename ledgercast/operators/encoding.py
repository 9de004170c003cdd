"""Target encoding: replace each category with the mean risk and loss rate of its orders.

Encodings are plain conditional means, without a prior or smoothing. They are derived from *category totals*,
which are exact, additive integers. A single aggregation therefore fits every feature and horizon,
and stored totals can be updated incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, first, lit
from pyspark.sql.types import LongType

from ledgercast.functions.amounts import exact_sum_sql
from ledgercast.functions.horizons import (
    horizon_element,
    horizon_element_sql,
    horizon_array,
    explode_horizons,
)
from ledgercast.functions.keys import quoted
from ledgercast.operators.categories import (
    Feature,
    MissingFeatureError,
    measure_features,
    unpivot_features,
)
from ledgercast.operators.joins import find_hot_keys, salted_join
from ledgercast.operators.relational import drop_duplicate_columns, union_all
from ledgercast.runtime.scratch import materialize

LOSS_RATE, MEAN_RISK = "loss_rate", "mean_risk"
CATEGORY_KEY = ("feature", "category")

# Executor memory budget for the broadcast encodings of all features combined.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def category_totals(
    orders: DataFrame,
    features: Sequence[str],
    horizons: int,
    weight: str = "1L",
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate ``row_count`` and the per-horizon ``risk_totals`` and ``loss_counts`` for each category.

    ``orders`` must have a ``risks`` column. A missing risk adds 0 to the total but counts as a loss.
    ``weight`` is a SQL expression; a weight of -1 retracts an order from the totals.
    """
    has_bigint_risks = isinstance(orders.schema["risks"].dataType.elementType, LongType)
    risk_total_sql = (
        exact_sum_sql("_risk{index}") if has_bigint_risks else "sum(_risk{index})"
    )
    weighted_columns = {"_rows": expr(weight)}
    for index in range(horizons):
        weighted_columns[f"_risk{index}"] = expr(
            f"{weight} * coalesce(risks[{index}], 0)"
        )
        weighted_columns[f"_loss{index}"] = expr(
            f"IF(risks[{index}] >= 0, 0, {weight})"
        )
    return (
        unpivot_features(
            orders.withColumns(weighted_columns), features, list(weighted_columns)
        )
        .groupBy(*CATEGORY_KEY)
        .agg(
            expr("sum(_rows) AS row_count"),
            horizon_array(risk_total_sql, horizons).alias("risk_totals"),
            horizon_array("sum(_loss{index})", horizons).alias("loss_counts"),
            *extra_aggs,
        )
    )


def sum_category_totals(totals: DataFrame, horizons: int) -> DataFrame:
    """Sum partial totals into one row per category."""
    return totals.groupBy(*CATEGORY_KEY).agg(
        expr("sum(row_count) AS row_count"),
        horizon_array("sum(risk_totals[{index}])", horizons).alias("risk_totals"),
        horizon_array("sum(loss_counts[{index}])", horizons).alias("loss_counts"),
    )


def with_encodings(totals: DataFrame, horizons: int) -> DataFrame:
    """Add the ``mean_risk`` and ``loss_rate`` arrays. The null category matches no order and gets nulls."""
    mean_risks = horizon_array(
        "try_divide(CAST(get(risk_totals, {index}) AS DOUBLE), 100 * _matches)",
        horizons,
    )
    loss_rates = horizon_array(
        "try_divide(get(loss_counts, {index}), _matches)", horizons
    )
    with_match_counts = totals.withColumn(
        "_matches", expr("IF(category IS NULL, NULL, CAST(row_count AS DOUBLE))")
    )
    return with_match_counts.withColumns(
        {MEAN_RISK: mean_risks, LOSS_RATE: loss_rates}
    ).drop("_matches")


def explode_encodings_by_horizon(totals: DataFrame, horizons: int) -> DataFrame:
    """Convert category totals to rows of ``feature, category, horizon, row_count, mean_risk, loss_rate``."""
    return explode_horizons(with_encodings(totals, horizons), horizons).select(
        *CATEGORY_KEY,
        "horizon",
        "row_count",
        *(horizon_element(kind).alias(kind) for kind in (MEAN_RISK, LOSS_RATE)),
    )


def count_orders_by_sign(
    orders: DataFrame, features: Sequence[str], horizons: int
) -> DataFrame:
    """Count the orders ``in_profit`` and ``in_loss`` per category and horizon, ignoring null risks."""
    return (
        unpivot_features(orders, features, ["risks"])
        .groupBy(*CATEGORY_KEY)
        .agg(
            horizon_array("sum(IF(risks[{index}] >= 0, 1, 0))", horizons).alias(
                "in_profit"
            ),
            horizon_array("sum(IF(risks[{index}] < 0, 1, 0))", horizons).alias(
                "in_loss"
            ),
        )
    )


def compute_known_loss_rates(
    orders: DataFrame, features: Sequence[str], horizons: int
) -> DataFrame:
    """Compute each category's ``loss_rate`` over orders with a known risk, or null if there are none."""
    loss_rates = horizon_array(
        "try_divide(in_loss[{index}], in_loss[{index}] + in_profit[{index}])", horizons
    )
    return count_orders_by_sign(orders, features, horizons).select(
        *CATEGORY_KEY, loss_rates.alias(LOSS_RATE)
    )


@dataclass(frozen=True)
class Encoder:
    """A fitted target encoder.

    Attributes:
        table: One row per feature and category, with a ``loss_rate`` array, a ``mean_risk`` array or both.
        features: The features in model order, with their measured sizes.
        horizons: The length of the encoding arrays.
        version: The stored version that the encodings were loaded from, if any.
    """

    table: DataFrame
    features: tuple[Feature, ...]
    horizons: int
    version: int | None = None

    @classmethod
    def of(
        cls, encodings: DataFrame, features: Sequence[str], horizons: int
    ) -> Encoder:
        """Build an encoder, materializing the encodings by feature so that each lookup reads only its partition."""
        kinds = [kind for kind in (MEAN_RISK, LOSS_RATE) if kind in encodings.columns]
        table = materialize(
            encodings.select(*CATEGORY_KEY, *kinds), partition_by=["feature"]
        )
        return cls(table, measure_features(table, features), horizons)

    def with_mean_risks_of(self, other: Encoder) -> Encoder:
        """Combine this encoder's loss rates with the mean risks of a separately fitted encoder."""
        grouped = union_all(
            [self.table.drop(MEAN_RISK), other.table.drop(LOSS_RATE)]
        ).groupBy(*CATEGORY_KEY)
        merged = grouped.agg(
            *(
                first(kind, ignorenulls=True).alias(kind)
                for kind in (MEAN_RISK, LOSS_RATE)
            )
        )
        return Encoder.of(
            merged,
            list(dict.fromkeys([*self.names, *other.names])),
            min(self.horizons, other.horizons),
        )

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def selected(self, cardinality_limit: int) -> list[str]:
        """Return the names of the features below ``cardinality_limit``. Higher-cardinality features would overfit."""
        return [
            feature.name
            for feature in self.features
            if feature.cardinality < cardinality_limit
        ]

    def encode(
        self,
        orders: DataFrame,
        features: Sequence[str],
        budget_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Replace the categories of ``features`` with their encodings for all horizons, using one join per feature.

        Read the result with :func:`encoded_columns`. Features are matched to columns case-insensitively,
        using the first of any duplicate columns. The smallest lookup tables are broadcast as long as their
        combined size fits ``budget_bytes``. The rest use a shuffle join with hot categories salted.
        """
        orders = drop_duplicate_columns(orders)
        available_columns = {name.lower() for name in orders.columns}
        missing = [
            name
            for name in features
            if name.lower() not in available_columns or name not in self.names
        ]
        if missing:
            raise MissingFeatureError(
                f"The orders or the encodings lack the features {missing}"
            )
        broadcast_features = self._fitting(features, budget_bytes)
        non_null_count_sql = " + ".join(
            ["0", *(f"CAST({quoted(name)} IS NOT NULL AS INT)" for name in features)]
        )
        encoded = orders.withColumn("_given_features", expr(non_null_count_sql))
        kinds = [kind for kind in (MEAN_RISK, LOSS_RATE) if kind in self.table.columns]
        # Run the shuffle joins first, while the rows are still narrow.
        for name in sorted(features, key=lambda name: name in broadcast_features):
            lookup = self.table.where(col("feature") == name).selectExpr(
                f"category AS {quoted(name)}",
                *(f"{kind} AS {_encoded_column_name(name, kind)}" for kind in kinds),
            )
            if name in broadcast_features:
                encoded = encoded.join(broadcast(lookup), name, "left")
            else:
                encoded = salted_join(
                    encoded,
                    lookup,
                    [name],
                    "order_id",
                    hot=find_hot_keys(orders, [name]),
                )
        return encoded.drop(*features)

    def _fitting(self, names: Sequence[str], budget_bytes: int) -> set[str]:
        row_bytes = 16 * self.horizons + 128
        sizes = {
            f.name: f.text_bytes + f.cardinality * row_bytes
            for f in self.features
            if f.name in names
        }
        broadcast_features = set()
        for name in sorted(sizes, key=sizes.get):
            budget_bytes -= sizes[name]
            if budget_bytes >= 0:
                broadcast_features.add(name)
        return broadcast_features


def encoded_columns(features: Sequence[str], kind: str) -> dict[str, Column]:
    """Return each feature's ``kind`` encoding at the row's ``horizon``. Null and unseen categories map to 0."""
    return {name: expr(_encoded_value_sql(name, kind)) for name in features}


def encoded_arrays(features: Sequence[str], kind: str) -> list[Column]:
    """Return each feature's ``kind`` encodings for all horizons. Null and unseen categories map to null."""
    return [expr(_encoded_column_name(name, kind)) for name in features]


def unpivot_encodings(
    encoded: DataFrame, features: Sequence[str], horizons: int
) -> DataFrame:
    """Unpivot encoded orders to one row per order, ``horizon`` and ``kind``, with one column per feature."""
    exploded = explode_horizons(encoded, horizons).withColumn(
        "kind", explode(lit([LOSS_RATE, MEAN_RISK]))
    )
    return exploded.withColumns(
        {
            name: expr(
                f"IF(kind = '{LOSS_RATE}', {_encoded_value_sql(name, LOSS_RATE)}, {_encoded_value_sql(name, MEAN_RISK)})"
            )
            for name in features
        }
    )


def unseen_features(features: Sequence[str]) -> Column:
    """Count an encoded order's non-null categories that have no encoding at the row's ``horizon``."""
    seen_flags = (
        f"CAST({horizon_element_sql(_encoded_column_name(name, LOSS_RATE))} IS NOT NULL AS INT)"
        for name in features
    )
    return expr(" - ".join(["_given_features", *seen_flags])).alias("unseen_features")


def count_unseen(orders: DataFrame, encoder: Encoder) -> DataFrame:
    """Return each ``order_id`` with the number of its non-null categories that have no encoding."""
    encoded = explode_horizons(encoder.encode(orders, encoder.names), 1)
    return encoded.select("order_id", unseen_features(encoder.names))


def _encoded_column_name(feature: str, kind: str) -> str:
    return quoted(f"_{kind}_{feature}")


def _encoded_value_sql(feature: str, kind: str) -> str:
    return f"coalesce({horizon_element_sql(_encoded_column_name(feature, kind))}, 0D)"
