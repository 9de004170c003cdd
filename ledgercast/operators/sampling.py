"""Exact-size random samples and holdouts that are independent of input partitioning and row order.

Each order id is hashed with the seed, and the lowest hashes in each group are selected. Only each
group's cutoff is computed; rows are then compared against it, so the rows themselves are neither
sorted nor shuffled.

Rows must be unique on ``order_id`` within a group. A row is ineligible, and gets a null flag, if it has
a null in ``order_id`` or ``by``, or fails the SQL predicate ``among``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, get, lit, struct, xxhash64

from ledgercast.functions.keys import quoted
from ledgercast.operators.joins import broadcast_if_small
from ledgercast.operators.ordered import (
    SLICE_COLUMN,
    select_rows_at_ranks,
    running_totals,
)
from ledgercast.runtime.session import get_shuffle_partitions


@dataclass(frozen=True)
class SampleCutoffs:
    """A sample or holdout, represented by the hash and id of the last order selected in each group."""

    lot: dict[str, Column]
    group: list[str]
    cutoffs: DataFrame
    purpose: str

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add the membership flag ``flag_col`` to the source DataFrame, or to any with the same keys."""
        is_selected_sql = "coalesce(_draw < _last_draw OR (_draw = _last_draw AND order_id <= _last_order), false)"
        return (
            df.withColumns(self.lot)
            .join(self.cutoffs, self.group, "left")
            .selectExpr(
                *map(quoted, df.columns),
                f"IF(_takes_part, {is_selected_sql}, NULL) AS {flag_col}",
            )
        )

    def flags(self, groups: Sequence[tuple], group_indices: Sequence[Column]) -> Column:
        """Return an array of the flags :meth:`mark` would give an order, one per index into ``groups``.

        The group values must match the types of the grouping columns. An out-of-range index yields false.
        """
        cutoffs_by_group = {
            row[:-3]: row[-2:]
            for row in self.cutoffs.select(
                *self.group, "_last_draw", "_last_order"
            ).collect()
        }
        lookup_arrays = list(
            zip(
                *(
                    (*group, *cutoffs_by_group.get(group, (None, None)))
                    for group in groups
                )
            )
        )

        def is_selected(group_index: Column) -> Column:
            *group_key, cutoff_hash, cutoff_order_id = (
                get(lit(list(values)), group_index) for values in lookup_arrays
            )
            order_hash = xxhash64(lit(self.purpose), *group_key, "order_id")
            within_cutoff = (order_hash <= cutoff_hash) & (
                (order_hash < cutoff_hash) | (col("order_id") <= cutoff_order_id)
            )
            return coalesce(within_cutoff, lit(False))

        return array(*map(is_selected, group_indices))


def draw_sample(
    df: DataFrame, size: int, seed: int, by: Sequence[str] = (), among: str = "true"
) -> SampleCutoffs:
    """Sample exactly ``size`` orders per group, or the whole group if it is smaller."""
    return _draw(df, f"least(row_count, {size:d}L)", f"sample:{seed:d}", by, among)


def draw_holdout(
    df: DataFrame, percent: int, seed: int, by: Sequence[str] = (), among: str = "true"
) -> SampleCutoffs:
    """Hold out exactly ``percent`` percent of each group's orders, rounded up."""
    return _draw(
        df, f"(row_count * {percent:d} + 99) DIV 100", f"holdout:{seed:d}", by, among
    )


def assign_random_ranks(
    df: DataFrame, key_col: str, salt: str, rank_col: str
) -> DataFrame:
    """Rank the distinct values of ``key_col`` from 1, in a pseudorandom order determined by ``salt``."""
    sort_key = struct(xxhash64(lit(salt), key_col).alias("draw"), key_col)
    hashed_df = (
        df.select(key_col).distinct().withColumns({"_draw": sort_key, rank_col: lit(1)})
    )
    return running_totals(hashed_df, [], "_draw", [rank_col]).drop("_draw")


def _draw(
    df: DataFrame, size_sql: str, salt: str, by: Sequence[str], among: str
) -> SampleCutoffs:
    key_cols = [*by, "order_id"]
    sampling_exprs = {
        "_takes_part": expr(
            " AND ".join([f"({among})", *(f"{name} IS NOT NULL" for name in key_cols)])
        ),
        "_draw": expr(f"xxhash64('{salt}', {', '.join(key_cols)})"),
    }
    group_cols = [*by, "_takes_part"]
    # Hashes are uniform, so their leading bits give evenly sized slices, each smaller than a shuffle partition.
    slice_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 2
    sliced_df = (
        df.withColumns(sampling_exprs)
        .where("_takes_part")
        .selectExpr(
            *group_cols,
            "_draw",
            "order_id",
            f"shiftright(_draw, {64 - slice_bits}) AS {SLICE_COLUMN}",
            "1L AS weight",
        )
    )
    cutoffs = select_rows_at_ranks(
        sliced_df, group_cols, ["_draw", "order_id"], expr(f"array({size_sql})")
    ).selectExpr(*group_cols, "_draw AS _last_draw", "order_id AS _last_order")
    return SampleCutoffs(sampling_exprs, group_cols, broadcast_if_small(cutoffs), salt)
