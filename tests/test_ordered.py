"""Check quantiles, running totals, scalers and sampling against NumPy, with the data split into many partitions."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from ledgercast.operators import labels, ordered, sampling, scaling
from tests.support import frame, get_physical_plan, rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

QUANTILES = {"lowest": 0.0, "q25": 0.25, "median": 0.5, "p90": 0.9, "highest": 1.0}


@pytest.mark.parametrize(
    ("top", "first_cut"),
    [(3, "WindowGroupLimit .*Partial"), (1_200, "hashpartitioning.*_w0")],
)
def test_top_n_per_group_is_exact_and_prefilters_candidates(spark, top, first_cut):
    groups = {
        "large": np.random.default_rng(5).permutation(20_000).tolist(),
        "small": [7, 4],
        None: [1],
    }
    df = frame(
        spark,
        "name string, value long",
        [(name, value) for name in groups for value in groups[name]],
    )
    top_df = ordered.top_n_per_group(df, ["name"], [desc("value")], top)
    assert re.search(first_cut, get_physical_plan(top_df))
    ranked = {
        name: enumerate(sorted(values, reverse=True)[:top], 1)
        for name, values in groups.items()
    }
    assert rows(top_df) == Counter(
        (name, value, rank) for name in groups for rank, value in ranked[name]
    )


def test_weighted_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.normal(size=3000),
        "a third equal": np.concatenate([np.zeros(1000), rng.normal(size=2000)]),
        "constant": np.full(50, 7.0),
        "pair": np.array([-1.0, 4.0]),
        "single": np.array([2.5]),
    }
    weights = {name: rng.integers(1, 4, len(values)) for name, values in groups.items()}
    records = [
        (name, *pair)
        for name in groups
        for pair in zip(groups[name], weights[name], strict=True)
    ]
    records += [("spread", None, 5), ("unknown", None, 1)]
    weighted_df = frame(spark, "name string, value double, weight bigint", records)
    quantiles_df = ordered.exact_quantiles(weighted_df, ["name"], QUANTILES)
    assert {name: tuple(stats) for name, *stats in quantiles_df.collect()} == {
        name: pytest.approx(
            (
                weights[name].sum(),
                *np.quantile(group.repeat(weights[name]), list(QUANTILES.values())),
            )
        )
        for name, group in groups.items()
    }


def test_running_totals_match_cumulative_sum(spark):
    df = spark.range(6000).selectExpr(
        "CAST(id % 3 = 0 AS INT) AS part", "sin(id) AS place", "id % 7 AS amount"
    )
    expected = df.toArrow().to_pandas().sort_values("place")
    expected["amount"] = expected.groupby("part")["amount"].cumsum()
    totals_df = ordered.running_totals(df, ["part"], "place", ["amount"])
    assert rows(totals_df) == Counter(expected.itertuples(index=False, name=None))


def test_robust_scalers_interpolate_and_avoid_division_by_zero(spark):
    records = [("varied", value) for value in (1, 2, 3, 4, 5, 100)] + [
        ("constant", 7)
    ] * 3
    scalers_df = scaling.robust_scalers(
        frame(spark, "col_name string, value double", records), ["col_name"]
    )
    assert rows(scalers_df) == Counter([("varied", 6, 3.5, 2.5), ("constant", 3, 7, 1)])


def test_minmax_scaling_round_trips(spark):
    df = frame(
        spark,
        "horizon int, `a b` double, flat double",
        [(1, 2, 7), (1, 4, 7), (1, 10, 7), (2, 5, 1)],
    )
    scalers_df = scaling.fit_minmax_scalers(df, ["a b", "flat"], ["horizon"])
    scaled_df = scaling.apply_scalers(df, scalers_df, ["a b", "flat"], ["horizon"])
    assert rows(scaled_df) == Counter([(1, 0, 0), (1, 0.25, 0), (1, 1, 0), (2, 0, 0)])
    with_scalers_df = scaling.attach_scalers(
        scaled_df, scalers_df, ["a b"], ["horizon"]
    )
    assert rows(
        with_scalers_df.select(scaling.unscale_column("a b", col("a b")))
    ) == rows(df, "a b")


def test_order_is_excluded_if_any_horizon_is_at_threshold_or_null(spark):
    horizon_1 = [10, 20, 30, 40, 50, 160]
    horizon_2 = [None, 5, 5, 5, 5, 5]
    orders = [
        (f"O{i}", list(risks))
        for i, risks in enumerate(zip(horizon_1, horizon_2, strict=True))
    ]
    risks_df = frame(
        spark, "order_id string, risks array<bigint>", [*orders, ("unbilled", None)]
    )
    marked = {
        row.order_id: (row.max_abs_scaled, row.kept)
        for row in labels.mark_outliers(risks_df, 2, 5.0).collect()
    }
    assert marked["O5"] == (5.0, False)
    assert marked["O0"] == marked["unbilled"] == (None, False)
    assert marked["O4"] == (0.6, True)


def test_zero_iqr_scales_risks_by_one_currency_unit(spark):
    orders = [(f"O{i}", [cents]) for i, cents in enumerate([1000] * 8 + [1499, 1500])]
    marked_df = labels.mark_outliers(
        frame(spark, "order_id string, risks array<bigint>", orders), 1, 5.0
    )
    assert rows(marked_df, "max_abs_scaled", "kept") == Counter(
        {(0, True): 8, (4.99, True): 1, (5, False): 1}
    )


@pytest.fixture
def orders(spark):
    sign_expr = "CASE WHEN id < 10 THEN 'NEG' WHEN id = 10 THEN 'ONE' WHEN id > 20 THEN 'POS' END AS sign"
    return spark.range(9000).selectExpr("id", "concat('O', id) AS order_id", sign_expr)


def test_samples_and_holdouts_have_exact_sizes(orders):
    sampled_df = sampling.draw_sample(orders, 2500, 42, ["sign"]).mark(orders, "flag")
    assert rows(sampled_df.where("flag IS NOT false"), "sign", "flag") == Counter(
        {("POS", True): 2500, ("NEG", True): 10, ("ONE", True): 1, (None, None): 10}
    )
    holdout_df = (
        sampling.draw_holdout(orders, 33, 42, ["sign"])
        .mark(orders, "flag")
        .where("flag")
    )
    assert rows(holdout_df, "sign") == Counter(
        {("POS",): math.ceil(8979 * 0.33), ("NEG",): 4, ("ONE",): 1}
    )
    assert rows(
        sampling.draw_sample(orders, 0, 42).mark(orders, "flag"), "flag"
    ) == Counter({(False,): 9000})
    subset_holdout_df = sampling.draw_holdout(orders, 33, 42, among="id < 100").mark(
        orders, "flag"
    )
    assert rows(subset_holdout_df, "flag") == Counter(
        {(True,): 33, (False,): 67, (None,): 8900}
    )


def test_sample_is_uniform_and_depends_on_seed_but_not_partitioning(orders):
    def sample_ids(df, seed: int) -> set[int]:
        marked_df = sampling.draw_sample(df, 3000, seed).mark(df, "flag")
        return {row.id for row in marked_df.where("flag").collect()}

    sample = sample_ids(orders, 42)
    assert (
        sample_ids(orders.repartition(5).sortWithinPartitions(desc("id")), 42) == sample
    )
    five_sigma = 5 * math.sqrt(3000 * (1 / 3) * (2 / 3))
    assert abs(len(sample & sample_ids(orders, 43)) - 1000) < five_sigma
    assert all(
        abs(count - 1000) < five_sigma
        for count in Counter(row_id // 3000 for row_id in sample).values()
    )
