from __future__ import annotations

import math
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from ledgercast import DateWindow
from ledgercast.functions import amounts, dates, horizons, keys
from tests.support import frame

NAN, INF = math.nan, math.inf
FAST_SETTINGS = settings(max_examples=10, deadline=None, database=None)
CENTS_STRATEGY = st.lists(st.integers(-(10**14), 10**14), min_size=1, max_size=50)


def evaluate(spark, data_type: str, values, column_fn) -> list:
    input_df = frame(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in input_df.select(column_fn(col("x"))).collect()]


def test_missing_amount_is_labelled_as_loss_but_zero_is_not(spark):
    values = [-0.01, 0.0, 3.0, None, NAN]
    assert evaluate(spark, "double", values, amounts.loss_label) == [1, 0, 0, 1, 1]
    assert evaluate(spark, "double", values, amounts.sign_label) == [
        "NEG",
        "POS",
        "POS",
        None,
        None,
    ]


def test_non_finite_values_become_null(spark):
    assert evaluate(
        spark, "double", [1.5, None, NAN, INF, -INF], amounts.finite_or_null
    ) == [1.5, *[None] * 4]


def test_round_amount_matches_numpy(spark):
    values = np.arange(-4000, 4000) / 1000
    assert (
        evaluate(spark, "double", values.tolist(), amounts.round_amount)
        == np.round(values, 2).tolist()
    )


def test_round_metric_ignores_floating_point_error_at_ties(spark):
    values = [0.125 + 1e-12, 0.135 - 1e-12, 2.675, -0.001, NAN]
    assert (
        list(map(str, evaluate(spark, "double", values, amounts.round_metric)))
        == "0.12 0.14 2.68 0.0 None".split()
    )


@FAST_SETTINGS
@given(CENTS_STRATEGY)
def test_cents_round_trip_through_double_and_decimal(spark, cents):
    assert (
        evaluate(
            spark, "bigint", cents, lambda x: amounts.to_cents(amounts.from_cents(x))
        )
        == cents
    )
    assert (
        evaluate(
            spark,
            "bigint",
            cents,
            lambda x: amounts.to_cents(amounts.cents_to_decimal(x)),
        )
        == cents
    )


@FAST_SETTINGS
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=50))
@example([2**63 - 1] * 50)
def test_exact_sum_avoids_bigint_overflow(spark, cents):
    assert evaluate(
        spark, "bigint", [*cents, None], lambda _: expr(amounts.exact_sum_sql("x"))
    ) == [sum(cents)]


@FAST_SETTINGS
@given(CENTS_STRATEGY)
def test_signed_amount_inverts_log_magnitude(spark, cents):
    values = [value / 100 for value in cents]
    restored = evaluate(
        spark,
        "double",
        values,
        lambda x: amounts.signed_amount(
            amounts.log_magnitude(x), amounts.sign_label(x)
        ),
    )
    assert restored == pytest.approx(values, rel=1e-12)


def test_key_normalization_only_uppercases_ascii_and_trims_trailing_spaces(spark):
    values = ["ab1  ", " ab", "ab\t", "éßı", "   ", None]
    assert evaluate(spark, "string", values, keys.fold_key) == [
        "AB1",
        " AB",
        "AB\t",
        "éßı",
        "",
        None,
    ]


def test_null_account_has_distinct_result_key(spark):
    ids_df = frame(
        spark,
        "order_id string, account_id string",
        [("o", None), ("o", ""), ("o", " ")],
    )
    null_key, empty_key, space_key = (
        row.account_key
        for row in ids_df.withColumns(keys.result_key_columns()).collect()
    )
    assert null_key is not None
    assert null_key != empty_key == space_key


def test_date_window_end_is_inclusive_and_defaults_to_today(spark):
    timestamps = [
        datetime(2021, 5, 31, 23, 59, 59),
        datetime(2021, 6, 1),
        datetime(2021, 6, 30, 23, 59, 59, 999_999),
    ]
    timestamps += [datetime(2021, 7, 1), datetime(2999, 1, 1), None]

    def evaluate_in_window(window: DateWindow) -> list:
        return evaluate(
            spark, "timestamp_ntz", timestamps, lambda _: dates.in_window("x", window)
        )

    assert evaluate_in_window(DateWindow(date(2021, 6, 1), date(2021, 6, 30))) == [
        False,
        True,
        True,
        False,
        False,
        None,
    ]
    assert evaluate_in_window(DateWindow(date(2021, 6, 1))) == [
        False,
        True,
        True,
        True,
        False,
        None,
    ]


def test_weeks_start_on_monday(spark):
    timestamps = [datetime(2022, 1, 2, 23, 59), datetime(2022, 1, 3)]
    week_starts = evaluate(
        spark, "timestamp_ntz", timestamps, lambda _: dates.week_start("x")
    )
    assert week_starts == [date(2021, 12, 27), date(2022, 1, 3)]


def test_horizon_values_are_preserved_across_array_wide_and_long_formats(spark):
    wide_df = frame(spark, "v array<double>", [([1.0, None, 3.0],)]).select(
        horizons.unpack_horizons("v", 3, "_r")
    )
    assert wide_df.columns == ["mtt_rk_01_r", "mtt_rk_02_r", "mtt_rk_03_r"]
    long_df = horizons.explode_horizons(
        wide_df.select(horizons.pack_horizons(3, "_r").alias("v")), 3
    )
    assert dict(long_df.select("horizon", horizons.horizon_element("v")).collect()) == {
        1: 1.0,
        2: None,
        3: 3.0,
    }
