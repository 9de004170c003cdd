"""Test that approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgercast.plans import estimates
from tests.support import DuckDBReference, get_data_dir


@pytest.fixture(scope="module", params=["messy", "generated"])
def source(request, messy) -> str:
    return messy if request.param == "messy" else get_data_dir("sf0.01")


def is_count_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_within_rank_tolerance(
    estimates_df, values_pdf, group_cols: list[str], quantiles: dict[str, float]
) -> None:
    groups = {
        key: np.sort(group.to_numpy())
        for key, group in values_pdf.groupby(group_cols)["value"]
    }
    rows_by_key = {
        tuple(row[name] for name in group_cols): row for row in estimates_df.collect()
    }
    assert rows_by_key.keys() == groups.keys()
    for key, sorted_values in groups.items():
        count = len(sorted_values)
        assert rows_by_key[key].row_count == count
        for name, quantile in quantiles.items():
            min_rank = max(math.floor((quantile - 0.001) * count), 1)
            max_rank = min(math.ceil((quantile + 0.001) * count + 1), count)
            assert (
                sorted_values[min_rank - 1] - 1e-9
                <= rows_by_key[key][name]
                <= sorted_values[max_rank - 1] + 1e-9
            )


def test_approx_feature_cardinalities_are_within_tolerance(spark, source):
    categories_pdf = (
        DuckDBReference(source).frame("order_categories").dropna(subset="recorded_at")
    )
    categories_pdf["month"] = categories_pdf.recorded_at.dt.to_period(
        "M"
    ).dt.start_time.dt.date
    actual = estimates.approx_feature_cardinalities(spark, source).collect()
    assert len(actual) == categories_pdf.groupby(["feature", "month"]).ngroups
    by_feature = dict(list(categories_pdf.groupby("feature")))
    for row in actual:
        categories = by_feature[row.feature].category
        months = by_feature[row.feature].month
        assert is_count_within_tolerance(
            row.month_categories,
            categories[months == row.order_month].nunique(dropna=False),
        )
        assert is_count_within_tolerance(
            row.categories_so_far,
            categories[months <= row.order_month].nunique(dropna=False),
        )
        assert row.below_limit


def test_approx_accounts_in_arrears_are_within_tolerance(spark, source):
    ledger_pdf = (
        DuckDBReference(source)
        .frame("ledger_lines")
        .dropna(subset=["account_id", "bill_date"])
    )
    bill_dates = ledger_pdf.bill_date.to_numpy("datetime64[D]")
    accounts = ledger_pdf.account_id.factorize()[0]
    in_arrears = ledger_pdf.loss.astype(float).to_numpy() > 0
    actual = estimates.approx_accounts_in_arrears(spark, source).collect()
    assert sorted(row.bill_date for row in actual) == sorted(set(ledger_pdf.bill_date))
    for row in actual:
        window_end = np.datetime64(row.bill_date)
        in_window = (bill_dates <= window_end) & (
            bill_dates >= window_end - np.timedelta64(89, "D")
        )
        assert is_count_within_tolerance(
            row.billed_accounts, len(np.unique(accounts[in_window]))
        )
        assert is_count_within_tolerance(
            row.owing_accounts, len(np.unique(accounts[in_window & in_arrears]))
        )
