"""Test that sorts by key use a hash to distinguish IDs with a common prefix."""

from __future__ import annotations

import re

from ledgercast.functions.keys import SORT_HASH, fold_key
from ledgercast.operators.forecasts import first_uploads
from ledgercast.plans.portfolio import Portfolio
from tests.support import frame, get_physical_plan


def test_orders_and_uploads_use_hash_as_leading_sort_key(spark, messy):
    portfolio = Portfolio(spark, messy)
    for df in (portfolio.forecast_orders, first_uploads(portfolio.uploads)):
        leading_sort_keys = set(re.findall(r"Sort \[(\w+)#", get_physical_plan(df)))
        assert leading_sort_keys and leading_sort_keys <= {
            SORT_HASH,
            "_groupingexpression",
        }


def test_key_normalization_uppercases_only_ascii_letters_in_mixed_ids(spark):
    cases = [("pki-1  ", "PKI-1"), (" éßıa ", " éßıA"), ("", ""), (None, None)]
    normalized_df = frame(spark, "id string, folded string", cases).withColumn(
        "folded", fold_key("id")
    )
    assert set(map(tuple, normalized_df.collect())) == set(cases)
