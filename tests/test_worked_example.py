"""Tests on nine synthetic orders, with expected results calculated by hand independently of the SQL definitions."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgercast import DateWindow, Settings
from ledgercast.plans import accounts, datasets, labelling
from tests.made_up import write_tables
from tests.support import rows

JUNE_WINDOW = DateWindow(date(2021, 6, 1), date(2021, 6, 30))
SETTINGS = Settings(horizons=3, label_window=JUNE_WINDOW, forecast_window=JUNE_WINDOW)

ORDERS = [
    ("O1", "A1", "2021-06-01 00:00:00", "web"),
    ("O2", "A2", "2021-06-15 09:00:00", "web"),
    ("O3", "A3", "2021-06-20 09:00:00", "shop"),
    ("O4", "A4", "2021-06-30 23:59:59", "shop"),
    ("O5", "A5", "2021-06-10 09:00:00", None),
    ("O6", "A6", "2021-06-11 09:00:00", "phone"),
    ("O7", "A1", "2021-06-12 09:00:00", "web"),
    ("O8", "A8", "2021-05-31 23:59:59", "shop"),
    ("O9", "A9", "2021-06-13 09:00:00", "phone"),
]
SUBSCRIPTIONS = [
    ("O1", None, "A1"),
    (None, "O1", "X1"),
    (None, "O2", "A2"),
    ("O3", None, "A3"),
    ("O3", None, "X3"),
    ("O5", None, "X5"),
    ("O7", None, "A1"),
    ("O7", None, "A1"),
    ("O8", None, "A8"),
    ("O9", None, "A9"),
]
MOBILE_ACCOUNTS = [
    ("O3", "A3"),
    ("O4", "A4"),
    ("O5", "A5"),
    ("O6", "A6"),
    ("O6", "A6"),
    ("O9", None),
]
MOBILE_LINES = [
    ("A4", "2021-07-10", -25, 0),
    ("A4", "2021-08-10", None, 100),
    ("A2", "2021-07-01", -99, 0),
]
FIXED_LINES = [
    ("A1", "2021-07-01", 30, 0),
    ("A1", "2021-07-01", -10, 0),
    ("A1", "2021-08-01", 20, 50),
    ("A1", "2021-09-01", 20, 0),
    ("A1", "2021-10-01", 20, 500),
    ("A2", "2021-07-05", 40, 40),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    def to_records(columns: str, raw_rows) -> list[dict]:
        return [dict(zip(columns.split(), row, strict=True)) for row in raw_rows]

    def parse_ledger_lines(raw_rows):
        for account_id, bill_date, gain, loss in raw_rows:
            yield account_id, date.fromisoformat(bill_date), gain and Decimal(
                gain
            ), Decimal(loss)

    order_rows = [
        (order_id, account_id, datetime.fromisoformat(ts), channel)
        for order_id, account_id, ts, channel in ORDERS
    ]
    orders = to_records("order_id account_id recorded_at channel", order_rows)
    tables = {
        "scoring_orders": orders,
        "ecom_orders": orders,
        "fixed_access": to_records(
            "current_order_id order_id account_id", SUBSCRIPTIONS
        ),
        "mobile_accounts": to_records("order_id account_id", MOBILE_ACCOUNTS),
        "mobile_ledger": to_records(
            "account_id bill_date total_paid balance_due",
            parse_ledger_lines(MOBILE_LINES),
        ),
        "fixed_ledger": to_records(
            "account_id bill_date amount_billed amount_unsettled",
            parse_ledger_lines(FIXED_LINES),
        ),
    }
    return write_tables(
        tmp_path_factory.mktemp("example"), tables, features=["channel"]
    )


def test_mobile_overrides_fill_replace_and_erase_fixed_accounts(spark, source):
    assert rows(accounts.apply_mobile_overrides(spark, source, SETTINGS)) == Counter(
        [
            ("O1", "A1", "A1", "unmatched"),
            ("O2", "A2", "A2", "unmatched"),
            ("O4", None, "A4", "filled"),
            ("O5", "X5", "A5", "replaced"),
            ("O6", None, None, "ambiguous"),
            ("O7", "A1", "A1", "unmatched"),
            ("O9", "A9", None, "erased"),
        ]
    )


def test_risk_table_matches_expected_values(spark, source):
    assert rows(labelling.build_order_risk_table(spark, source, SETTINGS)) == Counter(
        [
            ("O1", "A1", 20, -10, 10),
            ("O7", "A1", 20, -10, 10),
            ("O2", "A2", 0, 0, 0),
            ("O4", "A4", 25, -75, -75),
            ("O5", "A5", None, None, None),
        ]
    )


@pytest.mark.parametrize(
    "job",
    [
        datasets.prepare_regressor_rows,
        datasets.scale_forecast_features,
        datasets.minmax_scale_loss_rates,
    ],
)
def test_unselected_feature_is_null_in_feature_matrices(spark, source, job):
    assert set(
        rows(job(spark, source, replace(SETTINGS, cardinality_limit=4)), "channel")
    ) == {(None,)}


def test_add_horizon_to_risk_table_is_idempotent(spark, source, tmp_path):
    settings = replace(SETTINGS, output_dir=str(tmp_path))
    extended_rows = rows(labelling.add_horizon_to_risk_table(spark, source, settings))
    assert ("O1", "A1", 20, -10, 10, -470) in extended_rows
    assert (
        rows(labelling.add_horizon_to_risk_table(spark, source, settings))
        == extended_rows
    )
    assert (
        rows(
            labelling.build_order_risk_table(
                spark, source, replace(settings, horizons=4)
            )
        )
        == extended_rows
    )


def test_labelling_rerun_overwrites_outputs_with_identical_rows(
    spark, source, tmp_path
):
    settings = replace(SETTINGS, output_dir=str(tmp_path))
    first_run_rows = rows(labelling.label_and_encode_job(spark, source, settings))
    assert (
        rows(labelling.label_and_encode_job(spark, source, settings)) == first_run_rows
    )
    portfolio = labelling.LabelledPortfolio(spark, source, settings)
    assert (
        portfolio.order_risk.version,
        portfolio.encodings.version,
        portfolio.encoder.names,
    ) == (2, 2, ["channel"])
    with pytest.raises(labelling.StaleOutputError):
        labelling.LabelledPortfolio(
            spark, source, replace(settings, horizons=5)
        ).prepare_training()
