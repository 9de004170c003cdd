"""Test that histories built from bounded batches of lines match those from full ledgers. All data is synthetic."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from ledgercast.operators import bill_batches, billing
from ledgercast.plans.portfolio import Portfolio
from tests.support import get_physical_plan, rows


def parts(account_ids, days, gains) -> pa.RecordBatch:
    dates = pa.array([date(2022, 1, day) if day else None for day in days])
    columns = {
        "account_id": list(map(str, account_ids)),
        "precedence": [0] * len(days),
        "bill_date": dates,
    }
    return pa.record_batch(
        columns
        | {
            "line_count": [1] * len(days),
            "gain": gains,
            "loss": days,
            "hash": account_ids,
        }
    )


@pytest.mark.parametrize("horizons", [1, 11])
def test_builds_histories_in_one_shuffle_without_aggregating_all_bills(
    spark, messy, horizons
):
    lines_df = Portfolio(spark, messy).lines
    histories_df = billing.merge_bills_into_histories(
        billing.aggregate_candidate_bills(lines_df, horizons), None, horizons
    )
    plan = get_physical_plan(histories_df)
    label_bills_df = billing.label_bills(billing.sum_bills(lines_df), horizons)
    assert plan.count("Exchange ") == 1 and "Aggregate" not in plan
    assert rows(histories_df.drop("label_bills")) == rows(
        billing.compute_cumulative_risks(label_bills_df, horizons)
    )
    assert rows(
        histories_df.selectExpr("account_id", "ledger", "inline(label_bills)")
    ) == rows(label_bills_df.drop("bill_no"))


def test_account_spanning_many_batches_is_not_fully_buffered(monkeypatch):
    rng = np.random.default_rng(1)
    batch_sizes = []
    original_first_bills = bill_batches._first_bills
    gains = [gain or None for gain in rng.integers(-2, 3, 600).tolist()]
    lines = parts(
        [1] * 3 + [2] * 590 + [3] * 7, rng.integers(0, 29, 600).tolist(), gains
    )
    expected = pa.Table.from_batches(bill_batches.histories([lines], 4)).to_pylist()
    monkeypatch.setattr(bill_batches, "RUN_ROWS", 10)
    monkeypatch.setattr(
        bill_batches,
        "_first_bills",
        lambda batch, limit: batch_sizes.append(len(batch))
        or original_first_bills(batch, limit),
    )
    partial_sums = bill_batches.sum_runs(
        (lines.slice(start, 5) for start in range(0, 600, 5)), 4
    )
    assert (
        pa.Table.from_batches(bill_batches.histories(partial_sums, 4)).to_pylist()
        == expected
    )
    assert len(expected) == 3 and max(batch_sizes) <= 20


@pytest.mark.parametrize("days", [[1, 1], [1, 2]])
def test_raises_on_bigint_sum_overflow(days):
    with pytest.raises(OverflowError):
        list(bill_batches.histories([parts([1, 1], days, [2**62, 2**62])], 2))
