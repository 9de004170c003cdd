"""Per-task aggregation of partial bills in Arrow batches, with memory use independent of ledger size.

A partial bill (a row of ``parts``) is an invoice line or a sum of lines. It has an ``account_id``, its ledger's
``precedence``, and the ``BILL_COLUMNS``. A bill that is among an account's earliest overall is also among its
earliest in any subset of the rows. Partial bills can therefore be aggregated and pruned in any grouping, and
re-aggregated later, without changing the bills used for labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SUM_COLUMNS = ("line_count", "gain", "loss")
BILL_COLUMNS = ("bill_date", *SUM_COLUMNS)
# Approximate number of rows that a task buffers per chunk.
RUN_ROWS = 200_000


def sum_runs(
    batches: Iterable[pa.RecordBatch], horizons: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate partial bills chunk by chunk, keeping each account's earliest bills in each chunk."""
    return (
        _first_bills(pa.concat_batches(chunk), horizons)[0] for chunk in _runs(batches)
    )


def histories(
    batches: Iterable[pa.RecordBatch], horizons: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one history row per account.

    The input must be sorted by its last column, a hash of the account ID.
    """
    carryover = []
    for chunk in _runs(batches):
        parts = pa.concat_batches([*carryover, *chunk])
        hashes = parts.columns[-1].to_numpy()
        num_complete_rows = int(hashes.searchsorted(hashes[-1]))
        carryover = [_first_bills(parts.slice(num_complete_rows), horizons)[0]]
        if num_complete_rows:
            yield _aggregate_by_account(parts.slice(0, num_complete_rows), horizons)
    yield from (_aggregate_by_account(parts, horizons) for parts in carryover)


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += len(batch)
        if num_rows >= RUN_ROWS:
            yield chunk
            chunk, num_rows = [], 0
    if num_rows:
        yield chunk


def _first_bills(
    parts: pa.RecordBatch, horizons: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return each account's earliest bills in its highest-precedence ledger, and their zero-based ranks.

    Null dates sort first.
    """
    account_codes = (
        parts["account_id"].dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    dates = parts["bill_date"].dictionary_encode("encode")
    precedence = parts["precedence"].to_numpy()
    date_ranks = (
        pc.array_sort_indices(dates.dictionary, null_placement="at_start")
        .to_numpy()
        .argsort()
    )
    ledger_keys = (account_codes + 1) * (precedence.max() + 1) - precedence
    bill_keys = ledger_keys * len(date_ranks) + date_ranks.take(
        dates.indices.to_numpy()
    )
    sort_idx = bill_keys.argsort()
    bill_starts = np.flatnonzero(np.diff(bill_keys.take(sort_idx), prepend=-1))
    first_row_idx = sort_idx.take(bill_starts)
    bill_idx = np.arange(len(bill_starts))
    account_starts = np.maximum.accumulate(
        np.where(np.diff(account_codes.take(first_row_idx), prepend=-1), bill_idx, 0)
    )
    ranks = bill_idx - account_starts
    ledger_keys = ledger_keys.take(first_row_idx)
    selected_idx = np.flatnonzero(
        (ranks < horizons) & (ledger_keys == ledger_keys.take(account_starts))
    )

    def sum_per_bill(values: pa.Array) -> pa.Array:
        values = values.take(sort_idx)
        sums = _sum_with_overflow_check(
            partial(np.add.reduceat, indices=bill_starts),
            values.fill_null(0).to_numpy(),
        )
        null_mask = (
            np.logical_and.reduceat(np.asarray(values.is_null()), bill_starts)[
                selected_idx
            ]
            if values.null_count
            else None
        )
        return pa.array(sums.take(selected_idx), mask=null_mask)

    columns = [
        (
            sum_per_bill(parts[name])
            if name in SUM_COLUMNS
            else parts[name].take(first_row_idx[selected_idx])
        )
        for name in parts.schema.names
    ]
    return pa.record_batch(columns, schema=parts.schema), ranks.take(selected_idx)


def _aggregate_by_account(parts: pa.RecordBatch, horizons: int) -> pa.RecordBatch:
    bills, ranks = _first_bills(parts, horizons)
    account_starts = np.flatnonzero(ranks == 0)
    offsets = np.append(account_starts, len(bills)).astype(np.int32)
    flat_idx = (np.cumsum(ranks == 0) - 1) * horizons + ranks

    def cumsum_abs(values: pa.Array) -> pa.Array:
        """Return cumulative absolute amounts by account and horizon, null until the first non-null amount."""
        amounts = np.zeros((len(account_starts), horizons), np.int64)
        is_valid = np.zeros((len(account_starts), horizons), bool)
        amounts.put(flat_idx, pc.abs_checked(values).fill_null(0).to_numpy())
        is_valid.put(flat_idx, np.asarray(values.is_valid()))
        totals = _sum_with_overflow_check(partial(np.cumsum, axis=1), amounts)
        return pa.array(
            totals.ravel(), mask=~np.logical_or.accumulate(is_valid, axis=1).ravel()
        )

    risks = pc.subtract(cumsum_abs(bills["gain"]), cumsum_abs(bills["loss"]))
    return pa.record_batch(
        {
            **{
                name: bills[name].take(account_starts)
                for name in ("account_id", "precedence")
            },
            "bill_count": np.diff(offsets),
            "risks": pa.ListArray.from_arrays(
                np.arange(len(offsets), dtype=np.int32) * horizons, risks
            ),
            "label_bills": pa.ListArray.from_arrays(
                offsets, bills.select(BILL_COLUMNS).to_struct_array()
            ),
        }
    )


def _sum_with_overflow_check(
    sum_fn: Callable[[np.ndarray], np.ndarray], cents: np.ndarray
) -> np.ndarray:
    """Compute exact integer sums, detecting silent int64 overflow by comparing them with float64 sums."""
    sums = sum_fn(cents)
    float_cents = cents.astype(float)
    if (
        np.abs(float_cents).sum() > 2.0**62
        and (np.abs(sum_fn(float_cents) - sums) > 2.0**62).any()
    ):
        raise OverflowError(
            "An account's bills add up to more cents than a bigint holds"
        )
    return sums
