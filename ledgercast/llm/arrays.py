"""NumPy utilities for batches of variable-length rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fibonacci hashing multiplier: the odd 64-bit integer nearest to 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row i is ``values[offsets[i]:offsets[i + 1]]`` and the rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Create a zero-copy view of the bytes of a string or binary array. The array must not contain nulls."""
        is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
            texts.type
        )
        _, offsets_buf, data_buf = texts.buffers()
        if not len(texts) or data_buf is None:
            return cls(np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64))
        offsets = np.frombuffer(
            offsets_buf,
            np.int64 if is_large else np.int32,
            texts.offset + len(texts) + 1,
        )[texts.offset :]
        return cls(
            np.frombuffer(data_buf, np.uint8)[offsets[0] : offsets[-1]],
            (offsets - offsets[0]).astype(np.int64),
        )

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return RaggedArray.of_lengths(self.values[ranges(starts, lengths)], lengths)

    def window(self, start: int, stop: int) -> RaggedArray:
        """Clip every row to the range ``[start, stop)`` of the flat values array."""
        return RaggedArray(
            self.values[start:stop], np.clip(self.offsets, start, stop) - start
        )

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        offsets = np.append(self.offsets, other.offsets[1:] + self.offsets[-1])
        return RaggedArray(np.append(self.values, other.values), offsets)

    def joined(self, group_offsets: np.ndarray) -> RaggedArray:
        """Concatenate rows ``group_offsets[i]:group_offsets[i + 1]`` into a single row for each i."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def filtered(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray.of_lengths(self.values[mask], row_sums(mask, self.offsets))

    def ended_with(self, value: int) -> RaggedArray:
        return RaggedArray(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self) + 1),
        )

    def as_binary(self) -> pa.Array:
        """Return an Arrow binary array of each row's raw bytes."""
        offsets_buf = pa.py_buffer(
            (self.offsets * self.values.itemsize).astype(np.int64)
        )
        data_buf = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets_buf, data_buf]
        ).cast(pa.binary())

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


def lengths_to_offsets(lengths) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to 0."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    if len(nonempty_rows):
        sums[nonempty_rows] = np.add.reduceat(
            values, offsets[nonempty_rows], axis=0, dtype=dtype
        )
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from its previous value, including index 0."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def select_leftmost_longest(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the indices of the non-overlapping spans selected by greedy leftmost-longest matching."""
    order = np.lexsort([-ends, starts])
    selected = []
    last_end = 0
    for index, start, end in zip(
        order.tolist(), starts[order].tolist(), ends[order].tolist(), strict=True
    ):
        if start >= last_end:
            selected.append(index)
            last_end = end
    return np.array(selected, np.int64)


def factorize_rows(rows: RaggedArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the rows, returning the distinct rows as bytes and each row's dictionary index."""
    encoded = pc.dictionary_encode(rows.as_binary())
    return encoded.dictionary, encoded.indices.to_numpy()


class LazyHashTable:
    """An open-addressing hash table from non-negative integers to integers, with vectorized lookups.

    Missing values are computed on first access by calling ``compute_values`` with an array of distinct keys.
    """

    def __init__(self, compute_values: Callable[[np.ndarray], np.ndarray]) -> None:
        self._fill = compute_values
        self.clear()

    def __len__(self) -> int:
        return self._count

    def clear(self, bits: int = 12) -> None:
        self._bits, self._count = bits, 0
        self._cells = np.full((1 << bits, 2), -1, np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        entries = self._cells.take(self._home(keys), axis=0)
        values = entries[:, 1]
        to_probe = np.flatnonzero(entries[:, 0] != keys)
        if len(to_probe):
            entries = self._cells.take(self._slots(keys[to_probe]), axis=0)
            values[to_probe] = entries[:, 1]
            missing = to_probe[entries[:, 0] < 0]
            if len(missing):
                new_keys, inverse = np.unique(keys[missing], return_inverse=True)
                new_values = np.asarray(self._fill(new_keys), np.int64)
                self._insert(new_keys, new_values)
                values[missing] = new_values[inverse]
        return values

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            (keys.view(np.uint64) * GOLDEN_RATIO_64) >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first empty slot if the key is absent."""
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._cells[slots[pending], 0]
            pending = pending[(stored_keys >= 0) & (stored_keys != keys[pending])]
            slots[pending] = (slots[pending] + 1) & (len(self._cells) - 1)
        return slots

    def _insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        if 3 * (self._count + len(keys)) > len(self._cells):
            entries = self._cells[self._cells[:, 0] >= 0]
            keys = np.append(entries[:, 0], keys)
            values = np.append(entries[:, 1], values)
            self.clear((3 * len(keys)).bit_length())
        self._count += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._cells[slots, 0] = keys
            inserted = self._cells[slots, 0] == keys
            self._cells[slots[inserted], 1] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]
