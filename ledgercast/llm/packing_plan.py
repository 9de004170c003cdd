"""Bin packing on a histogram of lengths, so the cost scales with the capacity rather than the number of items.

First, the reduction procedure of Martello and Toth (1990) fixes sets of up to three items that *dominate* every other
set containing their largest item: anything else that could share its sequence fits in the space its partners occupy,
so some optimal packing contains that set. The remaining items are packed with best-fit decreasing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A number of ``sequences`` with identical ``contents``, given as (length, count) pairs."""

    contents: tuple[tuple[int, int], ...]
    sequences: int
    by_reduction: bool = False


def plan_sequences(counts: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack ``counts[n]`` items of each length n >= 1. The capacity is ``len(counts) - 1``."""
    fixed, remaining = reduce_instance(counts)
    return fixed + best_fit_decreasing(remaining)


def reduce_instance(counts: np.ndarray) -> tuple[list[PackingPattern], np.ndarray]:
    """Return the dominant sets and the counts that remain once no further set can be proven dominant.

    Removing items only removes alternatives, so each set is fixed as many times as the counts allow.
    """
    counts, fixed = counts.copy(), []
    while True:
        n_fixed_before = len(fixed)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (partners := _find_dominant_lengths(counts, length)) is not None
            ):
                contents = Counter([length, *partners])
                n_sequences = min(
                    int(counts[item_length]) // copies
                    for item_length, copies in contents.items()
                )
                counts[list(contents)] -= n_sequences * np.array(
                    list(contents.values())
                )
                fixed.append(
                    PackingPattern(
                        tuple(contents.items()), n_sequences, by_reduction=True
                    )
                )
        if len(fixed) == n_fixed_before:
            return fixed, counts


def best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Assign each item, longest first, to the fullest sequence it fits in. Identical sequences are grouped.

    Adding an item only makes a sequence fuller, so it remains the best fit for that length until it runs out of space.
    """
    capacity = len(counts) - 1
    # Sorted by free space. There are more empty sequences than items, so they never run out.
    groups = [(capacity, PackingPattern((), int(counts.sum()) + 1))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            free_space, (contents, sequences, _) = groups.pop(
                bisect_left(groups, (length,))
            )
            copies = min(free_space // length, remaining)
            n_used = min(sequences, remaining // copies)
            insort(
                groups,
                (
                    free_space - copies * length,
                    PackingPattern((*contents, (length, copies)), n_used),
                ),
            )
            if n_used < sequences:
                insort(
                    groups, (free_space, PackingPattern(contents, sequences - n_used))
                )
            remaining -= copies * n_used
    return [pattern for _, pattern in groups if pattern.contents]


def _find_dominant_lengths(counts: np.ndarray, length: int) -> list[int] | None:
    """Return the lengths that form a dominant set with an item of ``length``, or None if none can be proven."""
    free_space = len(counts) - 1 - length
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    # The dominance checks need at most three items of each length.
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if not len(candidates):
        return []
    longest = int(candidates[-1])
    max_partners = np.count_nonzero(candidates[:3].cumsum() <= free_space)
    if max_partners == 1 or longest == free_space:
        return [longest]
    if max_partners > 2:
        return None
    # For each candidate, the index of the longest earlier candidate that fits alongside it.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    paired = np.flatnonzero(pair_idx >= 0)
    if (candidates[paired] + candidates[pair_idx[paired]]).max() <= longest:
        return [longest]
    if (
        pair_idx[-1] >= 0
        and candidates[pair_idx[-1]] == candidates[pair_idx[paired]].max()
    ):
        return [longest, int(candidates[pair_idx[-1]])]
    return None
