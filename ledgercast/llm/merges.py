"""Byte-pair encoding (BPE) expressed as a constraint on adjacent tokens, which makes it finite-state.

A token sequence is the canonical BPE encoding of its text if and only if every adjacent pair, encoded in isolation,
yields the same two tokens (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

from ledgercast.llm.arrays import lengths_to_offsets, ranges

NO_MERGE_RANK = (1 << 31) - 1


class MergeRules:
    """Determines which tokens can be adjacent in a canonical BPE encoding.

    ``token_symbols[token]`` lists the single-symbol tokens that make up ``token``, and ``merges`` maps a token
    pair to its rank and merged token. The lowest rank merges first, with ties going to the leftmost pair.
    """

    def __init__(
        self,
        token_symbols: Sequence[Sequence[int]],
        merges: Mapping[tuple[int, int], tuple[int, int]],
    ) -> None:
        histories = [_merge_history(list(symbols), merges) for symbols in token_symbols]
        self.reachable = np.array(
            [steps[-1][:2] == (token, token) for token, steps in enumerate(histories)]
        )
        self._steps = lengths_to_offsets(list(map(len, histories)))
        self._first, self._last, self._rank = np.array(
            [step for steps in histories for step in steps]
        ).T.copy()
        sorted_merges = sorted(
            (left << 32 | right, rank) for (left, right), (rank, _) in merges.items()
        )
        self._pairs, self._pair_ranks = np.array(
            [*sorted_merges, (1 << 62, NO_MERGE_RANK)]
        ).T.copy()

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs for which replaying both tokens' merges triggers no merge across the boundary."""
        allowed = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_step = self._steps[left]
        right_step = self._steps[right]
        while len(pending):
            boundary_pair = self._last[left_step] << 32 | self._first[right_step]
            pair_index = np.searchsorted(self._pairs, boundary_pair)
            boundary_rank = np.where(
                self._pairs[pair_index] == boundary_pair,
                self._pair_ranks[pair_index],
                NO_MERGE_RANK,
            )
            left_rank = self._rank[left_step]
            right_rank = self._rank[right_step]
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            allowed[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < NO_MERGE_RANK
            )
            left_step = (left_step + (left_rank <= right_rank))[active]
            right_step = (right_step + (left_rank > right_rank))[active]
            pending = pending[active]
        return allowed

    def followers(self, token: int) -> np.ndarray:
        """Return a mask of the tokens that can follow ``token``, based on the merges that conflict at its right edge."""
        if not self._merges_follow_their_parts:
            all_tokens = np.arange(len(self.reachable))
            return self.reachable & self.compatible(
                np.full_like(all_tokens, token), all_tokens
            )
        merge_keys, blocked_starts, blocked_counts, blocked_tokens = self._competition
        steps = np.arange(self._steps[token], self._steps[token + 1])
        steps = steps[np.diff(self._last[steps], append=-1) != 0]
        edge_keys = self._last[steps] << 32
        starts, ends = np.searchsorted(
            merge_keys, [edge_keys, edge_keys | self._rank[steps]]
        )
        conflicts = ranges(starts, ends - starts)
        allowed = self.reachable.copy()
        allowed[
            blocked_tokens[ranges(blocked_starts[conflicts], blocked_counts[conflicts])]
        ] = False
        return allowed

    @cached_property
    def _owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.reachable)), np.diff(self._steps))

    @cached_property
    def _merges_follow_their_parts(self) -> bool:
        max_ranks = np.maximum.reduceat(
            np.where(self._rank < NO_MERGE_RANK, self._rank, -1), self._steps[:-1]
        )
        pairs = self._pairs[:-1]
        return bool(
            (
                self._pair_ranks[:-1]
                > np.maximum(max_ranks[pairs >> 32], max_ranks[pairs & NO_MERGE_RANK])
            ).all()
        )

    @cached_property
    def _competition(self) -> tuple[np.ndarray, ...]:
        """Index of merges sorted by (left token, rank), mapping each merge to the tokens it blocks.

        A merge blocks the tokens that still start with its right token when its rank is reached.
        """
        prefix_end_steps = np.flatnonzero(
            (np.diff(self._first, append=-1) != 0) | (self._rank == NO_MERGE_RANK)
        )
        prefix_keys = self._first[prefix_end_steps] << 32 | self._rank[prefix_end_steps]
        prefix_order = np.argsort(prefix_keys)
        pairs = self._pairs[:-1]
        ranks = self._pair_ranks[:-1]
        merge_keys = pairs >> 32 << 32 | ranks
        merge_order = np.argsort(merge_keys)
        right_keys = (pairs[merge_order] & NO_MERGE_RANK) << 32
        starts, ends = np.searchsorted(
            prefix_keys[prefix_order],
            [right_keys | ranks[merge_order], right_keys + (1 << 32)],
        )
        return (
            merge_keys[merge_order],
            starts,
            ends - starts,
            self._owners[prefix_end_steps[prefix_order]],
        )


def _merge_history(
    symbols: list[int], merges: Mapping[tuple[int, int], tuple[int, int]]
) -> list[tuple[int, int, int]]:
    """Run BPE on ``symbols``, recording (first token, last token, next rank) before each merge and at the end."""
    steps = []
    while True:
        candidates = [
            (*merges[pair], index)
            for index, pair in enumerate(pairwise(symbols))
            if pair in merges
        ]
        rank, merged_token, index = min(
            candidates,
            key=lambda candidate: candidate[0],
            default=(NO_MERGE_RANK, 0, 0),
        )
        steps.append((symbols[0], symbols[-1], rank) if symbols else (-1, -1, rank))
        if not candidates:
            return steps
        symbols[index : index + 2] = [merged_token]
