"""A SentencePiece model compiled into weighted finite-state transducers over the tropical semiring.

A text is composed with a cascade of four transducers, and its encoding is the shortest path through the result:

1. the *normaliser*, which rewrites characters and whitespace;
2. the *lexicon*, a trie that maps characters to pieces and loops back to its root, with an unknown arc for
   out-of-vocabulary characters;
3. the *merge filter*, whose state is the previous piece. A unigram model weights each piece by its score and needs
   no filter. In a BPE model, scores only rank the merges, so the filter assigns infinite weight to pairs of pieces
   that BPE never leaves adjacent, and the only finite path is the BPE result;
4. the *byte fallback*, which expands the character on each unknown arc into byte pieces. Without byte fallback,
   consecutive unknown arcs collapse into one unknown piece.
"""

from __future__ import annotations

from functools import cache, cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgercast.llm.arrays import (
    LazyHashTable,
    RaggedArray,
    select_leftmost_longest,
    lengths_to_offsets,
    ranges,
    run_starts,
)
from ledgercast.llm.merges import MergeRules
from ledgercast.llm.piece_model import (
    BYTE,
    NORMAL,
    UNKNOWN,
    UNKNOWN_TEXT,
    USER_DEFINED,
    PieceModel,
)
from ledgercast.llm.piece_normaliser import Normaliser
from ledgercast.llm.words import SPACE, WordCache, WordBatch, split_before_gaps

# Per-task cache limits for encoded words and for the merge filter weights of piece pairs.
MAX_CACHED_WORDS = 300_000
MAX_CACHED_PAIRS = 1_200_000
# Number of characters composed and searched, or pieces decoded, at a time, regardless of word length.
WINDOW_SIZE = 100_000
# Below this many arcs at one depth, a plain loop is faster than vectorised operations.
SMALL_ARC_COUNT = 48
# Unigram weights: an unknown character costs UNKNOWN_PENALTY more than the rarest piece, and a user-defined
# piece costs -USER_PIECE_BONUS for each byte after its first.
UNKNOWN_PENALTY = 10
USER_PIECE_BONUS = 0.1
_CHARACTER_BITS = 21


class _Lattice(NamedTuple):
    """The arcs of an input composed with the lexicon. States are the positions between characters."""

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray

    def where(self, selector: np.ndarray) -> _Lattice:
        return _Lattice(*(column[selector] for column in self))


class PieceTransducer:
    """Encodes and decodes batches of texts, matching the output of the ``sentencepiece`` library."""

    def __init__(self, model: PieceModel) -> None:
        ids, user_ids = (
            {
                piece: piece_id
                for piece_id, piece in enumerate(model.pieces)
                if model.types[piece_id] == kind
            }
            for kind in (NORMAL, USER_DEFINED)
        )
        self.unknown = model.types.index(UNKNOWN)
        self.is_byte = np.array(model.types) == BYTE
        self._byte_pieces = np.flatnonzero(self.is_byte).astype(np.int32)
        self._is_user_piece = np.array(model.types) == USER_DEFINED
        self._normaliser = Normaliser(model)
        self._has_byte_fallback = model.has_byte_fallback
        self._adds_prefix = model.adds_prefix
        self._pieces_span_words = any(
            " " in piece.lstrip(" ") for piece in ids | user_ids
        )
        self._longest = max(map(len, ids | user_ids))
        self._edge_keys, self._edge_targets, self._piece_at = _compile_lexicon(
            ids | user_ids
        )
        self._merges = _compile_merges(model, ids) if model.merges_pairs else None
        self._weights = (
            np.ones(len(model.pieces))
            if model.merges_pairs
            else -np.array(model.scores)
        )
        self._weights[self.unknown] = self._weights.max() + UNKNOWN_PENALTY
        for piece, piece_id in user_ids.items():
            self._weights[piece_id] = -USER_PIECE_BONUS * (len(piece.encode()) - 1)
        self._surfaces = RaggedArray.of_bytes(
            pa.array(map(_surface_bytes, model.pieces, model.types), pa.binary())
        )
        self._starts_with_space = np.array(
            [piece.startswith(" ") for piece in model.pieces]
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        ids = self._cache.tokens(
            RaggedArray.of_bytes(self._normaliser.apply(texts)), self._cut
        )
        if self._has_byte_fallback:
            return ids
        keep_mask = ids.values != self.unknown
        keep_mask[run_starts(ids.values, ids.owners())] = True
        return ids.filtered(keep_mask)

    def decode(self, ids: RaggedArray) -> list[str]:
        """Decode each list of ids. Out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 as U+FFFD."""
        chunks = []
        offsets = np.zeros(len(ids) + 1, np.int64)
        first_ids = np.full(len(ids), self.unknown)
        for start in range(0, len(ids.values) + 1, WINDOW_SIZE):
            window = ids.window(start, start + WINDOW_SIZE)
            valid = np.where(
                (window.values >= 0) & (window.values < len(self._surfaces)),
                window.values,
                self.unknown,
            )
            visible = RaggedArray(valid, window.offsets).filtered(
                (self._surfaces.lengths > 0)[valid]
            )
            starts_in_window = (visible.lengths > 0) & (np.diff(offsets) == 0)
            first_ids[starts_in_window] = visible.values[
                visible.offsets[:-1][starts_in_window]
            ]
            surfaces = self._surfaces.take(visible.values).joined(visible.offsets)
            chunks.append(surfaces.values)
            offsets += surfaces.offsets
        has_prefix = (self._starts_with_space[first_ids] & self._adds_prefix).tolist()
        texts = RaggedArray(np.concatenate(chunks), offsets).as_binary().to_pylist()
        return [
            text[skip:].decode(errors="replace")
            for text, skip in zip(texts, has_prefix, strict=True)
        ]

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words, MAX_CACHED_WORDS)

    @cached_property
    def _edges(self) -> LazyHashTable:
        def lookup_targets(keys: np.ndarray) -> np.ndarray:
            indices = np.searchsorted(self._edge_keys, keys)
            return np.where(
                self._edge_keys[indices] == keys, self._edge_targets[indices], 0
            )

        return LazyHashTable(lookup_targets)

    @cached_property
    def _allowed_pairs(self) -> LazyHashTable:
        return LazyHashTable(
            lambda pairs: self._merges.compatible(pairs >> 32, pairs & 0xFFFFFFFF)
        )

    def _cut(self, texts: RaggedArray) -> WordBatch:
        is_space = texts.values == SPACE
        return split_before_gaps(
            texts, is_space & (not self._pieces_span_words), ~is_space
        )

    def _encode_words(self, word_bytes: pa.Array) -> RaggedArray:
        for table in (self._edges, self._allowed_pairs):
            if len(table) > MAX_CACHED_PAIRS:
                table.clear()
        content = RaggedArray.of_bytes(word_bytes)
        code_points = np.frombuffer(
            content.values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        words = RaggedArray.of_lengths(
            code_points, pc.utf8_length(word_bytes.view(pa.string())).to_numpy()
        )
        source, piece = self._shortest_path(words)
        word_offsets = np.searchsorted(source, words.offsets)
        unknown_idx = np.flatnonzero(piece == self.unknown)
        if not len(unknown_idx) or not self._has_byte_fallback:
            return RaggedArray(piece, word_offsets)
        char_offsets = np.append(
            np.flatnonzero(content.values & 0xC0 != 0x80), len(content.values)
        )
        fallback_ids = RaggedArray(
            self._byte_pieces[content.values], char_offsets
        ).take(source[unknown_idx])
        widths = np.ones(len(piece), np.int64)
        widths[unknown_idx] = fallback_ids.lengths
        output = RaggedArray.of_lengths(np.repeat(piece, widths), widths)
        output.values[ranges(output.offsets[unknown_idx], fallback_ids.lengths)] = (
            fallback_ids.values
        )
        return output.joined(word_offsets)

    def _compose(self, words: RaggedArray) -> _Lattice:
        """Traverse the lexicon trie from all character positions at once, adding an arc for each matching piece."""
        source = np.arange(len(words.values), dtype=np.int32)
        remaining = np.repeat(words.offsets[1:], words.lengths) - source
        node = self._edges[words.values.astype(np.int64)]
        arcs = [
            (
                source,
                source + 1,
                np.where(self._piece_at[node] >= 0, self._piece_at[node], self.unknown),
            )
        ]
        while len(
            active := np.flatnonzero((node > 0) & (remaining[source] > len(arcs)))
        ):
            source = source[active]
            node = self._edges[
                node[active] << _CHARACTER_BITS | words.values[source + len(arcs)]
            ]
            matched = np.flatnonzero(self._piece_at[node] >= 0)
            arcs.append(
                (
                    source[matched],
                    source[matched] + len(arcs) + 1,
                    self._piece_at[node[matched]],
                )
            )
        return _Lattice(*map(np.concatenate, zip(*arcs, strict=True)))

    def _force_user_pieces(
        self, lattice: _Lattice, min_state: int, final_state: int
    ) -> _Lattice:
        """Drop arcs that overlap a matched user-defined piece, since BPE extracts those pieces before merging.

        User-defined pieces are matched leftmost-longest, starting at ``min_state``.
        """
        is_user = self._is_user_piece[lattice.piece]
        candidates = np.flatnonzero(is_user & (lattice.source >= min_state))
        forced = candidates[
            select_leftmost_longest(
                lattice.source[candidates], lattice.target[candidates]
            )
        ]
        covered = np.zeros(final_state, bool)
        covered[
            ranges(
                lattice.source[forced], lattice.target[forced] - lattice.source[forced]
            )
        ] = True
        covered_before = lengths_to_offsets(covered)
        keep_mask = ~is_user & (
            covered_before[lattice.source] == covered_before[lattice.target]
        )
        keep_mask[forced] = True
        return lattice.where(keep_mask)

    def _arc_weights(self, previous: np.ndarray, piece: np.ndarray) -> np.ndarray:
        if self._merges is None:
            return self._weights[piece]
        allowed = (
            self._allowed_pairs[previous.astype(np.int64) << 32 | piece]
            & self._merges.reachable[piece]
        )
        return np.where(
            allowed | (piece == self.unknown) | self._is_user_piece[piece],
            self._weights[piece],
            np.inf,
        )

    def _shortest_path(self, words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the source state and piece of each arc on the shortest path.

        The lattice is built one window of states at a time, with a margin that covers every arc near the boundaries.
        Only the best incoming arc of each state is stored for backtracking.
        """
        final_state = len(words.values)
        margin = 2 * self._longest
        min_state = 0
        best_piece = np.full(final_state + 1, self.unknown, np.int32)
        width = np.zeros(final_state + 1, np.uint16)
        distance = np.zeros(1)
        for start in range(0, final_state, WINDOW_SIZE):
            base = max(0, start - margin)
            stop = min(final_state, start + WINDOW_SIZE)
            window = words.window(base, stop + margin)
            lattice = self._compose(window)
            if self._merges and self._is_user_piece.any():
                lattice = self._force_user_pieces(
                    lattice, min_state - base, len(window.values)
                )
                committed = self._is_user_piece[lattice.piece] & (
                    lattice.source < stop - margin - base
                )
                min_state = max(
                    min_state, base + lattice.target[committed].max(initial=0)
                )
            distance = np.append(
                distance[base - start - 1 :], np.full(stop - start, np.inf)
            )
            self._relax(
                lattice,
                start - base,
                distance,
                best_piece[base : stop + 1],
                width[base : stop + 1],
            )
        states = _backtrack_states(width)
        return states - width[states], best_piece[states]

    def _relax(
        self,
        lattice: _Lattice,
        settled: int,
        distance: np.ndarray,
        best_piece: np.ndarray,
        width: np.ndarray,
    ) -> None:
        """Update ``distance``, ``best_piece`` and its ``width`` in place for the states after ``settled``.

        Every path passes through the cut states, which no arc spans, so the segments between them are searched
        together, one depth at a time. Only one path into a state passes the merge filter, so the best incoming
        arc also determines the filter's state.
        """
        n_states = lattice.target.max() + 1
        opened, closed = (
            np.bincount(states, minlength=n_states)
            for states in (lattice.source + 1, lattice.target)
        )
        is_cut_state = np.cumsum(opened - closed) == 0
        segment_start = np.maximum.accumulate(
            np.where(is_cut_state, np.arange(n_states), 0)
        )
        lattice = lattice.where(
            (lattice.target > settled) & (lattice.target < len(distance))
        )
        depth = lattice.target - segment_start[lattice.source]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        source, target, piece = lattice.where(order)
        # An extra sentinel state with no incoming arcs represents the start of every segment.
        prev = np.where(is_cut_state[source], len(distance), source)
        costs = np.append(distance, 0)
        pieces = np.append(best_piece, self.unknown)
        arcs_per_depth = np.bincount(depth, minlength=1)
        levels = lengths_to_offsets(
            arcs_per_depth[
                : np.flatnonzero(arcs_per_depth >= SMALL_ARC_COUNT).max(initial=0) + 1
            ]
        )
        for arcs in (slice(*level) for level in pairwise(levels)):
            new_cost = costs[prev[arcs]] + self._arc_weights(
                pieces[prev[arcs]], piece[arcs]
            )
            np.minimum.at(costs, target[arcs], new_cost)
            best = arcs.start + np.flatnonzero(new_cost == costs[target[arcs]])
            pieces[target[best]], width[target[best]] = (
                piece[best],
                target[best] - source[best],
            )
        get_weight = cache(
            lambda *pair: self._arc_weights(*np.array(pair)[:, None]).item()
        )
        cost_view, piece_view, width_view = map(memoryview, (costs, pieces, width))
        for start, stop, label, state in zip(
            *(memoryview(x[levels[-1] :]) for x in (source, target, piece, prev))
        ):
            if (
                new_cost := cost_view[state] + get_weight(piece_view[state], label)
            ) <= cost_view[stop]:
                cost_view[stop], piece_view[stop], width_view[stop] = (
                    new_cost,
                    label,
                    stop - start,
                )
        distance[:], best_piece[:] = costs[:-1], pieces[:-1]


def _backtrack_states(width: np.ndarray) -> np.ndarray:
    """Return the states on the best path except the first, backtracking by pointer doubling within each window."""
    on_path = np.zeros(len(width), bool)
    state = len(width) - 1
    while state:
        base = max(0, state - WINDOW_SIZE)
        visited = on_path[base : state + 1]
        jump, visited[-1] = (
            np.maximum(np.arange(len(visited)) - width[base : state + 1], 0),
            True,
        )
        while jump[-1]:
            visited[jump[visited]] = True
            jump = jump[jump]
        visited[0] = False
        earliest = base + int(visited.argmax())
        state = earliest - int(width[earliest])
    return np.flatnonzero(on_path)


def _compile_lexicon(ids: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the trie and return its sorted (node, character) keys, their targets, and each node's piece id or -1."""
    edges: dict[int, int] = {}
    terminal_nodes = []
    for piece in ids:
        node = 0
        for character in piece:
            node = edges.setdefault(
                node << _CHARACTER_BITS | ord(character), len(edges) + 1
            )
        terminal_nodes.append(node)
    piece_at = np.full(len(edges) + 1, -1, np.int32)
    piece_at[terminal_nodes] = list(ids.values())
    keys, targets = np.array([*sorted(edges.items()), (1 << 62, 0)]).T.copy()
    return keys, targets, piece_at


def _compile_merges(model: PieceModel, ids: dict[str, int]) -> MergeRules:
    """Build the BPE merge rules: two pieces merge if their concatenation is a piece, highest score first."""
    ranks = np.unique(-np.array(model.scores), return_inverse=True)[1].tolist()
    merges = {
        (ids[piece[:split]], ids[piece[split:]]): (ranks[piece_id], piece_id)
        for piece, piece_id in ids.items()
        for split in range(1, len(piece))
        if piece[:split] in ids and piece[split:] in ids
    }
    char_ids = [
        [ids[c] for c in piece] if kind == NORMAL else []
        for piece, kind in zip(model.pieces, model.types)
    ]
    return MergeRules(char_ids, merges)


def _surface_bytes(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return (
        {NORMAL: piece, USER_DEFINED: piece, UNKNOWN: UNKNOWN_TEXT}
        .get(kind, "")
        .encode()
    )
