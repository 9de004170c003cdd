"""The normaliser of a SentencePiece model: its character map, followed by its rules for spaces."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgercast.llm.arrays import RaggedArray, select_leftmost_longest, ranges, row_sums
from ledgercast.llm.piece_model import (
    SPACE_MARK,
    USER_DEFINED,
    CharacterMap,
    PieceModel,
)

# This sentinel byte never occurs in UTF-8, so no rule can match across a text boundary.
_END_OF_TEXT = 0xFF


class Normaliser:
    """A deterministic transducer from raw text to the normalised form used by the vocabulary."""

    def __init__(self, model: PieceModel) -> None:
        self._map = model.character_map
        self._adds_prefix = model.adds_prefix
        self._squeezes = model.squeezes_spaces
        self._protected = [
            piece.replace(" ", SPACE_MARK).encode()
            for piece, piece_type in zip(model.pieces, model.types, strict=True)
            if piece_type == USER_DEFINED
        ]

    def apply(self, texts: pa.Array) -> pa.Array:
        normalised = (
            _apply_character_map(texts, self._map, self._protected)
            if self._map
            else texts
        )
        if self._squeezes:
            normalised = pc.replace_substring_regex(
                pc.ascii_ltrim(normalised, " "), "  +", " "
            )
        normalised = pc.replace_substring_regex(normalised, SPACE_MARK, " ")
        if self._squeezes:
            normalised = pc.ascii_rtrim(normalised, " ")
        if not self._adds_prefix:
            return normalised
        # Unless spaces are collapsed, a text gets the prefix even if the character map removes all its characters.
        is_empty = pc.equal(normalised if self._squeezes else texts, "")
        return pc.if_else(
            is_empty, normalised, pc.binary_replace_slice(normalised, 0, 0, " ")
        )


def _apply_character_map(
    texts: pa.Array, rules: CharacterMap, protected: Sequence[bytes]
) -> pa.Array:
    """Apply the longest matching rule from left to right, copying ``protected`` pieces and unmatched text as is."""
    content = RaggedArray.of_bytes(texts).ended_with(_END_OF_TEXT)
    match_lengths, replacement_offsets = _match_longest_rules(
        content.values, rules.units
    )
    raw = content.values.tobytes()
    for piece in sorted(protected, key=len):
        pattern = b"%s(?=%s)" % (re.escape(piece[:1]), re.escape(piece[1:]))
        positions = [match.start() for match in re.finditer(pattern, raw)]
        match_lengths[positions], replacement_offsets[positions] = len(piece), -1
    starts = np.flatnonzero(match_lengths)
    starts = starts[select_leftmost_longest(starts, starts + match_lengths[starts])]
    starts = starts[replacement_offsets[starts] >= 0]

    # Each input byte emits a slice of the concatenated input and replacements: itself, a replacement or nothing.
    source_offsets = np.arange(len(raw))
    widths = (content.values != _END_OF_TEXT).astype(np.int64)
    ends = np.flatnonzero(rules.replacements == 0)
    widths[ranges(starts, match_lengths[starts])] = 0
    widths[starts] = (
        ends[np.searchsorted(ends, replacement_offsets[starts])]
        - replacement_offsets[starts]
    )
    source_offsets[starts] = len(raw) + replacement_offsets[starts]
    output = np.append(content.values, rules.replacements)[
        ranges(source_offsets, widths)
    ]
    return (
        RaggedArray.of_lengths(output, row_sums(widths, content.offsets))
        .as_binary()
        .view(pa.string())
    )


def _match_longest_rules(
    content: np.ndarray, units: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of the longest rule matching at each byte (0 if none) and the offset of its replacement."""
    child_offsets = units >> 10 << ((units & 0x200) >> 6)
    match_lengths, replacement_offsets = np.zeros((2, len(content)), np.int64)
    starts = np.flatnonzero(content & 0xC0 != 0x80)
    nodes = np.full(len(starts), child_offsets[0])
    depth = 0
    while len(starts):
        labels = content[starts + depth]
        nodes ^= labels
        active = (units[nodes] & 0x800000FF == labels) & (labels != _END_OF_TEXT)
        starts = starts[active]
        nodes = nodes[active]
        depth = depth + 1
        matched = units[nodes] & 0x100 > 0
        nodes ^= child_offsets[nodes]
        match_lengths[starts[matched]], replacement_offsets[starts[matched]] = (
            depth,
            units[nodes[matched]] & 0x7FFFFFFF,
        )
    return match_lengths, replacement_offsets
