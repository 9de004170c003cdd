"""Static, interleaved rANS (range asymmetric numeral systems) coding of token ids.

Based on Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014). Token i of
a block is assigned to lane ``i % n_lanes``. The lanes have 64-bit states and share one stream of 32-bit words, so
one vectorized operation advances them all. A checkpoint stores the lane states and stream offset at the start of a
segment, along with the segment's checksum, so each segment can be decoded and verified independently.
"""

from __future__ import annotations

import zlib
from functools import cached_property
from typing import NamedTuple

import numpy as np

# Frequencies sum to 2 ** PRECISION_BITS.
PRECISION_BITS = 20
MAX_LANES = 2_048
# A lane's stored state takes eight bytes, so small blocks get fewer lanes.
MIN_TOKENS_PER_LANE = 128
# Number of coding steps between checkpoints. Each step advances all lanes.
STEPS_PER_CHECKPOINT = 256

_STATE_LOWER_BOUND = 1 << 32


class CorruptBlockError(ValueError):
    """Raised when a stored block is truncated or its tokens do not match their checksum."""


class Checkpoint(NamedTuple):
    """Decoder state at the start of a segment, with its offsets into the block's tokens and word stream."""

    token: int
    n_tokens: int
    word: int
    states: bytes
    crc32: int


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


class FrequencyTable:
    """Token id frequencies, shared by all blocks in a dataset."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = np.asarray(frequencies, np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Normalize counts to the coder's precision. Every id gets a frequency of at least 1 so it can be encoded."""
        if not 2 <= len(counts) <= 1 << PRECISION_BITS - 1:
            raise ValueError(
                f"A vocabulary needs between 2 and {1 << PRECISION_BITS - 1} ids"
            )
        remaining_slots = (1 << PRECISION_BITS) - len(counts)
        frequencies = 1 + np.floor(
            counts / max(1, counts.sum()) * remaining_slots
        ).astype(np.int64)
        frequencies[counts.argmax()] += (1 << PRECISION_BITS) - frequencies.sum()
        return cls(frequencies)

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[Checkpoint]]:
        """Encode one block into a stream and checkpoints. Encoding runs in reverse so that decoding runs forwards."""
        n_lanes = min(MAX_LANES, max(1, len(ids) // MIN_TOKENS_PER_LANE))
        segment_size = n_lanes * STEPS_PER_CHECKPOINT
        states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
        words, n_words, snapshots = [np.empty(0, "<u4")], 0, []
        for start in reversed(range(0, len(ids), n_lanes)):
            step_ids = ids[start : start + n_lanes]
            state = states[: len(step_ids)]
            frequency = self.frequencies.take(step_ids)
            overflow_lanes = np.flatnonzero(state >> 64 - PRECISION_BITS >= frequency)
            words.append(state[overflow_lanes].astype("<u4"))
            n_words += len(overflow_lanes)
            state[overflow_lanes] >>= 32
            state += state // frequency * (
                (1 << PRECISION_BITS) - frequency
            ) + self.starts.take(step_ids)
            if start % segment_size == 0:
                snapshots.append((start, n_words, states.astype("<u8").tobytes()))
        checkpoints = [
            Checkpoint(
                start,
                len(tokens := ids[start : start + segment_size]),
                n_words - remaining_words,
                state_bytes,
                checksum(tokens),
            )
            for start, remaining_words, state_bytes in reversed(snapshots)
        ]
        return np.concatenate(words[::-1]).tobytes(), checkpoints

    def decode(self, stream: bytes, checkpoint: Checkpoint) -> np.ndarray:
        """Decode and verify the token ids of the segment that starts at ``checkpoint``."""
        words = np.frombuffer(stream, "<u4", len(stream) // 4)
        word_offset = checkpoint.word
        states = np.frombuffer(checkpoint.states, "<u8").copy()
        ids = np.empty(checkpoint.n_tokens, np.int32)
        for start in range(0, len(ids), len(states)):
            state = states[: len(ids) - start]
            slot = state & (1 << PRECISION_BITS) - 1
            ids[start : start + len(state)] = step_ids = self._id_of_slot.take(
                slot.view(np.int64)
            )
            state[:] = (
                self.frequencies.take(step_ids) * (state >> PRECISION_BITS)
                + slot
                - self.starts.take(step_ids)
            )
            underflow_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            if word_offset + len(underflow_lanes) > len(words):
                raise CorruptBlockError("A block's stream ends too early")
            state[underflow_lanes] = (
                state[underflow_lanes] << 32
                | words[word_offset : word_offset + len(underflow_lanes)]
            )
            word_offset += len(underflow_lanes)
        if checksum(ids) != checkpoint.crc32:
            raise CorruptBlockError(
                f"The stretch at token {checkpoint.token} of a block fails its checksum"
            )
        return ids

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.view(np.int64))
