"""Split UTF-8 texts into words. Delimiters are ASCII, so splitting operates directly on bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgercast.llm.arrays import RaggedArray, factorize_rows

SPACE = ord(" ")
# Longer inputs are processed in windows of about this many bytes to bound the size of intermediate arrays.
WINDOW_BYTES = 2 << 20


class WordBatch(NamedTuple):
    """The words of a batch of texts. Text i spans word indices ``groups[i]`` to ``groups[i + 1]``, exclusive."""

    spelled: RaggedArray
    groups: np.ndarray


def between(byte_values: np.ndarray, low: str, high: str) -> np.ndarray:
    return byte_values - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_space(byte_values: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (byte_values == SPACE) | between(byte_values, "\t", "\r")


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    return RaggedArray(
        texts.values + between(texts.values, "A", "Z") * np.uint8(32), texts.offsets
    )


def split_words(texts: RaggedArray, word_mask: np.ndarray) -> WordBatch:
    """Split each text into maximal runs of bytes selected by ``word_mask``, appending one space to each word."""
    padded = texts.ended_with(SPACE)
    padded_mask = np.insert(word_mask, texts.offsets[1:], False)
    is_terminator = np.zeros(len(padded_mask), bool)
    is_terminator[1:] = padded_mask[:-1] & ~padded_mask[1:]
    keep_mask = padded_mask | is_terminator
    word_bytes = padded.values[keep_mask]
    ends = np.flatnonzero(is_terminator[keep_mask])
    word_bytes[ends] = SPACE
    return WordBatch(
        RaggedArray(word_bytes, np.append(0, ends + 1)),
        np.searchsorted(np.flatnonzero(is_terminator), padded.offsets),
    )


def split_before_gaps(
    texts: RaggedArray, delimiter_mask: np.ndarray, word_mask: np.ndarray
) -> WordBatch:
    """Split each text wherever a delimiter byte follows a word byte. All bytes are preserved."""
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[1:-1] = delimiter_mask[1:] & word_mask[:-1]
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary)
    return WordBatch(
        RaggedArray(texts.values, starts), np.searchsorted(starts, texts.offsets)
    )


def split_in_windows(
    texts: RaggedArray, split_fn: Callable[[RaggedArray], WordBatch]
) -> Iterator[WordBatch]:
    """Apply ``split_fn`` to consecutive byte windows of ``texts``. Texts outside a window have no words in its batch.

    ``split_fn`` must preserve all bytes. Words never span windows, so a window grows until it holds a complete word.
    """
    start, window_size = 0, WINDOW_BYTES
    while start + window_size < len(texts.values):
        words, groups = split_fn(texts.window(start, start + window_size))
        if len(words) == 1:
            window_size *= 2
            continue
        complete_offsets = words.offsets[:-1]
        yield WordBatch(
            RaggedArray(words.values[: complete_offsets[-1]], complete_offsets),
            np.minimum(groups, len(words) - 1),
        )
        start = start + complete_offsets[-1]
        window_size = WINDOW_BYTES
    yield split_fn(texts.window(start, len(texts.values)))


def split_on_whitespace(texts: RaggedArray) -> WordBatch:
    """Split texts on whitespace with ``split_words``, windowing large inputs to bound intermediate array sizes."""
    if len(texts.values) <= WINDOW_BYTES:
        return split_words(texts, ~is_space(texts.values))
    values, lengths, groups = [], [], 0
    for window in split_in_windows(
        texts,
        lambda chunk: split_before_gaps(
            chunk, is_space(chunk.values), ~is_space(chunk.values)
        ),
    ):
        window_texts = window.spelled.joined(window.groups)
        words = split_words(window_texts, ~is_space(window_texts.values))
        values.append(words.spelled.values)
        lengths.append(words.spelled.lengths.astype(np.int32))
        groups += words.groups
    return WordBatch(
        RaggedArray.of_lengths(np.concatenate(values), np.concatenate(lengths)), groups
    )


class WordCache:
    """Caches the tokens of each distinct word. The cache is cleared once it exceeds ``capacity`` words."""

    # Token and byte totals also count against the capacity, so that very long words cannot exhaust memory.
    TOKENS_PER_WORD, BYTES_PER_WORD = 16, 64

    def __init__(
        self, tokenize: Callable[[pa.Array], RaggedArray], capacity: int = 700_000
    ) -> None:
        self._tokenize = tokenize
        self._capacity = capacity
        self._forget()

    def tokens(
        self, texts: RaggedArray, split_fn: Callable[[RaggedArray], WordBatch]
    ) -> RaggedArray:
        """Tokenize each text by splitting it with ``split_fn`` and concatenating the tokens of its words."""
        window_tokens = list(map(self._tokens_of, split_in_windows(texts, split_fn)))
        return RaggedArray(
            np.concatenate([ids.values for ids in window_tokens]),
            sum(ids.offsets for ids in window_tokens),
        )

    def _tokens_of(self, words: WordBatch) -> RaggedArray:
        weighted_sizes = (
            len(self._known.values) // self.TOKENS_PER_WORD,
            self._spellings.nbytes // self.BYTES_PER_WORD,
        )
        if max(len(self._spellings), *weighted_sizes) > self._capacity:
            self._forget()
        distinct_words, word_ids = factorize_rows(words.spelled)
        cache_rows = self._rows_of(distinct_words)
        misses = np.flatnonzero(cache_rows < 0)
        if len(misses):
            new_words, cache_rows[misses] = distinct_words.take(misses), len(
                self._known
            ) + np.arange(len(misses))
            self._known = self._known.followed_by(self._tokenize(new_words))
            self._spellings = pa.concat_arrays([self._spellings, new_words])
        return self._known.take(cache_rows[word_ids]).joined(words.groups)

    def _rows_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache row, or -1 on a miss. The hash table is built on the batch, the smaller side."""
        batch_indices = (
            pc.index_in(self._spellings, distinct_words).fill_null(-1).to_numpy()
        )
        cache_rows = np.full(len(distinct_words), -1)
        hits = np.flatnonzero(batch_indices >= 0)
        cache_rows[batch_indices[hits]] = hits
        return cache_rows

    def _forget(self) -> None:
        self._spellings = pa.array([], pa.binary())
        self._known = RaggedArray.of_lengths(np.empty(0, np.int32), [])
