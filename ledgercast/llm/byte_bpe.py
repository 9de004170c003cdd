"""Tokenization with the ``tokenizers`` library, cached so that each distinct word is encoded only once."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgercast.llm.arrays import RaggedArray, lengths_to_offsets, row_sums
from ledgercast.llm.words import (
    SPACE,
    WordCache,
    WordBatch,
    between,
    split_before_gaps,
    is_space,
)

# Number of words concatenated into each tokenizer input, to amortize the high per-text overhead.
WORDS_PER_CALL = 64
# Non-ASCII code points that the pre-tokenizer regex treats as whitespace.
UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
# The symbol that represents a space in a byte-level vocabulary.
SPACE_SYMBOL = "Ġ"
# Punctuation split from the preceding letters, so that a word has one cache entry regardless of punctuation.
CLOSING_PUNCTUATION = ",.:;!?"


class LibraryTokenizer:
    """Encode texts to token ids using a tokenizer file, without BOS/EOS tokens, truncation or padding.

    A standard byte-level tokenizer never merges whitespace with the preceding text or punctuation with a letter,
    so texts are split at those boundaries and the segments are cached. Other tokenizers encode whole texts.
    """

    def __init__(self, path: str) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        self._cuts_at_spaces = (
            config["normalizer"] is None
            and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            == ("ByteLevel", False)
            and pre_tokenizer.get("use_regex", True)
            and not any(
                map(
                    model.get,
                    (
                        "dropout",
                        "unk_token",
                        "continuing_subword_prefix",
                        "end_of_word_suffix",
                    ),
                )
            )
            and all(map(_is_plain_token, config["added_tokens"]))
        )
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._closing_marks = [
            ord(char)
            for char in CLOSING_PUNCTUATION
            if char not in "".join(added_tokens)
        ]
        self._merges_keep_words_apart = (
            self._cuts_at_spaces
            and model.get("type") == "BPE"
            and not model.get("ignore_merges")
            and not any(map(str.isalpha, added_tokens))
            and not re.search(f"[A-Za-z]{SPACE_SYMBOL}", " ".join(model["vocab"]))
        )
        self.size = max(
            [
                len(model["vocab"]),
                *(token["id"] + 1 for token in config["added_tokens"]),
            ]
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self._cuts_at_spaces:
            return _encode_batch(self._library, _decode_utf8(texts))
        return self._cache.tokens(RaggedArray.of_bytes(texts), self._cut)

    @cached_property
    def _library(self) -> Tokenizer:
        # Avoid oversubscribing the CPU: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merges_alone(self) -> Tokenizer:
        """A model-only tokenizer that skips the pre-tokenizer regex, which is slower than the BPE merges."""
        return Tokenizer(self._library.model)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.array(
            [
                len(self._library.id_to_token(token_id) or "")
                for token_id in range(self.size)
            ]
        )

    def _cut(self, texts: RaggedArray) -> WordBatch:
        data = texts.values
        is_separator = is_space(data)
        after_letter = _is_letter(data[:-1])
        for punctuation in self._closing_marks:
            is_separator[1:] |= after_letter & (data[1:] == punctuation)
        return split_before_gaps(texts, is_separator, ~_is_whitespace_end(data))

    def _encode_words(self, word_array: pa.Array) -> RaggedArray:
        words = RaggedArray.of_bytes(word_array)
        if not self._merges_keep_words_apart:
            return self._encode_any(words)
        n_letters = row_sums(_is_letter(words.values), words.offsets)
        is_simple = (
            (words.values[words.offsets[:-1]] == SPACE)
            & (n_letters == words.lengths - 1)
            & (n_letters > 0)
        )
        simple_words, other_words = (
            RaggedArray.of_bytes(word_array.filter(mask))
            for mask in (is_simple, ~is_simple)
        )
        ids = self._encode_simple(simple_words).followed_by(
            self._encode_any(other_words)
        )
        return ids.take(
            np.where(
                is_simple,
                np.cumsum(is_simple),
                len(simple_words) + np.cumsum(~is_simple),
            )
            - 1
        )

    def _encode_simple(self, words: RaggedArray) -> RaggedArray:
        """Fast path for a space followed by ASCII letters: each word is one pre-token, and no merge spans two."""
        chunks = words.joined(
            np.append(np.arange(0, len(words), WORDS_PER_CALL), len(words))
        )
        byte_level_texts = [
            chunk.replace(" ", SPACE_SYMBOL)
            for chunk in _decode_utf8(chunks.as_binary())
        ]
        return self._by_word(_encode_batch(self._merges_alone, byte_level_texts), words)

    def _encode_any(self, words: RaggedArray) -> RaggedArray:
        """Encode arbitrary words, concatenating them only where the pre-tokenizer will split them again."""
        starts = words.offsets[:-1]
        is_chunk_start = (
            ~is_space(words.values[starts])
            | _is_whitespace_end(words.values)[starts - 1]
        )
        is_chunk_start[::WORDS_PER_CALL] = True
        chunks = words.joined(np.append(np.flatnonzero(is_chunk_start), len(words)))
        return self._by_word(
            _encode_batch(self._library, _decode_utf8(chunks.as_binary())), words
        )

    def _by_word(self, ids: RaggedArray, words: RaggedArray) -> RaggedArray:
        """Split the token ids of concatenated words into one row per word, using each token's byte length."""
        return RaggedArray(
            ids.values,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids.values]), words.offsets
            ),
        )


def _decode_utf8(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.cast(pa.binary()).to_pylist()
    ]


def _encode_batch(tokenizer: Tokenizer, texts: list[str]) -> RaggedArray:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return RaggedArray.of_lengths(
        np.fromiter(chain.from_iterable(ids), np.int32), list(map(len, ids))
    )


def _is_letter(data: np.ndarray) -> np.ndarray:
    return between(data, "a", "z") | between(data, "A", "Z")


def _is_plain_token(token: dict) -> bool:
    is_visible_ascii = all("!" <= char <= "~" for char in token["content"])
    return is_visible_ascii and not (
        token["lstrip"] or token["rstrip"] or token["single_word"]
    )


def _is_whitespace_end(data: np.ndarray) -> np.ndarray:
    """Return a mask marking the last byte of each UTF-8 whitespace character."""
    is_end = is_space(data)
    multibyte_spaces = [chr(code_point).encode() for code_point in UNICODE_SPACES]
    candidates = np.flatnonzero(
        np.logical_or.reduce(
            [
                data == lead_byte
                for lead_byte in {space[0] for space in multibyte_spaces}
            ]
        )
    )
    for space in multibyte_spaces if len(candidates) else ():
        matches = candidates[candidates + len(space) <= len(data)]
        for offset, byte in enumerate(space):
            matches = matches[data[matches + offset] == byte]
        is_end[matches + len(space) - 1] = True
    return is_end
