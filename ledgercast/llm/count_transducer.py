"""A BPE tokenizer with end-of-word suffixes, compiled into a deterministic transducer that counts tokens.

The transducer consumes characters. It composes lowercasing, pre-tokenization and byte-pair encoding, and each
transition emits the number of tokens it finalizes. A 50,000-token vocabulary has far more states than a corpus
visits, so each transition is compiled lazily on first use and cached as a single entry in a lookup
table.
"""

from __future__ import annotations

import json
import unicodedata
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, normalizers

from ledgercast.llm.arrays import LazyHashTable
from ledgercast.llm.merges import MergeRules

# The only supported split pattern: these contractions, letters, a single digit, or other non-whitespace characters.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
SPLIT_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# A task clears its transition cache once it exceeds this size, which bounds memory usage.
MAX_TRANSITIONS = 650_000

_END_OF_WORD = 256
_NUM_SYMBOLS = 257
_CHARACTER_BITS = 21
# Placeholder for a special token. It never occurs in input text because UTF-8 cannot encode a lone surrogate.
_SPECIAL_SENTINEL = "\ud800"
_GAP = "gap"
_LETTER = "letter"
_DIGIT = "digit"
_OTHER = "other"

_OpenToken = tuple[int, int, int]
"""A partially matched token: its trie node, a bitmask of allowed tokens in its subtree, and the count before it."""
_WordState = tuple[int, int, tuple[_OpenToken, ...]]
"""The last token and the token count if the word were truncated here, plus the partially matched tokens."""
_INITIAL_WORD_STATE: _WordState = (-1, 0, ())


class Vocabulary:
    """Tokenizer data that is precomputed once: the token trie and the rules for which tokens can be adjacent."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        _validate_tokenizer_config(config, path)
        self.special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.front_end = json.dumps(
            config | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        )
        symbols = {
            token: _token_to_symbols(token, model["end_of_word_suffix"])
            for token in model["vocab"]
        }
        # Assign IDs in sorted order so that the tokens in each trie subtree form a contiguous ID range.
        token_ids = {
            seq: token_id for token_id, seq in enumerate(sorted(symbols.values()))
        }
        merges = {
            (token_ids[symbols[left]], token_ids[symbols[right]]): (
                rank,
                token_ids[symbols[left + right]],
            )
            for rank, (left, right) in enumerate(model["merges"])
        }
        self.rules = MergeRules(
            [
                [token_ids[unit] for unit in _initial_merge_units(seq)]
                for seq in token_ids
            ],
            merges,
        )
        self.edges: dict[int, int] = {}
        self.first = [0]
        self.size = [len(token_ids)]
        self.is_token = [False]
        for seq, token_id in token_ids.items():
            node = 0
            for symbol in seq:
                node = self.edges.setdefault(
                    node * _NUM_SYMBOLS + symbol, len(self.first)
                )
                if node == len(self.first):
                    self.first.append(token_id)
                    self.size.append(0)
                    self.is_token.append(False)
                self.size[node] += 1
            self.is_token[node] = True


class CountTransducer:
    """Lazily compiled states and transitions. State 0 is the initial state, and a space always returns to it."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._front_end = Tokenizer.from_str(vocabulary.front_end)
        self._followers = lru_cache(8_192)(self._follower_bits)
        self._read = lru_cache(1 << 16)(self._split_character)
        self._forget()

    def characters(self, text: str) -> str:
        """Return the transducer input: each special token becomes one sentinel, and the rest is NFC-normalized."""
        for token in self._vocabulary.special_tokens:
            text = text.replace(token, _SPECIAL_SENTINEL)
        if unicodedata.is_normalized("NFC", text):
            return text
        return _SPECIAL_SENTINEL.join(
            map(normalizers.NFC().normalize_str, text.split(_SPECIAL_SENTINEL))
        )

    def step(
        self, states: np.ndarray, characters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states and emitted token counts for a batch of states and characters."""
        packed = self._transitions[states << _CHARACTER_BITS | characters]
        return packed >> 32, packed & 0xFFFFFFFF

    def trim(self) -> None:
        """Clear the transition cache if it is too large. Treat state IDs from before this call as invalid."""
        if len(self._transitions) > MAX_TRANSITIONS:
            self._forget()

    def _forget(self) -> None:
        self._states: list[tuple[str, _WordState]] = [(_GAP, _INITIAL_WORD_STATE)]
        self._numbers = {self._states[0]: 0}
        self._open_tokens: dict[_OpenToken, _OpenToken] = {}
        self._transitions = LazyHashTable(
            lambda keys: list(map(self._compile, keys.tolist()))
        )

    def _compile(self, key: int) -> int:
        state_id, code_point = divmod(key, 1 << _CHARACTER_BITS)
        mode, word_state = self._states[state_id]
        emitted = int(chr(code_point) == _SPECIAL_SENTINEL)
        mode, symbols = self._read(mode, " " if emitted else chr(code_point))
        for symbol in symbols:
            word_state, finalized = self._advance(word_state, symbol)
            emitted += finalized
        next_state_id = self._numbers.setdefault(
            state := (mode, word_state), len(self._states)
        )
        if next_state_id == len(self._states):
            self._states.append(state)
        return next_state_id << 32 | emitted

    def _split_character(self, mode: str, raw_character: str) -> tuple[str, list[int]]:
        """Return the pre-tokenizer's next mode and output, using ``tokenizers`` for casing and character classes."""
        output: list[int] = []
        pre_tokenize = self._front_end.pre_tokenizer.pre_tokenize_str
        for character in self._front_end.normalizer.normalize_str(raw_character):
            n_doubled = len(pre_tokenize(character * 2))
            n_after_letter = len(pre_tokenize("a" + character))
            kind = (
                _GAP
                if not n_doubled
                else (
                    _DIGIT
                    if n_doubled == 2
                    else _LETTER if n_after_letter == 1 else _OTHER
                )
            )
            mode = _pretokenize_step(mode, character, kind, output)
        return mode, output

    def _follower_bits(self, token: int) -> int:
        rules = self._vocabulary.rules
        allowed = rules.reachable if token < 0 else rules.followers(token)
        return int.from_bytes(
            np.packbits(allowed, bitorder="little").tobytes(), "little"
        )

    def _advance(self, word_state: _WordState, symbol: int) -> tuple[_WordState, int]:
        """Run one step of the subset construction. Exactly one open token can end on any symbol."""
        trie, (last_token, count, open_tokens), still_open = (
            self._vocabulary,
            word_state,
            [],
        )
        for node, allowed, prior_count in (
            *open_tokens,
            (0, self._followers(last_token), count),
        ):
            if child := trie.edges.get(node * _NUM_SYMBOLS + symbol):
                allowed = (
                    allowed >> trie.first[child] - trie.first[node]
                    & (1 << trie.size[child]) - 1
                )
                if allowed & 1 and trie.is_token[child]:
                    last_token, count, allowed = (
                        trie.first[child],
                        prior_count + 1,
                        allowed - 1,
                    )
                if allowed:
                    still_open.append((child, allowed, prior_count))
        if symbol == _END_OF_WORD:
            return _INITIAL_WORD_STATE, count
        finalized = min([count, *(prior_count for _, _, prior_count in still_open)])
        rebased = [
            (node, allowed, prior_count - finalized)
            for node, allowed, prior_count in still_open
        ]
        return (
            last_token,
            count - finalized,
            tuple(map(self._open_tokens.setdefault, rebased, rebased)),
        ), finalized


def _pretokenize_step(mode: str, character: str, kind: str, output: list[int]) -> str:
    """Apply the split pattern to one character, appending bytes and end-of-word markers to ``output``.

    Return the next mode, which also buffers the prefix of a possible contraction.
    """
    if mode.startswith("'"):
        if mode + character in CONTRACTIONS:
            output += [*(mode + character).encode(), _END_OF_WORD]
            return _GAP
        if any(
            contraction.startswith(mode + character) for contraction in CONTRACTIONS
        ):
            return mode + character
        output += [ord("'")] if mode == "'" else [ord("'"), _END_OF_WORD, ord(mode[1])]
        mode = _OTHER if mode == "'" else _LETTER
    if mode not in (kind, _GAP):
        output.append(_END_OF_WORD)
    if kind == _GAP or character == "'" and mode != _OTHER:
        return _GAP if kind == _GAP else "'"
    output += character.encode()
    if kind == _DIGIT:
        output.append(_END_OF_WORD)
    return _GAP if kind == _DIGIT else kind


def _validate_tokenizer_config(parts: dict, path: str) -> None:
    model = parts["model"]
    pre_tokenizers = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
    if not (
        (parts["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and [pre_tokenizer["type"] for pre_tokenizer in pre_tokenizers]
        == ["Split", "ByteLevel"]
        and pre_tokenizers[0]["pattern"] == {"Regex": SPLIT_PATTERN}
        and not (
            pre_tokenizers[1]["add_prefix_space"] or pre_tokenizers[1]["use_regex"]
        )
        and model.get("end_of_word_suffix")
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token["normalized"] or token["single_word"]
            for token in parts["added_tokens"]
        )
    ):
        raise ValueError(
            f"{path} is not a lower-casing, byte-level BPE tokenizer with word ends"
        )


@cache
def _unicode_to_bytes() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Visible Latin-1 bytes encode as themselves, the rest from U+0100 up."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {chr(byte): byte for byte in range(256)} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _token_to_symbols(token: str, suffix: str) -> tuple[int, ...]:
    end_marker = (_END_OF_WORD,) if token.endswith(suffix) else ()
    return (
        *map(_unicode_to_bytes().__getitem__, token.removesuffix(suffix)),
        *end_marker,
    )


def _initial_merge_units(symbols: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Split a token into the single bytes that BPE starts from, attaching any end-of-word marker to the last one."""
    last_byte_idx = len(symbols) - (2 if symbols[-1] == _END_OF_WORD else 1)
    return [*((symbol,) for symbol in symbols[:last_byte_idx]), symbols[last_byte_idx:]]
