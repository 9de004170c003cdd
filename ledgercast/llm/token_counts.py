"""Exact token counts without materializing tokens, using a counting transducer run over chunks in parallel.

Texts are split into fixed-length chunks regardless of token boundaries. A chunk's *state map* gives the exit
state and the number of tokens emitted for each possible entry state. Map composition is associative, so a prefix
scan yields every chunk's actual state and count in a logarithmic number of steps (Mytkowicz, Musuvathi and
Schulte, "Data-parallel finite-state machines", 2014).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgercast.llm.arrays import lengths_to_offsets
from ledgercast.llm.count_transducer import CountTransducer, Vocabulary
from ledgercast.llm.tasks import map_texts, sanitize_text

CONTEXT_TOKENS = 2_048
CHUNK_CHARACTERS = 128
# Number of preceding characters used to predict a chunk's entry state.
LOOKBACK_CHARACTERS = 16
BATCH_BYTES = 4 << 20

StepFunction = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = CONTEXT_TOKENS,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for each text.

    Counts match the ``tokenizers`` library without BOS and EOS tokens. A special token that appears literally in a
    text counts as one token, and null or empty texts have zero tokens. Texts are never truncated, and ``over_limit``
    is true only when the count is strictly greater than ``max_tokens``. A result column replaces any ``keep`` column
    with the same name. Duplicate rows are preserved, and empty input gives empty output. No shuffle is required.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_path))

    def compute_counts(texts: pa.Array) -> list:
        n_tokens = count_batch(
            _get_cached_transducer(vocabulary.value), texts.to_pylist()
        )
        return [pc.binary_length(texts), n_tokens, n_tokens > max_tokens]

    result_ddl = "n_bytes long, n_tokens long, over_limit boolean"
    return map_texts(
        docs, compute_counts, [sanitize_text(text_col)], result_ddl, keep, BATCH_BYTES
    )


def count_batch(
    transducer: CountTransducer,
    texts: Sequence[str],
    chunk_size: int = CHUNK_CHARACTERS,
) -> np.ndarray:
    """Count each text's tokens. Texts are padded to whole chunks with at least one space and scanned as one stream."""
    transducer.trim()
    padded = [
        text + " " * (chunk_size - len(text) % chunk_size)
        for text in map(transducer.characters, texts)
    ]
    chunks = np.frombuffer(
        "".join(padded).encode("utf-32-le", "surrogatepass"), "<i4"
    ).reshape(-1, chunk_size)
    totals = prefix_token_counts(
        *build_state_maps(transducer.step, chunks), len(chunks)
    )
    return np.diff(
        totals[lengths_to_offsets([len(text) // chunk_size for text in padded])]
    )


def build_state_maps(
    step: StepFunction, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build all state maps as two arrays: the successor index and the token count of each (chunk, state) entry.

    Each map covers the chunk's predicted entry state and every exit state of the previous map. Entry 0 is the
    start of the first chunk. The last entry is an end-of-stream sentinel that points to itself.
    """
    predicted = np.append(
        0,
        _run_transducer(
            step,
            np.zeros(len(chunks) - 1, np.int64),
            chunks[:-1, -LOOKBACK_CHARACTERS:],
        )[0],
    )
    entry_keys = exit_keys = counts = np.empty(0, np.int64)
    pending = np.arange(len(chunks)) << 32 | predicted
    end_key = len(chunks) << 32
    lookahead = 1
    while len(pending):
        states, emitted = _run_transducer(
            step, pending & 0xFFFFFFFF, chunks[pending >> 32]
        )
        next_keys = (pending >> 32) + 1 << 32 | states
        entry_keys = np.append(entry_keys, pending)
        exit_keys = np.append(exit_keys, next_keys)
        counts = np.append(counts, emitted)
        missing = np.setdiff1d(next_keys, entry_keys)
        # Repetitive text keeps mispredicting the same states, so speculate on them over a growing lookahead window.
        candidates = (missing[:, None] + (np.arange(lookahead) << 32)).ravel()
        pending = np.setdiff1d(candidates[candidates < end_key], entry_keys)
        lookahead = min(2 * lookahead, 1 + len(chunks) // (1 + len(missing)))
    order = np.argsort(entry_keys)
    return np.append(
        np.searchsorted(entry_keys[order], exit_keys[order]), len(order)
    ), np.append(counts[order], 0)


def prefix_token_counts(
    successors: np.ndarray, counts: np.ndarray, n_chunks: int
) -> np.ndarray:
    """Return the cumulative token count before each chunk and after the last, computed by pointer doubling."""
    path = np.zeros(1, np.int64)
    totals = np.zeros(1, np.int64)
    while len(path) <= n_chunks:
        path, totals = np.append(path, successors[path]), np.append(
            totals, totals + counts[path]
        )
        successors, counts = successors[successors], counts + counts[successors]
    return totals[: n_chunks + 1]


def _run_transducer(
    step: StepFunction, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    totals = np.zeros(len(states), np.int64)
    for characters in np.ascontiguousarray(chunks.T):
        states, emitted = step(states, characters)
        totals += emitted
    return states, totals


@lru_cache(1)
def _get_cached_transducer(vocabulary: Vocabulary) -> CountTransducer:
    """Return a transducer cached per worker process, so that tasks reuse what it has already compiled."""
    return CountTransducer(vocabulary)
