from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgercast.llm import count_transducer
from ledgercast.llm.count_transducer import CountTransducer, Vocabulary
from ledgercast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from ledgercast.llm.tasks import resolve_tokenizer_path
from ledgercast.llm.token_counts import (
    count_batch,
    count_tokens,
    prefix_token_counts,
    build_state_maps,
)
from tests.llm.corpus import (
    THOROUGH_SETTINGS,
    documents,
    text_strategy,
    make_edge_case_rows,
    generate_fragment_texts,
)
from tests.support import get_physical_plan, rows

FRAGMENTS = (
    *" \n'''relvsTd7²!İΣé\x1c\xa0가",
    "the",
    "aa",
    "</w>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(resolve_tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def transducer(vocabulary):
    return CountTransducer(vocabulary)


def counted(tokenizer, texts) -> list[int]:
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@THOROUGH_SETTINGS
@given(
    texts=st.lists(text_strategy(*FRAGMENTS), min_size=1, max_size=5),
    width=st.sampled_from([1, 3, 16]),
)
def test_counts_match_reference_for_any_chunk_width(transducer, library, texts, width):
    assert count_batch(transducer, texts, width).tolist() == counted(library, texts)


def test_counts_match_reference_after_state_eviction(transducer, library, monkeypatch):
    monkeypatch.setattr(count_transducer, "MAX_TRANSITIONS", 1_000)
    tokens = [token.removesuffix("</w>") for token in sorted(library.get_vocab())]
    periodic_texts = ["x" + "ha" * 40_000, "!" * 30_001, "abc" * 9_000]
    for texts in (
        generate_fragment_texts(1, 200, *tokens),
        generate_fragment_texts(2, 3_000, *FRAGMENTS),
        periodic_texts,
    ):
        assert count_batch(transducer, texts).tolist() == counted(library, texts)


def test_followers_match_pairwise_merge_replay(vocabulary):
    rules = vocabulary.rules
    token_ids = np.arange(len(rules.reachable))
    for token_id in token_ids[::2_500]:
        expected = rules.reachable & rules.compatible(
            np.full_like(token_ids, token_id), token_ids
        )
        assert (rules.followers(token_id) == expected).all()


def test_prefix_scan_is_exact_for_non_synchronizing_automaton():
    chunks = np.random.default_rng(0).integers(0, 9, (37, 20))
    totals = prefix_token_counts(
        *build_state_maps(lambda state, digit: ((state + digit) % 7, state), chunks),
        len(chunks),
    )
    states = np.append(0, np.cumsum(chunks) % 7)
    assert totals.tolist() == np.append(0, np.cumsum(states))[::20].tolist()


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(resolve_tokenizer_path(BYTE_TOKENIZER))


def test_counts_edge_case_rows_without_shuffle(spark, library):
    docs = [*make_edge_case_rows(), (98, "a " * 2_048), (99, "a " * 2_049)]
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    result_df = count_tokens(documents(spark, docs), path, keep=["doc_id", "n_tokens"])
    assert "Exchange" not in get_physical_plan(result_df)
    expected_counts = counted(library, [row[1] for row in docs])
    assert rows(result_df) == Counter(
        (row[0], len((row[1] or "").encode()), n, n > 2_048)
        for row, n in zip(docs, expected_counts)
    )
    assert count_tokens(documents(spark, []), path).collect() == []
