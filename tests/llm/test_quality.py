"""Tests for the perplexity quality filter. All low-quality documents are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgercast.llm import quality
from ledgercast.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    SortedHashTable,
    extract_ngrams,
)
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    generate_fragment_texts,
)
from tests.support import rows

LOW_QUALITY_DOCS = {
    901: (
        "high_perplexity",
        " ".join(
            "".join(random.Random(n).choices("qxzjkvw#$%", k=7)) for n in range(120)
        ),
    ),
    902: (
        "low_perplexity",
        " ".join(
            random.Random(0).choices(["the", "ing", "er", "and", "thethe"], k=120)
        ),
    ),
    903: ("high_perplexity", generate_text(7, lang="de")),
    904: ("repetitive", " ".join([generate_text(8, 30)] * 3)),
    905: (
        "high_perplexity",
        " ".join(word for word in generate_text(9, 25).split() for _ in range(6)),
    ),
}
CLEAN_DOCS = [
    (100 + n, generate_text(n, 60 + n % 7 * 30, lang), lang)
    for n, lang in enumerate(["en", "de"] * 80, 10)
]
CORPUS = [
    *(row[:3] for row in make_edge_case_rows()),
    *CLEAN_DOCS,
    *((doc_id, text, "en") for doc_id, (_, text) in LOW_QUALITY_DOCS.items()),
]


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], order: int) -> None:
        self.order = order
        self.after = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            count_freqs, lower_order_counts = Counter(counts.values()), Counter()
            self.discounts[n] = FALLBACK_DISCOUNTS
            if all(count_freqs[k] for k in (1, 2, 3)):
                estimate = [
                    k
                    - (k + 1)
                    * count_freqs[1]
                    / (count_freqs[1] + 2 * count_freqs[2])
                    * count_freqs[k + 1]
                    / count_freqs[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[n] = (
                    estimate if min(estimate) > 0 else FALLBACK_DISCOUNTS
                )
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == b"\xff" else 1
            counts = lower_order_counts

    def grams(self, text: str) -> list[bytes]:
        padded = (
            b"\xff" * (self.order - 1) + re.sub("[0-9]", "0", text).encode() + b"\xfe"
        )
        return [
            padded[start : start + self.order]
            for start in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram: bytes) -> float:
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        counts = self.after.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        discounts = {
            byte: self.discounts[len(ngram)][min(count, 3) - 1]
            for byte, count in counts.items()
        }
        return (
            counts.get(ngram[-1], 0)
            - discounts.get(ngram[-1], 0)
            + sum(discounts.values()) * lower_order_prob
        ) / sum(counts.values())


@pytest.fixture(scope="module")
def model(spark):
    return quality.fit_language_model(documents(spark, CORPUS))


@pytest.fixture(scope="module")
def verdicts(spark):
    return quality.filter_by_perplexity(documents(spark, CORPUS)).collect()


def test_word_statistics_match_reference():
    texts = generate_fragment_texts(
        1,
        1_500,
        "a ",
        "a a a a ",
        "a a a a\n",
        "b",
        "\n",
        "\r",
        " ",
        "é#",
        "|\x0c",
        "\x1c\n",
    )
    assert list(zip(*quality.word_statistics(pa.array(texts)))) == list(
        map(plain.word_statistics, texts)
    )


@pytest.mark.parametrize("lang", ["en", "de", quality.POOLED_LANG, "never seen"])
def test_model_matches_reference_on_seen_and_unseen_text(model, lang):
    reference = ReferenceKneserNeyModel(
        [
            text or ""
            for _, text, doc_lang in CORPUS
            if lang in (doc_lang, quality.POOLED_LANG)
        ],
        model.order,
    )
    assert sum(
        reference.probability(b"the " + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)
    texts = [
        "",
        "t",
        generate_text(4),
        generate_text(999),
        generate_text(999, lang="fr"),
        "\x00 42 日本",
    ]
    (ngrams,) = extract_ngrams(pa.array(texts), model.order)
    actual = SortedHashTable(model.entries.toArrow()).surprisals(
        ngrams, pa.array([lang] * len(texts)), model.order
    )
    expected = [
        -sum(math.log(reference.probability(ngram)) for ngram in reference.grams(text))
        for text in texts
    ]
    assert actual == pytest.approx(expected, rel=1e-5)


def test_computes_statistics_for_edge_case_rows(verdicts):
    actual = Counter((row.doc_id, *row[2:8], row.base_failed) for row in verdicts)
    expected_stats = [
        (doc_id, plain.word_statistics(text)) for doc_id, text, _ in CORPUS
    ]
    assert actual == Counter(
        (doc_id, *stats, stats[0] < 20 or 100 * stats[4] > 30 * stats[0])
        for doc_id, stats in expected_stats
    )
    assert not any(row.kept for row in verdicts if row.base_failed)
    assert [(row.lang, row.kept) for row in verdicts if row.doc_id is None] == [
        ("und", True)
    ]


def test_rejects_low_quality_docs_at_both_bounds_and_keeps_clean_docs(verdicts):
    reasons = {row.doc_id: row.reason for row in verdicts}
    assert {doc_id: reasons[doc_id] for doc_id in LOW_QUALITY_DOCS} == {
        doc_id: reason for doc_id, (reason, _) in LOW_QUALITY_DOCS.items()
    }
    assert [doc_id for doc_id, _, _ in CLEAN_DOCS if reasons[doc_id]] == []


def test_rejects_keyword_lists_even_when_separator_is_common(spark):
    long_words = (
        [word for word in generate_text(seed, 400).split() if len(word) > 8]
        for seed in range(12)
    )
    keyword_docs = [
        (doc_id, " | ".join(words), "en")
        for doc_id, words in enumerate(long_words, 800)
    ]
    rejected_df = quality.filter_by_perplexity(
        documents(spark, CLEAN_DOCS + keyword_docs)
    ).where("NOT kept")
    assert rows(rejected_df, "doc_id", "reason") == Counter(
        (doc_id, "high_perplexity") for doc_id, _, _ in keyword_docs
    )


def test_rejects_noise_with_variant_or_rare_language_tags(spark):
    tags = ["EN", "en-GB", None, "", "xx", "not a tag"]
    rng = random.Random(4)
    noise_texts = [
        " ".join("".join(rng.choices("qxzjkvw#$%", k=7)) for _ in range(90))
        for _ in range(7)
    ]
    noise_docs = [
        (800, text, tag)
        for tag in tags
        for text in noise_texts[: 7 if tag in (None, "xx") else 1]
    ]
    clean_docs = [(700, generate_text(700 + n), tag) for n, tag in enumerate(tags)]
    result_df = quality.filter_by_perplexity(
        documents(spark, CLEAN_DOCS + clean_docs + noise_docs)
    )
    assert rows(result_df.where("NOT kept"), "doc_id", "reason") == Counter(
        {(800, "high_perplexity"): len(noise_docs)}
    )


def test_perplexity_bounds_are_inclusive(spark, model):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id), "en") for doc_id in (300, 301, 302)]
    )
    result_df = quality.filter_by_perplexity(
        docs_df, quality.QualityRules(below=0, above=0), model
    ).orderBy("perplexity")
    assert [row.reason for row in result_df.collect()] == [
        "low_perplexity",
        None,
        "high_perplexity",
    ]


def test_perplexity_bounds_use_per_language_quartiles(verdicts):
    for lang in ("en", "de"):
        lang_rows = [
            row for row in verdicts if row.lang == lang and not row.base_failed
        ]
        q1, median, q3 = np.quantile(
            np.log([row.perplexity for row in lang_rows]), [0.25, 0.5, 0.75]
        )
        deviation = max((q3 - q1) / 1.349, 0.3)
        longest = max(lang_rows, key=lambda row: row.n_words)
        bounds = np.exp([median - 3 * deviation, median + 5 * deviation])
        assert [longest.min_perplexity, longest.max_perplexity] == pytest.approx(bounds)


def test_model_head_is_bounded_and_contains_most_frequent_ngrams(model):
    n_entries = model.entries.count()
    head, is_complete = model.head(n_entries // 10)
    assert not is_complete
    assert len(head.keys) - 1 <= n_entries // 10
    (ngrams,) = extract_ngrams(pa.array([generate_text(999, 500)]), model.order)
    _, rare_ngrams = head.known_surprisals(ngrams, pa.array(["en"]), model.order)
    assert 0 < len(rare_ngrams.values) < len(ngrams.values) / 5
    assert model.head(n_entries)[1]


@pytest.mark.parametrize("max_bytes", [0, 84_000])
def test_results_are_unchanged_when_model_exceeds_broadcast_limit(
    spark, model, monkeypatch, max_bytes
):
    monkeypatch.setattr(quality, "BLOCK_BYTES", 100_000)
    docs_df = documents(spark, [*CORPUS, (999, generate_text(999, lang="fr"), "de")])
    blockwise_df = quality.filter_by_perplexity(
        docs_df, model=model, max_broadcast_bytes=max_bytes
    )
    assert rows(blockwise_df) == rows(
        quality.filter_by_perplexity(docs_df, model=model)
    )


def test_empty_input_returns_no_rows(spark):
    assert quality.filter_by_perplexity(documents(spark, [])).collect() == []
