"""Test documents. All texts, addresses and identifiers are synthetic."""

from __future__ import annotations

import random
from itertools import accumulate

from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """id row words hashes spans fingerprint component_id kept reason language accepted host declared piece_ids
    n_tokens start segment document block tie part place first length category""".split()
SYLLABLES = {
    "en": "the ing er and th ou wh ly sh ea ed tion",
    "de": "sch ung keit ein ch ü ver ge ß ä der zu",
    "fr": "eau é ment ç oi le è aux que ier ê de",
}
THOROUGH_SETTINGS = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang].split()
    weights = list(accumulate(1 / rank for rank in range(1, len(syllables) + 1)))
    words = (
        "".join(rng.choices(syllables, cum_weights=weights, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [12, 1, 1])[0] for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "One",
    "two\x0bWORDS",
    "  spaces   around\r\n\r\nlines \n",
    "ÉTÉ été İstanbul ΟΔΟΣ 日本語 \U0001f600\x00 no\xa0break\u2003 wide",
    "it's 'll we'VE <|endoftext|> <|startoftext|><s> <0x41> ▁mark 12345",
    "a" * 20_001,
    "7" * 5_000,
    "same line\n" * 300,
    generate_text(0, 30_000),
]


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts, a duplicate row, a duplicate text, an ID with two texts, and null non-text columns."""
    records = [
        (doc_id, text, "en", "feed") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    records += [(50, generate_text(1), "en", "feed")] * 2 + [
        (40, generate_text(1), "en", "blog")
    ]
    records += [
        (60, generate_text(2), "en", None),
        (60, generate_text(3, lang="de"), "de", "feed"),
        (None, generate_text(4), None, None),
    ]
    return [(*row, len(row[1]) if row[0] and row[1] else None) for row in records]


def documents(spark, values: list[tuple]) -> DataFrame:
    """Create a two-partition documents DataFrame, with extra columns that collide with internal names."""
    padded_rows = [
        (*row, *(None, None, "en", "feed", None)[len(row) :]) for row in values
    ]
    return (
        frame(spark, DOCUMENT_SCHEMA, padded_rows)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))
        .coalesce(2)
    )


def text_strategy(*fragments: str) -> st.SearchStrategy[str]:
    """Return a Hypothesis strategy that concatenates the given fragments and arbitrary characters."""
    return st.lists(
        st.sampled_from(fragments) | st.characters(codec="utf-8"), max_size=40
    ).map("".join)


def generate_fragment_texts(seed: int, count: int, *fragments: str) -> list[str]:
    """Generate random texts by concatenating only the given fragments."""
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)]
