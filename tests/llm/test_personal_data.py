"""All addresses and numbers in this module are synthetic test data, obfuscated on purpose."""

from __future__ import annotations

import time
from collections import Counter

import pyarrow as pa
import pytest

from ledgercast.llm.deobfuscation import CASCADE, deobfuscate
from ledgercast.llm.personal_data import (
    find_personal_data,
    find_spans,
    redact_personal_data,
)
from tests.llm import plain
from tests.llm.corpus import documents, make_edge_case_rows, generate_fragment_texts
from tests.support import get_physical_plan, rows

FRAGMENTS = (
    "a",
    "b.c",
    "@",
    ".",
    "_",
    "-",
    " ",
    "+1",
    "(",
    "25",
    "0",
    "256",
    "1.2.",
    "4111 1111 ",
    "11111111",
    "é",
)
OBFUSCATION_FRAGMENTS = (
    " at ",
    " [AT] ",
    " dot ",
    "(.)",
    "com",
    "one",
    " Two ",
    "un ",
    "\u200b",
    "а",
    "７",
    "plus ",
    "fünf",
)
OBFUSCATION_FRAGMENTS += ("O", "l", "double ", "oh", "%40", "&#46;", "\u0336")


def find_pii_spans(text: str):
    return find_spans(next(deobfuscate(pa.array([text]))))


@pytest.mark.parametrize(
    ("kind", "written"),
    [
        ("email", "kim.lee [at] mail [dot] example"),
        ("email", "kim dot lee at mail dot example"),
        ("email", "kim(at)mail.example"),
        ("email", "kim AT mail.example"),
        ("email", "kim at mail.example"),
        ("email", "kim.lee at shop.example"),
        ("email", "kim42 at shop.example"),
        ("email", "kim arobase poste point example"),
        ("email", "kim_at_mail_dot_example"),
        ("email", "kim arroba correo punto example"),
        ("email", "kіm＠mаil.ex\u200bample"),
        ("email", "kim&#64;mail&#x2E;example"),
        ("email", "kim%40mail.example"),
        ("email", "k\u0336i\u0336m\u0336@mail.example"),
        ("ip", "l92.0.2.1O7"),
        ("card", "4l11 1I11 111l 1111"),
        ("phone", "+1 2O2 5\ufe0f\u20e355 О142"),
        ("phone", "plus double four double seven double-oh nine triple oh one two"),
        ("ip", "one nine two dot zero dot two dot 17"),
        ("ip", "192[.]0[.]2[.]17"),
        ("card", "four one one one 1111 eins eins eins eins １١\U0001d7d91"),
        ("phone", "plus one (202) five-five-five oh one four two"),
        ("phone", "+33 un, neuf, neuf 00\u200b–12 34"),
    ],
)
def test_detects_obfuscated_pii_at_source_offsets(kind, written):
    text = (
        f"\U0001f600 two\u200b\u200b points [dot] here: \u200b{written}\u200b; thanks"
    )
    assert [
        (span.kind, text[span.start : span.end])
        for span in find_pii_spans(text)
        if span.disguised
    ] == [(kind, written)]


@pytest.mark.parametrize(
    "text",
    [
        "Visit us at example.com at one or two.",
        "Look at this point here, and at the dot there.",
        "We stopped at that point net of tax.",
        "Sales rose, but at one point net income fell.",
        "Look at the dot com years.",
        "Log in at mail.example, or contact us at shop.example.",
        "Contact support at www.shop.example or contact sales at shop.example/help.",
        "The sale at shop.example, e.g. at shop.example.",
        "Version one dot two dot three",
        "411111111111111 un jour",
        "A double room, a triple one; I owe 10l, up 40% to 2.o.",
        "Il.lo.Io.oI",
        "Просто текст: οδός 7",
    ],
)
def test_no_false_positives_in_ordinary_text(text):
    assert find_pii_spans(text) == []


@pytest.mark.parametrize(
    "opening", ["E-mail: ", "Please write to ", "Kontakt ", "courriel : "]
)
def test_detects_email_after_context_cue_and_excludes_cue_from_span(opening):
    text = f"{opening}kim at shop.example today"
    assert [text[span.start : span.end] for span in find_pii_spans(text)] == [
        "kim at shop.example"
    ]


def test_unobfuscated_spans_match_reference_with_or_without_obfuscation():
    texts = generate_fragment_texts(1, 4_000, *FRAGMENTS) + generate_fragment_texts(
        2, 2_000, *FRAGMENTS, *OBFUSCATION_FRAGMENTS
    )
    actual = [
        [span[:3] for span in find_spans(text) if not span.disguised]
        for text in deobfuscate(pa.array(texts))
    ]
    assert actual == list(map(plain.identifiers, texts))
    assert len({kind for spans in actual for kind, _, _ in spans}) == 4


def test_skipping_untriggered_transducers_matches_full_cascade():
    texts = [
        text[:14]
        for text in generate_fragment_texts(
            3, 6_000, *FRAGMENTS, *OBFUSCATION_FRAGMENTS
        )
    ]
    for deobfuscated in deobfuscate(pa.array(texts)):
        text = deobfuscated.source
        for transducer in CASCADE:
            text, _ = transducer.apply(text)
        assert deobfuscated.text == text


def test_scans_adversarial_input_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "a",
        "7",
        "1.",
        "a@",
        "+1(",
        "one ",
        " at a dot",
        "\u200b0",
        "l",
        "lO1",
        "double ",
        "&#0",
    ):
        find_pii_spans(fragment * 50_000 + ".0.0.0")
    find_pii_spans(("k" * 90 + " at a.com ") * 20_000)
    assert time.process_time() - start_time < 20


def test_scans_and_redacts_edge_case_rows_without_shuffle(spark):
    pii_row = (
        99,
        "To 1.2.3.4@mail.example or kim [at] mail [dot] example, card 4111-1111-1111-1111.",
    )
    docs_df = documents(spark, [*make_edge_case_rows(), pii_row])
    spans_df = find_personal_data(docs_df, keep=["doc_id", "spans"])
    assert "Exchange" not in get_physical_plan(spans_df)
    expected_clean = Counter((row[0], ()) for row in make_edge_case_rows())
    assert rows(spans_df, "doc_id", "spans.kind") == expected_clean + Counter(
        [(99, ("email", "email", "ip", "card"))]
    )
    expected_redacted = Counter(
        [
            *(row[:2] for row in make_edge_case_rows()),
            (99, "To [EMAIL] or [EMAIL], card [CARD]."),
        ]
    )
    assert rows(redact_personal_data(docs_df)) == expected_redacted
    for operator in (find_personal_data, redact_personal_data):
        assert operator(documents(spark, [])).collect() == []
