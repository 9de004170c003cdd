"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers, even when obfuscated.

The detectors run on both the original text and its deobfuscated form. Matches in the deobfuscated text are
mapped back to their source characters, so every span refers to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from string import ascii_letters, digits
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgercast.llm.deobfuscation import DeobfuscatedText, deobfuscate
from ledgercast.llm.tasks import map_texts, sanitize_text

PII_TYPES = ("email", "ip", "card", "phone")

# PII patterns. Email matching is anchored on the "@" so that it stays linear on long words.
EMAIL_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP_ADDRESS = re.compile(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}")
CARD_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class PiiSpan(NamedTuple):
    """A PII match, with code point offsets into the original text; ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(
    docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and each text's PII ``spans``, sorted in ``PII_TYPES`` order and then by position.

    Spans of different types may overlap. A null or empty text has no spans. A ``keep`` column named ``spans`` is
    overwritten. Duplicate rows are preserved, and an empty input gives an empty result. No shuffle is needed,
    and the run time is linear in the text length, even for very long texts.
    """

    def detect_batch(texts: pa.Array) -> list:
        return [list(map(find_spans, deobfuscate(texts)))]

    result_schema = (
        "spans array<struct<kind: string, start: int, end: int, disguised: boolean>>"
    )
    return map_texts(docs, detect_batch, [sanitize_text(text_col)], result_schema, keep)


def redact_personal_data(
    docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``text``, with each PII match replaced by a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. All other text is unchanged, and a null text stays null.
    Rows and columns are handled as in ``find_personal_data``.
    """

    def redact_batch(texts: pa.Array) -> list:
        return [
            [
                text.source and redact(text.source, find_spans(text))
                for text in deobfuscate(texts)
            ]
        ]

    return map_texts(
        docs,
        redact_batch,
        [sanitize_text(text_col, keep_null=True)],
        "text string",
        keep,
    )


def find_spans(revealed: DeobfuscatedText) -> list[PiiSpan]:
    plain = set(detect_pii(revealed.source))
    spans = [PiiSpan(*match, False) for match in plain]
    if revealed.text != revealed.source:
        deobfuscated = {
            (kind, *revealed.source_span(start, end))
            for kind, start, end in detect_pii(revealed.text)
        }
        spans += [PiiSpan(*match, True) for match in deobfuscated - plain]
    return sorted(
        spans, key=lambda span: (PII_TYPES.index(span.kind), span.start, span.end)
    )


def detect_pii(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each PII type. Invalid matches are dropped, not retried."""
    yield from (("email", *span) for span in _find_emails(text))
    detectors: dict[str, tuple[re.Pattern[str], Callable[[str], bool]]] = {
        "ip": (IP_ADDRESS, _is_ip_address),
        "card": (CARD_NUMBER, _is_card_number),
        "phone": (PHONE_NUMBER, lambda found: 9 <= sum(map(str.isdigit, found)) <= 15),
    }
    for kind, (pattern, is_valid) in detectors.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def redact(text: str, spans: Sequence[PiiSpan]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    cursor = 0
    for domain in EMAIL_DOMAIN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()


def _is_ip_address(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_card_number(found: str) -> bool:
    """Return whether the match has 13 to 19 digits and a valid Luhn checksum."""
    values = [int(character) for character in reversed(found) if character.isdigit()]
    doubled = (sum(divmod(2 * value, 10)) for value in values[1::2])
    return 13 <= len(values) <= 19 and (sum(values[::2]) + sum(doubled)) % 10 == 0
