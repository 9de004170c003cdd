"""Transducers that normalize obfuscated identifiers and track character offsets back to the source text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc

# Cyrillic and Greek letters, dashes and full stops that resemble ASCII, each followed by its ASCII equivalent.
HOMOGLYPHS = """
    аa еe іi јj оo рp сc ѕs уy хx һh ԁd ԛq ԝw АA ВB ЕE ІI ЈJ КK МM НH ОO РP СC ЅS ТT ХX
    αa ιi κk νv οo ρp υu ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX
    ‐- ‒- –- −- 。.
"""
# Letters that resemble digits inside a number, each followed by the corresponding digit.
DIGIT_HOMOGLYPHS = "O0 o0 I1 l1"
# Marks that leave the base character legible: combining strokes and underlines, emoji variation selector and keycap.
COMBINING_MARKS = (*range(0x332, 0x339), 0xFE0F, 0x20E3)
# Zero-width characters: soft hyphen, zero-width spaces and joiners, directional marks and byte order mark.
INVISIBLE_CODE_POINTS = (
    0xAD,
    *range(0x200B, 0x2010),
    *range(0x202A, 0x202F),
    *range(0x2060, 0x2065),
    0xFEFF,
)
# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# Digit words that usually mean something else. They are converted only in a run with an unambiguous word.
AMBIGUOUS_DIGIT_WORDS = ("oh", "null", "un", "uno", "sept", "dos")
# Words that repeat the following digit, mapped to the repeat count.
REPEAT_WORDS = {"double": 2, "triple": 3}
# HTML entities and URL encodings of "@" and ".".
AT_ESCAPES = "&#0*64;|&#x0*40;|&commat;|%40"
DOT_ESCAPES = "&#0*46;|&#x0*2e;|&period;|%2e"
# Spelled-out forms of "@" and "." in the supported languages.
AT_WORDS = "at|ät|arobase|arroba"
DOT_WORDS = "dot|punkt|point|punto"
# Common top-level domains. A bare "at" is treated as an ordinary word unless a domain ending in one follows.
TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|info|biz|io|co|eu|uk|de|fr|es|ch|nl|ca|au|mx|example"
)
# Words that precede or follow "at" in ordinary prose and should not be treated as a local part or domain.
PROSE_BEFORE_AT = "me|us|you|him|her|it|them|in|on|up|is|are|here|now|online|more|available|found|hosted|account|server"
PROSE_AFTER_AT = (
    "a|an|the|this|that|some|any|each|every|which|my|your|his|her|its|our|their"
)
# Keywords that introduce an email address, and the first domain labels of email providers.
CONTACT_WORDS = "e-?mail|mail|mailto|contact|write to|kontakt|courriel|contacto|correo"
MAIL_HOSTS = "[a-z]{0,12}mail|outlook|yahoo|icloud|aol|gmx|proton|courriel|correo"
# Maximum lookbehind of a rule, in characters.
LEFT_CONTEXT = 96

_HOMOGLYPH_MAP = dict(HOMOGLYPHS.split())
_DIGIT_HOMOGLYPH_TABLE = str.maketrans(dict(DIGIT_HOMOGLYPHS.split()))
_WORD_TO_DIGIT = {
    word: str(value)
    for words in DIGIT_WORDS
    for value, word in enumerate(words.split())
} | {"oh": "0"}


@dataclass(frozen=True)
class Alignment:
    """The length-changing edits to a text, each as ``(output_start, output_end, input_start, input_end)``."""

    edits: list[tuple[int, int, int, int]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, position: int) -> tuple[int, int]:
        edit_idx = bisect_right(self.edits, position, key=lambda edit: edit[0])
        _, output_end, input_start, input_end = (
            self.edits[edit_idx - 1] if edit_idx else (0, 0, 0, 0)
        )
        if position < output_end:
            return input_start, input_end
        return input_end + position - output_end, input_end + position - output_end + 1


@dataclass(frozen=True)
class DeobfuscatedText:
    """A ``source`` text, its deobfuscated ``text``, and the alignments that map offsets between them."""

    source: str
    text: str
    alignments: list[Alignment]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the deobfuscated text back to its span in the source."""
        for alignment in reversed(self.alignments):
            start, end = alignment.source_span(start, end)
        return start, end


@dataclass(frozen=True)
class Transducer:
    """A context-dependent rewrite rule, applied from left to right. Unmatched text passes through unchanged.

    ``trigger`` is a simpler prefilter pattern, without context, that must match every text the rule changes.
    A match is rewritten only if the preceding text ends with the pattern ``after``.
    """

    pattern: str
    trigger: str
    output: Callable[[str], str]
    after: str = ""

    def apply(self, text: str) -> tuple[str, Alignment]:
        edits: list[tuple[int, int, int, int]] = []

        def rewrite(match: re.Match[str]) -> str:
            replacement = (
                self.output(match[0])
                if self._is_in_context(text, match.start())
                else match[0]
            )
            if len(replacement) != len(match[0]):
                start = match.start() + (edits[-1][1] - edits[-1][3] if edits else 0)
                edits.append((start, start + len(replacement), *match.span()))
            return replacement

        return re.sub(self.pattern, rewrite, text), Alignment(edits)

    def _is_in_context(self, text: str, position: int) -> bool:
        if not self.after:
            return True
        return bool(
            re.compile(rf"(?i:{self.after})\Z").search(
                text, max(0, position - LEFT_CONTEXT), position
            )
        )


@cache
def _normalize_character(character: str) -> str:
    """Map full-width, styled and circled forms (via NFKC), digits of any script and homoglyphs to ASCII."""
    normalized = str(
        unicodedata.digit(character, unicodedata.normalize("NFKC", character))
    )
    normalized = _HOMOGLYPH_MAP.get(normalized, normalized)
    return normalized if len(normalized) == 1 and normalized.isascii() else character


def _words_to_digits(run: str) -> str:
    words = re.split("[ ,-]+", run.lower())
    if all(word in AMBIGUOUS_DIGIT_WORDS for word in words) or set(words).difference(
        _WORD_TO_DIGIT, REPEAT_WORDS
    ):
        return run
    return "".join(
        _WORD_TO_DIGIT.get(word, "") * REPEAT_WORDS.get(prev, 1)
        for prev, word in pairwise(["", *words])
    )


def _delimited_word_pattern(words: str) -> str:
    return rf" ?[\[({{<] ?(?:{words}) ?[\])}}>] ?|_(?:{words})_| -(?:{words})- "


def _bare_at_rules() -> tuple[Transducer, ...]:
    """Build the rules for a bare "at" before an unobfuscated domain, which in prose often refers to a website.

    It is rewritten to "@" only before an email provider, or after a local part that either follows a contact
    keyword or contains digits or punctuation.
    """
    at = f"(?i) (?:{AT_WORDS}) "
    label = "[a-z0-9-]{1,63}+"
    domain = rf"(?=(?:{label}\.){{1,6}}(?:{TOP_LEVEL_DOMAINS})\b)"
    trigger = rf"{at}[a-z0-9-]+\.[a-z0-9]"
    not_url = r"(?!www\.|[a-z0-9.-]{1,253}+/)"
    word_start = rf"(?<![\w./@+-])(?!(?:{PROSE_BEFORE_AT})\Z)"
    local_part = rf"{word_start}[a-z0-9._+-]*[a-z0-9]"
    non_word = rf"{word_start}[a-z]+[._+0-9][a-z0-9._+-]*(?<![._+-])"
    after_keyword = rf"\b(?:{CONTACT_WORDS})(?: ?: ?| ){local_part}"
    return (
        Transducer(
            rf"{at}{not_url}{domain}(?=(?:{MAIL_HOSTS})\.)",
            trigger,
            lambda _: "@",
            local_part,
        ),
        Transducer(
            f"{at}{not_url}{domain}",
            trigger,
            lambda _: "@",
            f"{after_keyword}|{non_word}",
        ),
    )


def _build_cascade() -> tuple[Transducer, ...]:
    invisible = f"[{''.join(map(chr, INVISIBLE_CODE_POINTS + COMBINING_MARKS))}]"
    non_ascii = r"[^\x00-\x9f\xc0-\xff]"
    homoglyphs = "".join(map(chr, _DIGIT_HOMOGLYPH_TABLE))
    digit = rf"(?:(?:{'|'.join(REPEAT_WORDS)})[ -])?(?:{'|'.join(_WORD_TO_DIGIT)})\b"
    unambiguous_digit = "|".join(
        word
        for word in _WORD_TO_DIGIT | REPEAT_WORDS
        if word not in AMBIGUOUS_DIGIT_WORDS
    )
    dot = rf"(?:{_delimited_word_pattern(DOT_WORDS + r'|\.')}| (?:{DOT_WORDS}|\.) |{DOT_ESCAPES})"
    label = "[a-z0-9-]{1,63}+"
    domain = rf"(?:{label}(?:\.|{dot})){{1,6}}(?:{TOP_LEVEL_DOMAINS})\b"
    explicit_at = _delimited_word_pattern(f"{AT_WORDS}|@") + f"|{AT_ESCAPES}"
    spaced_at = " (?-i:AT|@) "
    prose = f"at (?:(?:{PROSE_AFTER_AT}) dot|{label} point) "
    bare_at = rf" (?!{prose})(?:{AT_WORDS}) (?=(?:{label}\.){{0,5}}{label}{dot})"
    start_lookahead = r"(?=[ _\[({<&%])"
    return (
        Transducer(invisible, invisible, lambda _: ""),
        Transducer(
            rf"{non_ascii}[^\x00-\x9f]*",
            non_ascii,
            lambda run: "".join(map(_normalize_character, run)),
        ),
        Transducer(
            rf"\b[{homoglyphs}]*+[0-9][0-9{homoglyphs}]*+\b",
            f"[0-9][{homoglyphs}]|[{homoglyphs}][0-9]",
            lambda number: number.translate(_DIGIT_HOMOGLYPH_TABLE),
        ),
        Transducer(
            rf"(?i)\b{digit}(?:(?:,? |-){digit})*",
            rf"(?i)\b(?:{unambiguous_digit})\b",
            _words_to_digits,
        ),
        Transducer(r"[Pp](?<!\w.)(?i:lus) (?=[0-9])", "(?i)plus [0-9]", lambda _: "+"),
        Transducer(
            f"(?i){start_lookahead}(?:{explicit_at}|(?:{spaced_at}|{bare_at})(?={domain}))",
            f"(?i){explicit_at}|{spaced_at}|{dot}",
            lambda _: "@",
        ),
        *_bare_at_rules(),
        Transducer(f"(?i){start_lookahead}{dot}", f"(?i){dot}", lambda _: "."),
    )


CASCADE = _build_cascade()


def deobfuscate(texts: pa.Array) -> Iterator[DeobfuscatedText]:
    """Apply the cascade to each text, skipping transducers that a fast prefilter shows to be no-ops."""
    trigger_masks = [
        pc.match_substring_regex(texts, transducer.trigger).to_pylist()
        for transducer in CASCADE
    ]
    for source, *trigger_flags in zip(texts.to_pylist(), *trigger_masks, strict=True):
        text, alignments = source, []
        for transducer, is_triggered in zip(CASCADE, trigger_flags, strict=True):
            if is_triggered or text != source:
                text, alignment = transducer.apply(text)
                alignments.append(alignment)
        yield DeobfuscatedText(source, text, alignments)
