"""Extract language signals from a web page's visible text, HTML markup and URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lower,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from ledgercast.llm.language_profiles import primary_language_subtag

# Elements whose content is not parsed as markup, and boilerplate elements excluded from the page text.
RAW_TEXT_ELEMENTS = "script|style"
SKIPPED_ELEMENTS = "template|nav|footer|aside"
# Second-level labels under which country-code TLDs register domains, as in "co.uk".
SECOND_LEVEL_DOMAINS = "ac|co|com|edu|gob|gouv|gov|net|org"
# Country-code TLDs, grouped by primary language.
COUNTRY_TLDS_BY_LANGUAGE = {
    "ar": "ae eg sa",
    "de": "at ch de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_LANGUAGE_DECLARATION_PATTERNS = (
    r"""<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""",
    r"""<meta\b(?=[^<>]*(?:content-language|og:locale))[^<>]*?\scontent\s*=\s*["']?([\w-]+)""",
)


def extract_visible_text(html: Column) -> Column:
    """Strip tags and boilerplate from HTML and return the remaining text. Entities are not decoded.

    As in a browser, an unclosed script, style or comment extends to the end of the document. A boilerplate element
    is removed only if its end tag comes before the next start tag of the same name, so no text is lost when an
    element is implicitly closed by its parent.
    """
    raw_text_pattern = (
        rf"<({RAW_TEXT_ELEMENTS})(?=[\s/>]).*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
    )
    skipped_pattern = (
        rf"<({SKIPPED_ELEMENTS})(?=[\s/>])(?:[^<]++|<(?!/?\2[\s/>]))*+</\2\s*>"
    )
    return regexp_replace(
        html, rf"(?is){raw_text_pattern}|{skipped_pattern}|<[/!?a-z][^<>]*+>", " "
    )


def extract_declared_language(html: Column) -> Column:
    """Return the language declared on the ``html`` element, falling back to a ``meta`` tag, then an empty string."""
    language_tags = (
        regexp_extract(html, f"(?i){pattern}", 1)
        for pattern in _LANGUAGE_DECLARATION_PATTERNS
    )
    return primary_language_subtag(concat_ws(" ", *language_tags))


def extract_host(url: Column) -> Column:
    """Return the lowercased host of a URL or bare hostname, without the ``www`` prefix."""
    scheme_pattern, userinfo_pattern = (
        r"(?:[a-z][a-z0-9+.-]*://|//)?",
        r"(?:[^/?#@]*@)?",
    )
    return regexp_extract(
        lower(url), rf"^\s*{scheme_pattern}{userinfo_pattern}(?:www\.)?([^/?#:\s]*)", 1
    )


def extract_tld(host: Column) -> Column:
    return regexp_extract(host, r"\.([a-z][a-z0-9-]+)\.?$", 1)


def extract_registered_domain(host: Column) -> Column:
    """Return the registered domain of a host. IPv4 addresses and single-label hostnames are returned unchanged."""
    return (
        when(host.rlike(r"^[0-9.]*$"), host)
        .when(
            host.rlike(rf"\.({SECOND_LEVEL_DOMAINS})\.[a-z]{{2}}$"),
            substring_index(host, ".", -3),
        )
        .otherwise(substring_index(host, ".", -2))
    )
