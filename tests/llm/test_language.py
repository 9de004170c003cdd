"""All pages and URLs in this module are synthetic test data."""

from __future__ import annotations

from collections import Counter
from itertools import islice, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from ledgercast.llm import language_profiles, web_pages
from ledgercast.llm.language import identify_languages, identify_page_languages
from ledgercast.llm.language_profiles import LanguageProfiles, log_likelihoods
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_data_dir, frame, rows

PAGE_SCHEMA = "page_id long, url string, html string"
# This word is equally frequent in every language profile, so it carries no language signal.
LANGUAGE_NEUTRAL_TEXT = "xyzzy"


@pytest.fixture(scope="module")
def profiles(spark):
    texts = [
        (
            n,
            f"{generate_text(n, 200, lang)[:700]} {LANGUAGE_NEUTRAL_TEXT}",
            lang.upper(),
        )
        for lang in SYLLABLES
        for n in range(20)
    ]
    return LanguageProfiles.fit(
        documents(spark, [*texts, (1, "untagged", None), (2, None, "it")])
    )


def page(text: str, html_attrs: str = "") -> str:
    return f"<html {html_attrs}><script>{generate_text(1, 300)}</script><nav>{generate_text(2, 300)}</nav><p>{text}<!-- {generate_text(3)}"


def test_identifies_holdout_languages_from_text_only(spark):
    docs_df = spark.read.parquet(f"{get_data_dir('sf0.01')}/documents.parquet")
    fitted_profiles = LanguageProfiles.fit(docs_df.where("doc_id % 2 = 0"))
    holdout_df = docs_df.where("doc_id % 2 = 1")
    result_df = identify_languages(
        holdout_df, fitted_profiles, declared_col=None, address_col=None
    ).join(holdout_df, "doc_id")
    assert (
        result_df.selectExpr("avg(CAST(accepted AND language = lang AS INT))").first()[
            0
        ]
        > 0.98
    )


def test_url_and_markup_signals_only_decide_ambiguous_text(spark, profiles):
    sites = {"a.shop.example": "de", "b.shop.example": "fr", "www.news.example": "de"}
    sites |= {"other.test": "en", "c.invalid": "fr"}
    pages = [
        (0, f"https://{host}/{n}", page(generate_text(n, lang=lang)))
        for host, lang in sites.items()
        for n in range(30)
    ]
    cases = {
        1: ("http://A.shop.example:80/x", page(LANGUAGE_NEUTRAL_TEXT), "de"),
        2: ("http://b.shop.example/x", page(LANGUAGE_NEUTRAL_TEXT), "fr"),
        3: ("http://fresh.news.example/", page(LANGUAGE_NEUTRAL_TEXT), "de"),
        4: ("http://unseen.test/", page(LANGUAGE_NEUTRAL_TEXT), "en"),
        5: ("http://made-up-for-a-test.fr/", page(LANGUAGE_NEUTRAL_TEXT), "fr"),
        6: (None, page(LANGUAGE_NEUTRAL_TEXT, "lang='fr-CA'"), "fr"),
        7: (
            "http://a.shop.example/y",
            page(generate_text(5, lang="fr").replace("é", "&eacute;"), 'lang="en"'),
            "fr",
        ),
        8: (
            "http://a.shop.example/z",
            page("Это совсем другой язык, которого модель не знает", "lang=de"),
            "und",
        ),
        9: (None, None, "und"),
    }
    pages += [(page_id, url, html) for page_id, (url, html, _) in cases.items()] + [
        (10, "not a url", page(LANGUAGE_NEUTRAL_TEXT))
    ]
    results = {
        row.page_id: row
        for row in identify_page_languages(
            frame(spark, PAGE_SCHEMA, pages), profiles
        ).collect()
    }
    expected = {
        page_id: (lang, lang != "und") for page_id, (_, _, lang) in cases.items()
    }
    assert {
        page_id: (results[page_id].language, results[page_id].accepted)
        for page_id in cases
    } == expected
    assert not results[10].accepted


def test_extracts_url_parts_and_declared_language(spark):
    cases = [
        (
            "HTTPS://kim@www.A.b.example.co.uk:8/p?q=r.de",
            '<meta content="DE" http-equiv="Content-Language">',
        ),
        (
            "http://192.0.2.1/",
            "<html xml:lang=fr_FR><meta property=og:locale content=en_US>",
        ),
        ("feed", '<html lang=""><p lang="es">'),
    ]
    host = web_pages.extract_host(col("url"))
    declared_lang = web_pages.extract_declared_language(col("html"))
    pages_df = frame(spark, "url string, html string", cases)
    assert list(
        rows(
            pages_df.select(
                host,
                web_pages.extract_registered_domain(host),
                web_pages.extract_tld(host),
                declared_lang,
            )
        )
    ) == [
        ("a.b.example.co.uk", "example.co.uk", "uk", "de"),
        ("192.0.2.1", "192.0.2.1", "", "fr"),
        ("feed", "feed", "", ""),
    ]


def test_returns_prediction_for_every_edge_case_row(spark, profiles):
    results = identify_languages(
        documents(spark, make_edge_case_rows()), profiles
    ).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    predictions = {(row.doc_id, row.language, row.accepted) for row in results}
    assert predictions >= {(doc_id, "und", False) for doc_id in (0, 1, 2, 9)}
    assert predictions >= {
        (11, "en", True),
        (50, "en", True),
        (60, "en", True),
        (60, "de", True),
        (None, "en", True),
    }
    assert all(0 <= row.confidence <= 1 for row in results)


def test_accepts_nothing_without_labeled_training_data(spark):
    empty_profiles = LanguageProfiles.fit(documents(spark, []))
    result_df = identify_languages(documents(spark, [(1, "text")]), empty_profiles)
    assert set(rows(result_df, "language", "accepted")) == {("und", False)}


def test_confidence_matches_reference_posterior(spark, profiles):
    sites = [
        ("a.shop.example", "de", "en"),
        ("b.shop.example", "fr", ""),
        ("news.example", "en", "en"),
    ]
    sites += [("made-up-for-a-test.fr", "de", "de")]
    docs = [
        (host, generate_text(n, 30, lang), declared)
        for host, lang, declared in sites
        for n in range(6)
    ]
    hosts = [
        "a.shop.example",
        "c.shop.example",
        "new.example",
        "another-made-up-test.fr",
        "x.test",
        "",
    ]
    docs += [
        (host, LANGUAGE_NEUTRAL_TEXT, declared)
        for host in hosts
        for declared in ("", "en", "de")
    ]
    classes = [*profiles.languages, "und"]
    log_scores = log_likelihoods(
        profiles.weights(profiles.languages), pa.array([text for _, text, _ in docs])
    )[0]
    text_probs = np.exp(np.column_stack([log_scores, np.zeros(len(docs))]))
    text_probs /= text_probs.sum(axis=1, keepdims=True)
    totals = text_probs.sum(axis=0)

    def sum_domain_probs(domain: str) -> np.ndarray:
        return text_probs[
            [f".{host}".endswith(f".{domain}") for host, _, _ in docs]
        ].sum(axis=0)

    def compute_posterior(
        doc_probs: np.ndarray, host: str, declared: str
    ) -> np.ndarray:
        prior = (totals + 1) / (totals + 1).sum()
        labels = host.split(".")
        if host:
            prior = (
                0.3 * prior + 0.7 * np.equal(classes, "fr")
                if labels[-1] == "fr"
                else prior
            )
            levels = [
                sum_domain_probs(labels[-1]),
                sum_domain_probs(".".join(labels[-2:])),
                sum_domain_probs(host),
                doc_probs,
            ]
            for parent, child in zip(levels, levels[1:]):
                prior = (parent - child + 5 * prior) / (
                    parent - child + 5 * prior
                ).sum()
        declared_totals = text_probs[[other == declared for _, _, other in docs]].sum(
            axis=0
        )
        declared_likelihood = (
            declared_totals
            + 5 * np.where(np.equal(classes, declared), 0.9, 0.1 / len(classes))
        ) / (totals + 5)
        unnormalized = doc_probs * prior * (declared_likelihood if declared else 1)
        return unnormalized / unnormalized.sum()

    pages = [
        (page_id, host, f"<html lang='{declared}'>{text}")
        for page_id, (host, text, declared) in enumerate(docs)
    ]
    results = sorted(
        identify_page_languages(frame(spark, PAGE_SCHEMA, pages), profiles).collect()
    )
    expected = [
        compute_posterior(doc_probs, host, declared)
        for doc_probs, (host, _, declared) in zip(text_probs, docs)
    ]
    assert [row.language for row in results] == [
        classes[posterior.argmax()] for posterior in expected
    ]
    assert [row.confidence for row in results] == pytest.approx(
        [posterior.max() for posterior in expected], abs=1e-5
    )
    assert sum(row.language != row.text_language for row in results) > 5


def test_strips_boilerplate_text_only_from_closed_elements(spark):
    cases = {
        "<nav-bar>one</nav-bar> two": "one two",
        "<div><aside>one</div> two <ASIDE class=x><b>menu</b></aside > three": "one two three",
        "one <nav>two <nav>menu</nav></nav> <style>p {}": "one two",
        "<footer>"
        + "<b>x</b>" * 50_000
        + "</footer>"
        + "<aside>" * 50_000
        + "one": "one",
    }
    texts_df = frame(spark, "html string", [(html,) for html in cases]).select(
        web_pages.extract_visible_text(col("html"))
    )
    assert [" ".join(text.split()) for (text,) in texts_df.collect()] == list(
        cases.values()
    )


def test_scores_many_languages_in_blocks_and_picks_first_on_tie(spark):
    tags = list(islice(map("".join, product("abcdefg", repeat=3)), 300))
    texts = [f"{tag}xyz{tag[::-1]} " * 30 for tag in tags]
    fitted_profiles = LanguageProfiles.fit(
        documents(spark, [*zip(range(300), texts, tags), (300, texts[0], "zz")])
    )
    assert (
        len(fitted_profiles.languages)
        == 301
        > 2 * language_profiles.LANGUAGES_PER_BLOCK
    )
    pages_df = frame(
        spark,
        PAGE_SCHEMA,
        [(0, None, texts[0]), (150, None, texts[150] * 3_000), (299, None, texts[299])],
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "text", "text_logs"], lit("clash"))
    )
    assert rows(
        identify_page_languages(pages_df, fitted_profiles), "page_id", "language"
    ) == Counter((n, tags[n]) for n in (0, 150, 299))
    assert identify_page_languages(pages_df.limit(0), fitted_profiles).collect() == []
