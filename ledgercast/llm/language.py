"""Bayesian language identification from a document's text, declared language and source host.

    P(language | all)  ~  P(text | language) * P(declared | language) * P(language | host)

The last two factors are estimated from the corpus. Each document contributes its text-only posterior as soft
votes, which are aggregated into a per-host prior and smoothed hierarchically towards the domain, TLD and
corpus-wide priors. Each level excludes the votes of its child group, and the host level excludes those of the
document being classified (leave-one-out), so evidence is never double-counted.
"""

from __future__ import annotations

import html
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    lit,
    log,
    nullif,
    posexplode,
    transform,
    when,
)

from ledgercast.functions.keys import quoted
from ledgercast.llm import web_pages
from ledgercast.llm.arrays import RaggedArray
from ledgercast.llm.language_profiles import (
    UNDETERMINED,
    LanguageProfiles,
    primary_language_subtag,
    log_likelihoods,
)
from ledgercast.llm.tasks import map_texts, sanitize_text
from ledgercast.operators.joins import broadcast_if_small, salted_join
from ledgercast.runtime.scratch import materialize

# Votes are fixed-point integers (millionths) so that their sums do not depend on row order.
VOTE_SCALE = 1_000_000
# Up to this many classes, votes are summed with one aggregate per class; above it, they are exploded into rows.
MAX_SUM_COLUMNS = 64


@dataclass(frozen=True)
class FusionSettings:
    """Parameters for combining text, declared-language and host evidence.

    ``smoothing`` is the weight of each level's prior as a pseudo-count of documents. ``declared_trust`` is the
    prior probability that a declared language is correct, and ``country_trust`` that a country-code domain uses
    its country's language; both are updated from the corpus. Predictions below ``min_confidence`` are not accepted.
    """

    smoothing: float = 5.0
    declared_trust: float = 0.9
    country_trust: float = 0.7
    min_confidence: float = 0.6


def identify_page_languages(
    pages: DataFrame,
    profiles: LanguageProfiles,
    settings: FusionSettings = FusionSettings(),
    id_col: str = "page_id",
    html_col: str = "html",
    url_col: str = "url",
) -> DataFrame:
    """Like ``identify_languages``, but extract the text and declared language from raw HTML."""
    markup = sanitize_text(html_col)
    evidence_cols = (
        web_pages.extract_visible_text(markup),
        web_pages.extract_declared_language(markup),
        sanitize_text(url_col),
    )
    return _identify(
        pages, id_col, *evidence_cols, profiles, settings, has_entities=True
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    settings: FusionSettings = FusionSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    declared_col: str | None = "lang",
    address_col: str | None = "source",
) -> DataFrame:
    """Return each row's id, predicted ``language``, ``confidence``, ``accepted`` flag and evidence columns.

    The evidence columns are ``text_language`` (the text-only prediction), ``declared`` and ``host``. An address
    can be a URL or any source name. A null declared language or address contributes no evidence. Text that is
    null, has no letters or matches no profile is labelled ``und`` and not accepted. Ties are broken alphabetically.
    Texts are never truncated, duplicate rows each vote and are preserved, other columns are ignored, and empty
    input produces empty output.
    """
    declared, address = (
        sanitize_text(name) if name else lit("") for name in (declared_col, address_col)
    )
    return _identify(
        docs,
        id_col,
        sanitize_text(text_col),
        primary_language_subtag(declared),
        address,
        profiles,
        settings,
    )


def _identify(
    df: DataFrame,
    id_col: str,
    text: Column,
    declared: Column,
    address: Column,
    profiles: LanguageProfiles,
    settings: FusionSettings,
    has_entities: bool = False,
) -> DataFrame:
    classes = [*profiles.languages, UNDETERMINED]
    evidence = df.select(
        col(quoted(id_col)), text, declared, web_pages.extract_host(address)
    )
    scored = _score_texts(
        evidence.toDF("id", "text", "declared", "host"), profiles, has_entities
    )
    host_votes = materialize(_sum_votes(scored, "host", classes))
    class_totals = (
        np.array(
            _sum_votes(host_votes, None, classes).first().votes or [0] * len(classes)
        )
        / VOTE_SCALE
    )
    declared_likelihoods = _declaration_likelihoods(
        scored, classes, class_totals, settings
    )
    joined = salted_join(
        scored,
        _host_priors(host_votes, classes, class_totals, settings),
        ["host"],
        spread_by="id",
    ).join(broadcast_if_small(declared_likelihoods), "declared")
    host_prior_sql = f"IF(host = '', 0, host_votes[i] - votes[i]) + {settings.smoothing * VOTE_SCALE}D * prior[i]"
    odds_sql = "zip_with(logs, array_repeat(array_max(logs), size(logs)), (log, top) -> exp(log - top))"
    class_labels = lit(classes)

    def argmax_language(scores_col: str) -> Column:
        top_label = get(
            class_labels,
            expr(
                f"CAST(array_position({scores_col}, array_max({scores_col})) AS INT) - 1"
            ),
        )
        return when(col("n_letters") > 0, top_label).otherwise(UNDETERMINED)

    return (
        joined.withColumn(
            "logs",
            expr(
                f"transform(text_logs, (log, i) -> log + declared_logs[i] + ln({host_prior_sql}))"
            ),
        )
        .select(
            col("id").alias(id_col),
            argmax_language("logs").alias("language"),
            expr(
                f"IF(n_letters > 0, 1 / aggregate({odds_sql}, 0D, (sum, odds) -> sum + odds), 0) AS confidence"
            ),
            argmax_language("text_logs").alias("text_language"),
            nullif("declared", lit("")).alias("declared"),
            nullif("host", lit("")).alias("host"),
        )
        .withColumn(
            "accepted",
            (col("language") != UNDETERMINED)
            & (col("confidence") >= settings.min_confidence),
        )
    )


def _score_texts(
    evidence: DataFrame, profiles: LanguageProfiles, has_entities: bool
) -> DataFrame:
    """Compute ``text_logs`` and ``votes`` for each language and then ``und``, in one pass per language block."""
    df, (*leading_blocks, last_block) = (
        evidence.withColumn("text_logs", array().cast("array<double>")),
        profiles.blocks(),
    )
    for block in (*leading_blocks, last_block):
        broadcast_weights = evidence.sparkSession.sparkContext.broadcast(
            profiles.weights(block)
        )
        df = materialize(
            _score_block(df, broadcast_weights, has_entities, block is last_block)
        )
        broadcast_weights.destroy()
    return df


def _score_block(
    df: DataFrame, weights: Broadcast, has_entities: bool, is_last: bool
) -> DataFrame:
    def score_batch(texts: pa.Array, previous_scores: pa.Array) -> list:
        if has_entities:
            texts = pa.array(map(_unescape, texts.to_pylist()), pa.string())
        block_scores, n_letters = log_likelihoods(weights.value, texts)
        previous_matrix = previous_scores.flatten().to_numpy().reshape(len(texts), -1)
        scores = np.hstack(
            [previous_matrix, block_scores, np.zeros((len(texts), int(is_last)))]
        )
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        votes = np.rint(
            odds
            / odds.sum(axis=1, keepdims=True)
            * VOTE_SCALE
            * (n_letters[:, None] > 0)
        )
        offsets = np.arange(len(scores) + 1) * scores.shape[1]
        return [
            RaggedArray(scores.ravel(), offsets).as_lists(),
            RaggedArray(votes.ravel(), offsets).as_lists(),
            n_letters,
        ]

    result_schema = "text_logs array<double>, votes array<long>, n_letters long"
    passthrough_cols = ["id", "declared", "host", *([] if is_last else ["text"])]
    return map_texts(
        df,
        score_batch,
        [col("text"), col("text_logs")],
        result_schema,
        passthrough_cols,
    )


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Raised for a numeric character reference with thousands of digits.
        return text


def _sum_votes(
    df: DataFrame, group_col: str | None, classes: Sequence[str]
) -> DataFrame:
    group_cols = [group_col] if group_col else []
    if len(classes) <= MAX_SUM_COLUMNS:
        sums_sql = ", ".join(
            f"coalesce(sum(votes[{index}]), 0)" for index in range(len(classes))
        )
        return df.groupBy(*group_cols).agg(expr(f"array({sums_sql}) AS votes"))
    class_sums = (
        df.select(*group_cols, posexplode("votes"))
        .groupBy(*group_cols, "pos")
        .agg(expr("sum(col) AS total"))
    )
    return class_sums.groupBy(*group_cols).agg(
        expr("sort_array(collect_list(struct(pos, total))).total AS votes")
    )


def _posterior_mean(
    group_votes_col: str,
    member_votes_col: str,
    prior_col: str,
    settings: FusionSettings,
) -> Column:
    """Return the leave-one-out Dirichlet posterior mean, using a group's votes minus those of one member."""
    prior_weight = settings.smoothing * VOTE_SCALE
    counts_sql = f"transform({prior_col}, (share, i) -> {group_votes_col}[i] - {member_votes_col}[i] + {prior_weight}D * share)"
    return expr(
        f"aggregate({counts_sql}, 0D, (sum, count) -> sum + count, sum -> transform({counts_sql}, n -> n / sum))"
    )


def _host_priors(
    hosts: DataFrame,
    classes: Sequence[str],
    class_totals: np.ndarray,
    settings: FusionSettings,
) -> DataFrame:
    """Return each ``host`` with its ``host_votes`` and the ``prior`` derived from its domain, TLD and the corpus."""
    corpus_prior = (class_totals + 1) / (class_totals + 1).sum()
    tld_prior = lit(corpus_prior)
    for index, language in enumerate(classes):
        if country_tlds := web_pages.COUNTRY_TLDS_BY_LANGUAGE.get(language):
            country_prior = (1 - settings.country_trust) * corpus_prior
            country_prior[index] += settings.country_trust
            tld_prior = when(
                col("suffix").isin(country_tlds.split()), lit(country_prior)
            ).otherwise(tld_prior)
    hosts = hosts.withColumn("domain", web_pages.extract_registered_domain(col("host")))
    domains = materialize(_sum_votes(hosts, "domain", classes))
    domains = domains.withColumn("suffix", web_pages.extract_tld(col("domain")))
    tlds = (
        _sum_votes(domains, "suffix", classes)
        .withColumnRenamed("votes", "above")
        .withColumn("prior", tld_prior)
    )
    domain_prior = when(
        col("suffix") != "", _posterior_mean("above", "votes", "prior", settings)
    ).otherwise(col("prior"))
    domains = domains.join(broadcast_if_small(tlds), "suffix").select(
        "domain", col("votes").alias("above"), domain_prior.alias("prior")
    )
    return salted_join(hosts, domains, ["domain"], spread_by="host").select(
        "host",
        col("votes").alias("host_votes"),
        _posterior_mean("above", "votes", "prior", settings).alias("prior"),
    )


def _declaration_likelihoods(
    scored: DataFrame,
    classes: Sequence[str],
    class_totals: np.ndarray,
    settings: FusionSettings,
) -> DataFrame:
    """Estimate log P(declared tag | language), which captures biases such as site templates defaulting to ``en``."""
    class_labels = lit(list(classes))
    doc_counts = lit(class_totals)
    mislabel_prob = (1 - settings.declared_trust) / len(classes)

    def log_likelihood(votes: Column, index: Column) -> Column:
        prior = when(
            class_labels[index] == col("declared"), settings.declared_trust
        ).otherwise(mislabel_prob)
        likelihood = (votes / VOTE_SCALE + settings.smoothing * prior) / (
            doc_counts[index] + settings.smoothing
        )
        return when(col("declared") != "", log(likelihood)).otherwise(0.0)

    tag_votes = _sum_votes(scored, "declared", classes)
    return tag_votes.select(
        "declared", transform("votes", log_likelihood).alias("declared_logs")
    )
