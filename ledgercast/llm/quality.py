"""Quality filtering for documents that are too short, too repetitive, or perplexity outliers for their language."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    regexp_replace,
    substring_index,
    when,
    xxhash64,
)

from ledgercast.functions.keys import quoted
from ledgercast.llm.arrays import RaggedArray, factorize_rows, row_sums
from ledgercast.llm.kneser_ney import (
    ENTRY_BYTES,
    ORDER,
    SortedHashTable,
    LanguageModel,
    count_ngrams,
    get_lookup_keys,
    extract_ngrams,
)
from ledgercast.llm.language_profiles import UNDETERMINED, primary_language_subtag
from ledgercast.llm.tasks import map_texts, sanitize_text
from ledgercast.llm.words import is_space, split_on_whitespace
from ledgercast.operators.joins import broadcast_if_small
from ledgercast.operators.ordered import exact_quantiles
from ledgercast.runtime.scratch import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
# Perplexity is normalized per content word. In scripts without spaces, this many bytes count as one word.
MAX_WORD_BYTES = 16
# Per-task memory budget for the broadcast part of a model.
MAX_BROADCAST_BYTES = 96 << 20
# Language key for the model and the perplexity bounds pooled across all languages.
POOLED_LANG = "*"
# Target size of a block of rare n-grams (8 bytes each), scored against one slice of a model too large to broadcast.
BLOCK_BYTES = 2 << 20
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

_STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_content_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    ``below`` and ``above`` set the bounds around a language's median log perplexity, in robust standard deviations.
    The deviation is floored at ``min_deviation`` so that a language dominated by duplicates keeps its other texts.
    A language needs at least ``min_documents`` to get its own model and bounds.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    below: float = 3.0
    above: float = 5.0
    min_deviation: float = 0.3
    min_documents: int = 50


def filter_by_perplexity(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: LanguageModel | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's id, ``lang``, word statistics, ``perplexity``, perplexity bounds and ``kept`` flag.

    Perplexity is computed over the whole text and normalized per *content word*: a word that contains a letter or
    digit and is not the third or later in a run of identical words. Padding is easy to predict and would otherwise
    mask the high perplexity of a keyword list with separators.

    ``base_failed`` rows have too few words, or too many inside repeated 8-word windows. Each language's bounds
    are derived from the exact quartiles of its remaining rows. They are wider for texts shorter than the median,
    whose perplexity has higher variance. ``reason`` records why a row was rejected.

    Unless a ``model`` is given, such as one fitted on a trusted corpus, ``docs`` is split into two folds, with
    duplicates always in the same fold. Each fold is scored by a model fitted on the other, because a model assigns
    high probability even to noise it was trained on. Language tags are reduced to their primary subtag,
    case-insensitively, and null or invalid tags become ``und``. Both ``und`` and languages with too few documents
    use the pooled model and bounds, so noise cannot set its own baseline. As a result, valid text in a rare
    language may be rejected.

    Null text is treated as empty and rejected as too short. Bounds are inclusive. Texts are counted and scored
    without truncation, duplicate rows are counted and returned, other columns are ignored, and empty input
    produces empty output.
    """
    texts = select_labelled_texts(
        docs, text_col, lang_col, col(quoted(id_col)).alias("id")
    )
    other_fold = lit("")
    if model is None:
        own_fold, other_fold = (
            expr(f"concat('/', pmod(hash(text) + {shift}L, 2))") for shift in (0, 1)
        )
        model = _fit_models(texts, own_fold, ORDER, rules, always_pool=False)
    reference_lang = when(
        col("lang").isin(list(model.languages)), col("lang")
    ).otherwise(POOLED_LANG)
    texts = texts.withColumn("judge", concat(reference_lang, other_fold))
    metrics = _compute_quality_metrics(
        texts, model, max_broadcast_bytes // ENTRY_BYTES
    ).withColumn(
        "reason",
        when(col("n_words") < rules.min_words, "too_short").when(
            100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words"),
            "repetitive",
        ),
    )
    metric_values = metrics.where("reason IS NULL").select(
        explode(array_distinct(array(reference_lang, lit(POOLED_LANG)))).alias(
            "standard"
        ),
        expr(
            "stack(2, true, log_perplexity, false, CAST(n_words AS DOUBLE)) AS (is_score, value)"
        ),
    )
    lang_stats = (
        exact_quantiles(
            metric_values,
            ["standard", "is_score"],
            {"low": 0.25, "median": 0.5, "high": 0.75},
        )
        .groupBy("standard")
        .agg(
            expr("max(IF(is_score, median, NULL)) AS center"),
            expr(f"max(IF(is_score, (high - low) / {NORMAL_IQR}, NULL)) AS deviation"),
            expr("max(IF(is_score, NULL, median)) AS usual_words"),
        )
    )
    deviation_sql = f"greatest(deviation, {rules.min_deviation}) * sqrt(greatest(1, usual_words / greatest(1, n_words)))"
    outlier_sql = """CASE WHEN perplexity < min_perplexity THEN 'low_perplexity'
                      WHEN perplexity > max_perplexity THEN 'high_perplexity' END"""
    return (
        metrics.withColumn("standard", reference_lang)
        .join(broadcast_if_small(lang_stats), "standard", "left")
        .selectExpr(
            f"id AS {quoted(id_col)}",
            "lang",
            *_STATISTIC_COLUMNS,
            "reason IS NOT NULL AS base_failed",
            "exp(log_perplexity) AS perplexity",
            f"exp(center - {rules.below} * {deviation_sql}) AS min_perplexity",
            f"exp(center + {rules.above} * {deviation_sql}) AS max_perplexity",
            "reason",
        )
        .withColumn("reason", coalesce("reason", expr(outlier_sql)))
        .withColumn("kept", isnull("reason"))
    )


def fit_language_model(
    docs: DataFrame,
    order: int = ORDER,
    text_col: str = "text",
    lang_col: str = "lang",
    rules: QualityRules = QualityRules(),
) -> LanguageModel:
    """Fit a language model on all of ``docs`` for scoring other documents."""
    return _fit_models(
        select_labelled_texts(docs, text_col, lang_col),
        lit(""),
        order,
        rules,
        always_pool=True,
    )


def select_labelled_texts(
    docs: DataFrame, text_col: str, lang_col: str, *extra_cols
) -> DataFrame:
    lang = coalesce(
        nullif(primary_language_subtag(sanitize_text(lang_col)), lit("")),
        lit(UNDETERMINED),
    )
    return docs.select(
        *extra_cols, lang.alias("lang"), sanitize_text(text_col).alias("text")
    )


def word_statistics(texts: pa.Array) -> list[np.ndarray]:
    """Count words, word code points, symbols, duplicate non-blank lines, words in repeated windows and content words."""
    content = RaggedArray.of_bytes(texts)
    word_ids, is_lexical = _factorize_words(content)
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()]
        for text in content.as_binary().to_pylist()
    )
    return [
        word_ids.lengths,
        _count(
            ~is_space(content.values) & (content.values & 0xC0 != 0x80), content.offsets
        ),
        _count(np.isin(np.arange(256), list(SYMBOLS))[content.values], content.offsets),
        np.array([len(lines) - len(set(lines)) for lines in lines_per_text], np.int64),
        _count(_in_repeated_window(word_ids), word_ids.offsets),
        _count(
            is_lexical[word_ids.values] & ~_is_consecutive_repeat(word_ids),
            word_ids.offsets,
        ),
    ]


def _fit_models(
    texts: DataFrame, part: Column, order: int, rules: QualityRules, always_pool: bool
) -> LanguageModel:
    """Fit one model per common language for each fold (``part``), plus a pooled model when needed."""
    doc_counts = dict(texts.groupBy("lang").count().collect())
    common_langs = [
        lang
        for lang in sorted(doc_counts)
        if doc_counts[lang] >= rules.min_documents and lang != UNDETERMINED
    ]
    ngram_counts = materialize(
        count_ngrams(texts.withColumn("lang", concat("lang", part)), order)
    )
    if always_pool or len(common_langs) < len(doc_counts):
        relabelled_counts = ngram_counts.withColumn(
            "lang", regexp_replace("lang", "^[a-z]+", POOLED_LANG)
        )
        pooled_counts = relabelled_counts.groupBy("lang", "gram").agg(
            F.sum("count").alias("count")
        )
        ngram_counts = materialize(
            ngram_counts.where(
                substring_index("lang", "/", 1).isin(common_langs)
            ).unionByName(pooled_counts)
        )
    return LanguageModel.from_counts(ngram_counts, order, common_langs)


def _factorize_words(content: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each word's vocabulary id, and a mask of the vocabulary entries that contain a letter or digit."""
    words, text_offsets = split_on_whitespace(content)
    vocabulary, word_ids = factorize_rows(words)
    is_lexical = pc.match_substring_regex(vocabulary.view(pa.string()), r"[\pL\pN]")
    return RaggedArray(word_ids, text_offsets), is_lexical.to_numpy(
        zero_copy_only=False
    )


def _count(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true flags per row. A very long text gets its own batch, so that case avoids an upcast copy."""
    return (
        np.array([np.count_nonzero(flags)])
        if len(offsets) == 2
        else row_sums(flags, offsets)
    )


def _is_consecutive_repeat(word_ids: RaggedArray) -> np.ndarray:
    """Flag each word that equals the two preceding words in its text."""
    equals_previous = np.zeros(len(word_ids.values) + 1, bool)
    equals_previous[1:-1] = word_ids.values[1:] == word_ids.values[:-1]
    equals_previous[word_ids.offsets] = False
    return (equals_previous & np.roll(equals_previous, 1))[:-1]


def _in_repeated_window(word_ids: RaggedArray) -> np.ndarray:
    """Flag each word covered by a window that occurs at least twice in its text.

    Uses prefix doubling: two windows get the same rank if both their halves do. A window that crosses into the next
    text always has a unique rank.
    """
    ranks = _rank_pairs(word_ids.owners(), word_ids.values)
    width = 1
    while step := min(width, REPEAT_WINDOW - width):
        ranks = _rank_pairs(ranks[:-step], ranks[step:])
        width = width + step
    is_repeated = (np.bincount(ranks) > 1)[ranks]
    is_covered = np.zeros(len(word_ids.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[offset : offset + len(is_repeated)] |= is_repeated
    return is_covered


def _rank_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the dense rank of each ``(first, second)`` pair."""
    pairs = first.astype(np.int64) << 32
    pairs |= second
    sort_indices = pairs.argsort()
    ranks = np.zeros(len(pairs), np.int32)
    pairs.sort()
    ranks[sort_indices[1:]] = np.cumsum(pairs[1:] != pairs[:-1], dtype=np.int32)
    return ranks


def _compute_quality_metrics(
    texts: DataFrame, model: LanguageModel, max_broadcast_entries: int
) -> DataFrame:
    """Return each row's ``id``, ``lang``, word statistics and ``log_perplexity`` without shuffling the texts.

    The most frequent n-grams are broadcast, so nearly all of each text is scored map-side. If the model is too
    large to broadcast in full, only the ``rare`` n-grams are shuffled to join with their model entries.
    """
    top_entries, is_full_model = model.head(max_broadcast_entries)
    broadcast_table = texts.sparkSession.sparkContext.broadcast(top_entries)
    order = model.order

    def score_batch(batch: pa.Array, model_keys: pa.Array) -> list:
        surprisals = np.zeros(len(batch))
        unscored_ngrams = [pa.repeat(b"", len(batch))]
        for ngrams in extract_ngrams(batch, order):
            known_surprisals, rare_ngrams = broadcast_table.value.known_surprisals(
                ngrams, model_keys, order
            )
            surprisals += known_surprisals
            if is_full_model:
                surprisals += broadcast_table.value.surprisals(
                    rare_ngrams, model_keys, order
                )
            else:
                unscored_ngrams.append(rare_ngrams.as_binary())
        unscored_ngrams = pc.binary_join_element_wise(*unscored_ngrams, b"")
        return [
            *word_statistics(batch),
            pc.binary_length(batch),
            surprisals,
            unscored_ngrams,
        ]

    result_schema = ", ".join(
        [
            *(f"{name} long" for name in _STATISTIC_COLUMNS),
            "n_bytes long, surprisal double, rare binary",
        ]
    )
    metrics = map_texts(
        texts,
        score_batch,
        [col("text"), col("judge")],
        result_schema,
        ["id", "lang", "judge"],
    )
    metrics = materialize(
        (metrics if is_full_model else _add_rare_surprisals(metrics, model)).drop(
            "judge", "rare"
        )
    )
    n_words_with_eos = greatest("n_content_words", col("n_bytes") / MAX_WORD_BYTES) + 1
    return metrics.withColumn("log_perplexity", col("surprisal") / n_words_with_eos)


def _add_rare_surprisals(metrics: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row's ``rare`` n-grams and add the result to its ``surprisal``.

    Rows are hashed evenly into blocks, independent of their content. Each block looks up its distinct keys and
    receives only the matching entries, so neither duplicate texts nor common n-grams cause task skew.
    """
    indexed_rows = materialize(metrics.withColumn("row", monotonically_increasing_id()))
    order = model.order
    n_blocks = math.ceil(
        (indexed_rows.selectExpr("sum(length(rare))").first()[0] or 1) / BLOCK_BYTES
    )
    pending_rows = indexed_rows.where("length(rare) > 0").withColumn(
        "block", pmod(xxhash64("row"), lit(n_blocks))
    )

    def unpack_rare_ngrams(block: pa.Table) -> tuple[RaggedArray, pa.Array]:
        packed = RaggedArray.of_bytes(block["rare"].combine_chunks())
        return (
            RaggedArray(packed.values.view(np.uint64), packed.offsets // 8),
            block["judge"].combine_chunks(),
        )

    def build_lookup_requests(block: pa.Table) -> pa.Table:
        keys = get_lookup_keys(*unpack_rare_ngrams(block), order)
        return pa.table({"asker": pa.repeat(block["block"][0], len(keys)), "key": keys})

    def score_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        totals = block["surprisal"].to_numpy() + SortedHashTable(entries).surprisals(
            *unpack_rare_ngrams(block), order
        )
        return block.select(output_cols).set_column(
            output_cols.index("surprisal"), "surprisal", [totals]
        )

    schema = metrics.drop("rare").schema
    blocks = pending_rows.groupBy("block")
    output_cols = schema.names
    model_slices = blocks.applyInArrow(
        build_lookup_requests, "asker long, key long"
    ).join(model.entries.select("key", "weight"), "key")
    scored_rows = blocks.cogroup(model_slices.groupBy("asker")).applyInArrow(
        score_block, schema
    )
    return (
        indexed_rows.where("length(rare) = 0")
        .select(output_cols)
        .unionByName(scored_rows)
    )
