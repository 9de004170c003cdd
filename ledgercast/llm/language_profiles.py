"""Per-language text likelihoods based on hashed byte-trigram frequencies."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, regexp_extract

from ledgercast.llm.arrays import RaggedArray, row_sums
from ledgercast.llm.tasks import BATCH_BYTES, split_batches, map_batches, sanitize_text
from ledgercast.llm.words import SPACE, between
from ledgercast.runtime.scratch import materialize

UNDETERMINED = "und"
BUCKET_BITS = 16
# Profiles are fixed-size, and this many take 32 MB. Additional languages are counted and scored in separate blocks.
LANGUAGES_PER_BLOCK = 128
# Fraction of a language's trigrams modelled as uniform noise, to allow for names, quotations and the like.
NOISE = 0.05
# Each byte appears in three trigrams, so each trigram is weighted by one third.
TRIGRAM_OVERLAP = 3


@dataclass(frozen=True)
class LanguageProfiles:
    """Trigram counts (``lang``, ``bucket``, ``count``) for any number of ``languages``."""

    languages: tuple[str, ...]
    counts: DataFrame

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, text_col: str = "text", lang_col: str = "lang"
    ) -> LanguageProfiles:
        """Count trigrams over the full text of every language-tagged row. Mislabelled rows only add noise."""
        texts = labelled_df.select(
            primary_language_subtag(sanitize_text(lang_col)).alias("lang"),
            sanitize_text(text_col).alias("text"),
        )
        partial_counts = map_batches(
            texts.where("lang != ''"),
            _count_trigrams,
            "lang string, bucket long, count long",
        )
        counts = materialize(
            partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
        )
        return cls(
            tuple(
                sorted(row.lang for row in counts.select("lang").distinct().collect())
            ),
            counts,
        )

    def blocks(self) -> list[tuple[str, ...]]:
        """Split the languages into blocks whose weights fit in one broadcast. Always returns at least one block."""
        return list(batched(self.languages, LANGUAGES_PER_BLOCK)) or [()]

    def weights(self, block: tuple[str, ...]) -> np.ndarray:
        """Return a (language, bucket) matrix of log-likelihood ratios against uniformly random text."""
        block_counts = self.counts.where(col("lang").isin(list(block))).toArrow()
        count_matrix = np.zeros((len(block), 1 << BUCKET_BITS))
        lang_indices = pc.index_in(
            block_counts["lang"], pa.array(block, pa.string())
        ).to_numpy()
        count_matrix[lang_indices, block_counts["bucket"].to_numpy()] = block_counts[
            "count"
        ].to_numpy()
        ratios = (1 - NOISE) * count_matrix / count_matrix.mean(
            axis=1, keepdims=True
        ) + NOISE
        return (np.log(ratios) / TRIGRAM_OVERLAP).astype(np.float32)


def log_likelihoods(
    weights: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (text, language) log-likelihood matrix and the trigram count of each text."""
    buckets = _hash_trigrams(texts)
    scores = np.empty((len(texts), len(weights)))
    for lang_index, lang_weights in enumerate(weights):
        scores[:, lang_index] = row_sums(
            lang_weights.take(buckets.values), buckets.offsets, np.float64
        )
    return scores, buckets.lengths


def primary_language_subtag(tag: Column) -> Column:
    """Extract the lowercase primary subtag (``en`` from ``en-GB``), or an empty string if missing or ``und``."""
    return regexp_extract(
        lower(tag), rf"^\s*(?!{UNDETERMINED})([a-z]{{2,3}})(?![a-z])", 1
    )


def _hash_trigrams(texts: pa.Array) -> RaggedArray:
    """Hash the byte trigram centred on each letter to a bucket, lowercasing and treating ASCII non-letters as spaces."""
    text_bytes = RaggedArray.of_bytes(pc.utf8_lower(texts)).ended_with(SPACE)
    is_letter = between(text_bytes.values, "a", "z") | (text_bytes.values > 0x7F)
    padded = np.pad(
        np.where(is_letter, text_bytes.values, np.uint8(SPACE)),
        (1, 2),
        constant_values=SPACE,
    )
    trigrams = np.ndarray(len(is_letter), "<u4", padded, strides=1) << np.uint32(8)
    return RaggedArray(
        (trigrams * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)),
        text_bytes.offsets,
    ).filtered(is_letter)


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(1 << BUCKET_BITS, np.int64)
    )
    for batch in split_batches(batches, "text", BATCH_BYTES):
        for lang in pc.unique(batch["lang"]).to_pylist():
            buckets = _hash_trigrams(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ).values
            counts_by_lang[lang] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
            if len(counts_by_lang) == LANGUAGES_PER_BLOCK:
                yield from _flush_counts(counts_by_lang)
    yield from _flush_counts(counts_by_lang)


def _flush_counts(counts_by_lang: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while counts_by_lang:
        lang, counts = counts_by_lang.popitem()
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(buckets)),
                "bucket": buckets,
                "count": counts[buckets],
            }
        )
