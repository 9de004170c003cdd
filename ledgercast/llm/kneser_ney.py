"""A per-language byte n-gram model with interpolated, modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts every n-gram in the corpus and estimates the model without pruning. A byte-level model needs no
tokenizer and has no out-of-vocabulary words. Each n-gram is packed into one integer with its most recent byte in
the lowest bits, so a mask drops the oldest byte and a shift yields the context. All digits are normalized to 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, lit, shiftright
from xxhash import xxh64_intdigest

from ledgercast.llm.arrays import GOLDEN_RATIO_64, RaggedArray, row_sums, run_starts
from ledgercast.llm.tasks import split_batches, map_batches
from ledgercast.llm.words import between
from ledgercast.operators.joins import broadcast_if_small
from ledgercast.operators.relational import union_all
from ledgercast.runtime.scratch import materialize

ORDER = 5
# Start-of-text and end-of-text markers. Neither byte occurs in valid UTF-8.
BEGIN, END = 0xFF, 0xFE
# Discounts for counts of 1, 2 and 3+, used when a language has too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Number of n-grams counted or scored per batch, regardless of text length.
NGRAMS_PER_BATCH = 2 << 20
# Maximum task memory per entry: its key, its weight and four slots in the hash prefix index.
ENTRY_BYTES = 28
# A task buffers counts until it exceeds this many n-grams, then pre-aggregates and flushes them to Spark.
MAX_PENDING_COUNTS = 2_000_000
# Weights are rounded to multiples of this step so that their sums are independent of summation order.
WEIGHT_QUANTIZATION_STEP = 2.0**-20

_PROBABILITY, _BACKOFF = 0, 8


@dataclass(frozen=True)
class LanguageModel:
    """``entries`` maps a hashed ``key`` to a ``weight``: an n-gram's log probability or a context's log backoff.

    Highest-order n-grams have a frequency ``tier`` that starts at 1 and increases by two when the count doubles.
    """

    entries: DataFrame
    order: int
    languages: tuple[str, ...]

    @classmethod
    def from_counts(
        cls, counts: DataFrame, order: int, languages: Iterable[str]
    ) -> LanguageModel:
        """Estimate the model from ``lang, gram, count``. ``languages`` lists those with enough training data."""
        weights_df = estimate_probabilities(counts, order).selectExpr(
            "lang",
            f"""stack(2, n + {_PROBABILITY}, gram, ln(probability), tier,
                         n + {_BACKOFF}, shiftright(gram, 8), IF(leads, ln(backoff), NULL), 0Y
                ) AS (tag, gram, weight, tier)""",
        )

        def hash_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tags, grams = (
                    batch[name].to_numpy().astype(np.uint64) for name in ("tag", "gram")
                )
                keys = _hash_ngrams(_language_seeds(batch["lang"]), tags, grams)
                weight = _quantize_weights(batch["weight"].to_numpy())
                yield pa.record_batch(
                    {
                        "key": keys.view(np.int64),
                        "weight": weight,
                        "tier": batch["tier"],
                    }
                )

        entries_df = materialize(
            map_batches(
                weights_df.dropna(), hash_entries, "key long, weight float, tier byte"
            )
        )
        return cls(entries_df, order, tuple(languages))

    def head(self, max_entries: int) -> tuple[SortedHashTable, bool]:
        """Collect the highest tiers that fit in ``max_entries``, and return whether they cover the whole model."""
        sizes = dict(self.entries.groupBy("tier").count().collect())
        tiers = sorted(sizes, reverse=True)
        top_tiers = [
            tier
            for tier, total in zip(tiers, accumulate(map(sizes.get, tiers)))
            if total <= max_entries
        ]
        entries_df = self.entries.where(col("tier").isin(top_tiers)).select(
            "key", "weight"
        )
        # Sort on the executors so that the driver only handles the final arrays.
        return (
            SortedHashTable(entries_df.orderBy(expr(f"key ^ {-(2**63)}L")).toArrow()),
            top_tiers == tiers,
        )


class SortedHashTable:
    """Model entries stored as parallel arrays of sorted hashes and weights.

    Hashes are uniformly distributed, so an index on their leading bits resolves a lookup in one or two probes.
    """

    def __init__(self, entries: pa.Table) -> None:
        def with_sentinel(name: str, sentinel: np.generic) -> np.ndarray:
            return np.concatenate(
                [*(chunk.to_numpy() for chunk in entries[name].chunks), [sentinel]]
            )

        self.keys = with_sentinel("key", np.int64(-1)).view(np.uint64)
        self.weights = with_sentinel("weight", np.float32(0))
        if (self.keys[1:] < self.keys[:-1]).any():
            order = np.argsort(self.keys)
            self.keys, self.weights = self.keys[order], self.weights[order]
        self._shift = np.uint64(63 - len(entries).bit_length())

    @cached_property
    def _first(self) -> np.ndarray:
        """Map each hash prefix to the first key with an equal or greater prefix. Built lazily in each task."""
        prefix_index = np.empty(1 << 64 - int(self._shift), np.int32)
        for start in range(0, len(prefix_index), step := 1 << 16):
            prefixes = np.arange(
                start, min(start + step, len(prefix_index)), dtype=np.uint64
            )
            prefix_index[start : start + step] = np.searchsorted(
                self.keys, prefixes << self._shift
            )
        return prefix_index

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight of each key (0 if missing) and the indices of the missing keys."""
        slots = self._first.take((keys >> self._shift).view(np.int64))
        mismatched = probing = np.flatnonzero(self.keys.take(slots) != keys)
        while len(probing := probing[self.keys.take(slots[probing]) < keys[probing]]):
            slots[probing] += 1
        weights = self.weights.take(slots)
        missing = mismatched[self.keys.take(slots[mismatched]) != keys[mismatched]]
        weights[missing] = 0
        return weights, missing

    def known_surprisals(
        self, grams: RaggedArray, langs: pa.Array, order: int
    ) -> tuple[np.ndarray, RaggedArray]:
        """Return each row's negative log probability over the n-grams in this table, and the missing n-grams."""
        seeds = np.repeat(_language_seeds(langs), grams.lengths)
        log_probs, missing = self.find(
            _hash_ngrams(seeds, order + _PROBABILITY, grams.values)
        )
        missing_grams = RaggedArray(
            grams.values[missing], np.searchsorted(missing, grams.offsets)
        )
        return -row_sums(log_probs, grams.offsets, np.float64), missing_grams

    def surprisals(self, grams: RaggedArray, langs: pa.Array, order: int) -> np.ndarray:
        """Return each row's negative log probability, backing off to lower orders for unseen n-grams."""
        seeds = np.repeat(_language_seeds(langs), grams.lengths)
        log_probs, unseen = self.find(
            _hash_ngrams(seeds, order + _PROBABILITY, grams.values)
        )
        for n in range(order, 0, -1):
            gram = _ngram_suffix(grams.values[unseen], n)
            log_probs[unseen] += self.find(
                _hash_ngrams(seeds[unseen], n + _BACKOFF, gram >> 8)
            )[0]
            lower_log_probs, missing = self.find(
                _hash_ngrams(
                    seeds[unseen], n - 1 + _PROBABILITY, _ngram_suffix(gram, n - 1)
                )
            )
            log_probs[unseen] += lower_log_probs
            unseen = unseen[missing]
        log_probs[unseen] -= _quantize_weights(math.log(256))
        return -row_sums(log_probs, grams.offsets, np.float64)


def get_lookup_keys(grams: RaggedArray, langs: pa.Array, order: int) -> np.ndarray:
    """Return the distinct keys that may be looked up when scoring these rows of n-grams."""
    seeds = np.repeat(_language_seeds(langs), grams.lengths)
    values = grams.values
    keys = []
    for n in range(order, 0, -1):
        values = _ngram_suffix(values, n)
        distinct_keys, first_idx = np.unique(
            _hash_ngrams(seeds, n + _PROBABILITY, values), return_index=True
        )
        seeds = seeds[first_idx]
        values = values[first_idx]
        keys += [distinct_keys, _hash_ngrams(seeds, n + _BACKOFF, values >> 8)]
    return pc.unique(np.concatenate(keys).view(np.int64)).to_numpy()


def extract_ngrams(texts: pa.Array, order: int) -> Iterator[RaggedArray]:
    """Yield the n-gram ending at each byte and at each end-of-text marker, in batches with one row per text."""
    text_bytes = RaggedArray.of_bytes(texts).ended_with(END)
    for start in range(0, len(text_bytes.values), NGRAMS_PER_BATCH):
        window = text_bytes.window(start, start + NGRAMS_PER_BATCH)
        padded = np.pad(
            text_bytes.values[max(0, start - 7) : start + NGRAMS_PER_BATCH],
            (max(0, 7 - start), 0),
        )
        padded[between(padded, "0", "9")] = ord("0")
        grams = _ngram_suffix(
            np.ndarray(len(window.values), ">u8", padded, strides=1).astype(np.uint64),
            order,
        )
        for position in range(order - 1):
            indices = (
                text_bytes.offsets[:-1][text_bytes.lengths > position]
                + position
                - start
            )
            begin_mask = int.from_bytes(
                bytes([BEGIN] * (order - 1 - position) + [0] * (position + 1))
            )
            grams[indices[(indices >= 0) & (indices < len(grams))]] |= np.uint64(
                begin_mask
            )
        yield RaggedArray(grams, window.offsets)


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each highest-order ``gram`` per ``lang``."""
    if not 1 <= order <= 7:
        raise ValueError("The order must be between 1 and 7")

    def sum_counts(pending: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(pending)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.select(["lang", "gram", "count_sum"]).rename_columns(
            ["lang", "gram", "count"]
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for batch in split_batches(batches, "text", NGRAMS_PER_BATCH):
            for lang, grams, counts in _count_by_language(
                batch["text"], batch["lang"], order
            ):
                langs = pa.repeat(lang, len(grams))
                pending.append(
                    pa.table(
                        {"lang": langs, "gram": grams.view(np.int64), "count": counts}
                    )
                )
                if sum(map(len, pending)) > MAX_PENDING_COUNTS:
                    yield from sum_counts(pending).to_batches()
                    pending = []
        yield from sum_counts(pending).to_batches() if pending else ()

    partial_counts_df = map_batches(
        texts.select("lang", "text"),
        count_partition,
        "lang string, gram long, count long",
    )
    return partial_counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def estimate_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Return the ``probability``, ``tier`` and context ``backoff`` for each ``lang``, ``n`` and ``gram``.

    ``leads`` flags one representative n-gram per context. A context has at most 256 continuations and an n-gram
    at most 256 left extensions, so no window or join key is heavily skewed. ``counts`` is scanned several times.
    """
    level_dfs = [counts.withColumn("n", lit(order))]
    for n in range(order - 1, 0, -1):
        # Lower orders use continuation counts (distinct predecessors), except at the start of a text, which has none.
        adjusted = f"IF(shiftright(gram, {8 * (n - 1)}) = {BEGIN}, sum(count), count(*)) AS count"
        by_suffix = (
            level_dfs[-1]
            .selectExpr("lang", f"gram & {256**n - 1} AS gram", "count")
            .groupBy("lang", "gram")
        )
        level_dfs.append(by_suffix.agg(expr(adjusted), lit(n).alias("n")))
    adjusted = materialize(union_all(level_dfs))
    context = Window.partitionBy("lang", "n", shiftright("gram", 8))
    total = F.sum("count").over(context)
    discount_mass = sum(
        col("discounts")[k] * count_if(least("count", lit(3)) == k + 1).over(context)
        for k in range(3)
    )
    discounted_df = materialize(
        adjusted.join(
            broadcast_if_small(_estimate_discounts(adjusted)), ["lang", "n"]
        ).select(
            "lang",
            "n",
            "gram",
            (expr("count - discounts[least(count, 3) - 1]") / total).alias("share"),
            (discount_mass / total).alias("backoff"),
            (col("gram") == F.min("gram").over(context)).alias("leads"),
            expr(f"CAST(IF(n = {order}, 1 + 2 * log2(count), 0) AS TINYINT) AS tier"),
        )
    )
    level_dfs = [
        discounted_df.where("n = 1").withColumn(
            "probability", expr("share + backoff / 256")
        )
    ]
    for n in range(2, order + 1):
        lower_order_df = level_dfs[-1].selectExpr(
            "lang", "gram AS shorter", "probability AS lower"
        )
        level_df = discounted_df.where(f"n = {n}").withColumn(
            "shorter", expr(f"gram & {256 ** (n - 1) - 1}")
        )
        joined_df = level_df.join(lower_order_df, ["lang", "shorter"])
        level_dfs.append(
            joined_df.withColumn("probability", expr("share + backoff * lower"))
        )
    return union_all(
        df.select("lang", "n", "gram", "probability", "backoff", "leads", "tier")
        for df in level_dfs
    )


def _estimate_discounts(adjusted_df: DataFrame) -> DataFrame:
    """Estimate three discounts per language and order from the counts of counts for 1 through 4."""
    freq_df = adjusted_df.groupBy("lang", "n").agg(
        *(expr(f"count_if(count = {k}) AS n{k}") for k in range(1, 5))
    )
    estimates = [
        f"{k} - {k + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})"
        for k in (1, 2, 3)
    ]
    is_valid = " AND ".join(f"{estimate} > 0" for estimate in estimates)
    fallback = ", ".join(f"{discount}D" for discount in FALLBACK_DISCOUNTS)
    return freq_df.selectExpr(
        "lang",
        "n",
        f"IF({is_valid}, array({', '.join(estimates)}), array({fallback})) AS discounts",
    )


def _count_by_language(
    texts: pa.Array, langs: pa.Array, order: int
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    for lang in pc.unique(langs).to_pylist():
        for batch in extract_ngrams(texts.filter(pc.equal(langs, lang)), order):
            grams = np.sort(batch.values)
            starts = run_starts(grams)
            yield lang, grams[starts], np.diff(starts, append=len(grams))


def _ngram_suffix(grams: np.ndarray, n: int) -> np.ndarray:
    return grams & np.uint64(256**n - 1)


def _quantize_weights(weights: np.ndarray | float) -> np.ndarray:
    return (
        np.rint(weights / WEIGHT_QUANTIZATION_STEP) * WEIGHT_QUANTIZATION_STEP
    ).astype(np.float32)


def _language_seeds(langs: pa.Array) -> np.ndarray:
    encoded = pc.dictionary_encode(langs)
    seeds = [xxh64_intdigest(lang.encode()) for lang in encoded.dictionary.to_pylist()]
    return np.array(seeds, np.uint64)[encoded.indices.to_numpy()]


def _hash_ngrams(
    seeds: np.ndarray, tag: int | np.ndarray, grams: np.ndarray
) -> np.ndarray:
    """Hash tagged n-grams. Every step is invertible, so entries of the same language never collide."""
    hashes = (grams ^ seeds ^ (np.uint64(1 << 56) * tag)) * GOLDEN_RATIO_64
    hashes ^= hashes >> np.uint64(32)
    hashes *= GOLDEN_RATIO_64
    return hashes
