"""Detect benchmark contamination in a corpus by intersecting the posting lists of a positional index.

Each window of a benchmark item is a phrase query. Its rarest term in a segment generates candidate positions,
which are filtered against the other posting lists, shifted by their offsets, in ascending order of frequency.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import array, array_remove, coalesce, expr, split, translate
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ledgercast.functions.keys import quoted
from ledgercast.llm.arrays import RaggedArray, lengths_to_offsets, ranges, run_starts
from ledgercast.llm.postings import SEPARATORS, PositionalIndex, decode_positions
from ledgercast.llm.tasks import split_ranges_by_size, map_batches, sanitize_text
from ledgercast.operators.bloom import apply_bloom_filter
from ledgercast.operators.relational import union_all
from ledgercast.runtime.scratch import materialize
from ledgercast.runtime.workers import distribute_package

WINDOW_WORDS = 10
# Maximum number of extra words allowed between the window's words in a proximity match.
SLOP = 2
# Approximate number of benchmark words per broadcast. Larger benchmarks are searched one block at a time.
BLOCK_WORDS = 1_000_000
# Number of candidate positions a task evaluates per batch.
CANDIDATES_AT_ONCE = 500_000

_MATCH_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "slot": pa.int32(),
        "item_id": pa.string(),
        "exact": pa.bool_(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
_POSITION_SENTINEL = 1 << 31


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Index ``docs``, ``search`` them for the benchmark, and return their ``contamination_report``.

    Texts are indexed without truncation; null and empty texts have no words. Each row is evaluated independently,
    including duplicates and rows with a null ID, while duplicate benchmark items count once. Other columns are
    ignored. An empty corpus returns no rows, and an empty benchmark marks every document as clean.
    """
    index = PositionalIndex.build(docs, id_col=id_col, text_col=text_col)
    return contamination_report(
        index, search(index, benchmark, window_words, slop), id_col
    )


def contamination_report(
    index: PositionalIndex, matches: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Summarize ``search`` results with one row per indexed row, including duplicates.

    ``n_hit`` counts how many of the ``n_words`` are covered by exact matches, and ``n_near`` how many by proximity
    matches. Any exact match sets ``contaminated`` and adds its item to ``item_ids`` (sorted as strings).
    ``matches`` lists both match types as word ranges. A null or empty text has no words and is clean.
    """

    def covered_words_sql(condition: str) -> str:
        return f"""aggregate(filter(matches, m -> {condition}), named_struct('n', 0L, 'reach', 0),
            (seen, m) -> named_struct('n', seen.n + greatest(0, m.end - greatest(m.start, seen.reach)),
                                      'reach', greatest(seen.reach, m.end))).n"""

    doc_matches_df = matches.groupBy("segment", "slot").agg(
        expr("sort_array(collect_set(struct(start, end, item_id, exact))) AS matches")
    )
    return (
        index.documents()
        .join(doc_matches_df, ["segment", "slot"], "left")
        .withColumn("matches", coalesce("matches", array()))
        .selectExpr(
            f"id AS {quoted(id_col)}",
            "n_words",
            f"{covered_words_sql('m.exact')} AS n_hit",
            f"{covered_words_sql('NOT m.exact')} AS n_near",
            "sort_array(array_distinct(filter(matches, m -> m.exact).item_id)) AS item_ids",
            "exists(matches, m -> m.exact) AS contaminated",
            "matches",
        )
    )


def search(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
    id_col: str = "item_id",
    text_col: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return every occurrence of a benchmark window as ``segment, slot, item_id, exact, start, end``.

    A window is ``window_words`` consecutive words of an item; a shorter item is a single window, and an item with
    no words has none. A match is either ``exact`` or a proximity match, which has the window's words in order with
    1 to ``slop`` extra words between them. Overlapping matches of the same item and type are merged. Item IDs are
    cast to strings, and a null ID becomes the empty string.
    """
    lowercased = translate(sanitize_text(text_col), ascii_uppercase, ascii_lowercase)
    items_df = benchmark.select(
        sanitize_text(id_col).alias("item_id"),
        array_remove(split(lowercased, SEPARATORS), "").alias("words"),
    )
    # Split long items into overlapping chunks that yield the same windows, so no single item overflows a block.
    stride = max(1, block_words // 16)
    starts_sql = f"explode(sequence(1, greatest(1, size(words) - {window_words - 1}), {stride})) AS start"
    chunks_df = items_df.where("size(words) > 0").selectExpr("*", starts_sql)
    chunks_df = chunks_df.selectExpr(
        "item_id", f"slice(words, start, {stride + window_words - 1}) AS words"
    )
    items_df = materialize(chunks_df.distinct())
    num_blocks = math.ceil(
        (items_df.selectExpr("sum(size(words))").first()[0] or 1) / block_words
    )
    distribute_package(benchmark.sparkSession)
    terms_df = materialize(items_df.selectExpr("explode(words) AS term").distinct())
    # Bloom filter false positives are harmless: their posting lists match no window.
    postings_df = apply_bloom_filter(
        index.table.select("segment", "term", "gaps"), terms_df, "term"
    )
    segments = union_all(
        [postings_df, index.table.where("term IS NULL").select("segment", "lengths")]
    ).groupBy("segment")
    map_segments = segments.applyInArrow if num_blocks == 1 else _stored(segments)
    match_dfs = []
    for block in range(num_blocks):
        block_df = items_df.where(
            f"pmod(xxhash64(item_id, words), {num_blocks}) = {block}"
        )
        windows_bc = benchmark.sparkSession.sparkContext.broadcast(
            _QueryWindows.of(block_df.toArrow(), window_words)
        )
        match_dfs.append(
            materialize(
                map_segments(
                    _make_segment_searcher(windows_bc, slop),
                    from_arrow_schema(_MATCH_SCHEMA),
                )
            )
        )
        windows_bc.destroy()
    return union_all(match_dfs)


def _make_segment_searcher(
    windows_bc: Broadcast, slop: int
) -> Callable[[pa.Table], pa.Table]:
    def search_segment(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _SegmentPostings(rows, windows_bc.value).matches(slop), _MATCH_SCHEMA
        )

    return search_segment


def _stored(segments: GroupedData) -> Callable[[Callable, StructType], DataFrame]:
    """Return an equivalent of ``segments.applyInArrow`` that reads and groups the index only once across calls."""

    def serialize_segment(rows: pa.Table) -> pa.Table:
        with pa.ipc.new_stream(sink := pa.BufferOutputStream(), rows.schema) as writer:
            writer.write_table(rows)
        return pa.table({"rows": [sink.getvalue().to_pybytes()]})

    serialized_df = materialize(
        segments.applyInArrow(serialize_segment, "rows binary"), large_rows=True
    )

    def apply_in_arrow(
        func: Callable[[pa.Table], pa.Table], schema: StructType
    ) -> DataFrame:
        def process_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for payload in (payload for batch in batches for payload in batch["rows"]):
                yield from func(
                    pa.ipc.open_stream(payload.as_py()).read_all()
                ).to_batches()

        return map_batches(serialized_df, process_batches, schema)

    return apply_in_arrow


@dataclass(frozen=True)
class _QueryWindows:
    """Encoded phrase queries. Window i belongs to ``item[i]`` and has terms ``words[i, :width[i]]``, padded with -1."""

    terms: pa.Array
    item_ids: pa.Array
    item: np.ndarray
    width: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _QueryWindows:
        word_lists = items["words"].combine_chunks()
        encoded = pc.dictionary_encode(word_lists.flatten())
        lengths = word_lists.value_lengths().to_numpy()
        widths = np.minimum(lengths, window_words)
        window_counts = lengths - widths + 1
        item = np.repeat(np.arange(len(word_lists)), window_counts)
        offsets = np.arange(window_words)
        indices = (
            ranges(lengths_to_offsets(lengths)[:-1], window_counts)[:, None] + offsets
        )
        words = np.append(encoded.indices.to_numpy(), np.int32(-1))[
            np.where(offsets < widths[item, None], indices, -1)
        ]
        return cls(
            encoded.dictionary,
            items["item_id"].combine_chunks(),
            item,
            widths[item],
            words,
        )


class _SegmentPostings:
    """One segment's posting lists for the terms in a set of query windows."""

    def __init__(self, rows: pa.Table, windows: _QueryWindows) -> None:
        self.windows = windows
        self.number = rows["segment"][0].as_py()
        self.documents = lengths_to_offsets(pc.list_flatten(rows["lengths"]).to_numpy())
        postings = rows.filter(pc.is_valid(rows["term"]))
        self.lists: RaggedArray = decode_positions(postings["gaps"].combine_chunks())
        self.list_of_term = (
            pc.index_in(windows.terms, postings["term"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        # Pack the posting list index and position into one sorted key, with a sentinel at each end.
        keys = self.lists.owners().astype(np.int64) << 33 | self.lists.values
        self.keys = np.concatenate([[-1 << 40], keys, [1 << 62]])

    def matches(self, slop: int) -> Iterator[pa.RecordBatch]:
        term_freq = np.append(
            np.append(self.lists.lengths, 0)[self.list_of_term], _POSITION_SENTINEL
        )
        window_ids = np.flatnonzero((term_freq > 0)[self.windows.words].all(axis=1))
        term_order = np.argsort(
            term_freq[self.windows.words[window_ids]], axis=1, kind="stable"
        )
        rarest_terms = self.windows.words[window_ids, term_order[:, 0]]
        for lo, hi in split_ranges_by_size(term_freq[rarest_terms], CANDIDATES_AT_ONCE):
            candidates = self.lists.take(self.list_of_term[rarest_terms[lo:hi]])
            window, start = self._intersect(
                window_ids,
                term_order,
                lo + candidates.owners(),
                candidates.values,
                slop,
            )
            yield self._merged(*self._verify(window, start, slop))

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after ``position``."""
        base = self.list_of_term[term].astype(np.int64) << 33
        return np.minimum(
            self.keys[np.searchsorted(self.keys, base + position)] - base,
            _POSITION_SENTINEL,
        )

    def _intersect(
        self, window_ids, term_order, query, anchor, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows and start positions where every term is within ``slop`` of its expected offset."""
        origin = anchor - term_order[query, 0]
        for rank in range(1, term_order.shape[1]):
            offset = term_order[query, rank]
            term = self.windows.words[window_ids[query], offset]
            earliest = origin + offset - slop * (offset < term_order[query, 0])
            within_slop = (term < 0) | (self._next(term, earliest) <= earliest + slop)
            query = query[within_slop]
            origin = origin[within_slop]
        starts = np.maximum(origin[:, None] - np.arange(slop + 1), 0)
        pairs = np.unique(window_ids[query, None] << 32 | starts)
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _verify(
        self, window: np.ndarray, start: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Match each window's terms in order from ``start``, keeping matches within ``slop`` and a single document."""
        first_term_matches = self._next(self.windows.words[window, 0], start) == start
        window = window[first_term_matches]
        start = start[first_term_matches]
        end = start + 1
        for term in self.windows.words[window, 1:].T:
            end = np.where(term < 0, end, self._next(term, end) + 1)
        slot = np.searchsorted(self.documents, start, "right") - 1
        extra_words = end - start - self.windows.width[window]
        is_valid = (extra_words <= slop) & (end <= self.documents[slot + 1])
        return (
            self.windows.item[window[is_valid]],
            extra_words[is_valid] == 0,
            start[is_valid],
            end[is_valid],
        )

    def _merged(
        self, item: np.ndarray, exact: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> pa.RecordBatch:
        group_key = (item * 2 + exact) << 32
        order = np.argsort(group_key | start)
        sorted_starts = (group_key | start)[order]
        max_ends = np.maximum.accumulate((group_key | end)[order])
        runs = run_starts(np.cumsum(sorted_starts >= np.append(0, max_ends)[:-1]))
        first_idx = order[runs]
        end = max_ends[np.append(runs, len(order))[1:] - 1] & 0xFFFFFFFF
        slot = np.searchsorted(self.documents, start[first_idx], "right") - 1
        columns = {
            "segment": np.full(len(runs), self.number),
            "slot": slot,
            "item_id": self.windows.item_ids.take(item[first_idx]),
            "exact": exact[first_idx],
            "start": start[first_idx] - self.documents[slot],
            "end": end - self.documents[slot],
        }
        return pa.record_batch(columns).cast(_MATCH_SCHEMA)
