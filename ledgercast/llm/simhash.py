"""Near-duplicate clustering of SimHash fingerprints using covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (2016). Any two fingerprints
within the Hamming radius match on all bits of at least one mask, so the clusters are exact.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, expr, lit
from xxhash import xxh64_intdigest

from ledgercast.functions.keys import quoted
from ledgercast.llm.arrays import RaggedArray, lengths_to_offsets, ranges, row_sums
from ledgercast.llm.tasks import split_batches, map_batches, map_texts, sanitize_text
from ledgercast.llm.words import lower_ascii, split_on_whitespace
from ledgercast.operators.graph import connected_components
from ledgercast.operators.joins import (
    broadcast_if_small,
    hot_keys_from_counts,
    salted_join,
)
from ledgercast.operators.relational import union_all
from ledgercast.runtime.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Buckets with more fingerprints than this are split using finer masks, without losing any edges.
BUCKET_SIZE = 4_096
# Buckets whose members can differ in at most this many bits are already bounded in size and are not split.
MAX_FREE_BITS = 16
# Approximate number of edges a task buffers and deduplicates before emitting them to Spark.
EDGES_PER_BATCH = 500_000
# Maximum number of shingles a task hashes at once, regardless of text length.
SHINGLES_PER_BATCH = 250_000


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each document's id, ``fingerprint`` (a signed long) and ``component_id``.

    Two fingerprints share an edge when their Hamming distance is at most ``max_distance``, and ``component_id`` is
    the minimum id in the document's connected component. Null, empty and blank texts have fingerprint 0 and are
    matched like any other. Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    Texts are hashed without truncation, and duplicate rows are preserved. ``component_id`` is null only if every id
    in the component is null. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words, id_col, text_col).toDF(
            "id", "fingerprint"
        )
    )
    fingerprint_counts = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    components = hamming_components(
        fingerprint_counts.select("fingerprint"), max_distance, bucket_size
    )
    duplicates = materialize(
        fingerprint_counts.join(components, "fingerprint", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "id", "coalesce(component, fingerprint) AS component"
        )
    )
    min_ids = duplicates.groupBy("component").agg(F.min("id").alias("component_id"))
    component_lookup = salted_join(
        duplicates, min_ids, ["component"], spread_by="fingerprint"
    ).select("fingerprint", "component_id")
    hot_keys = hot_keys_from_counts(
        fingerprint_counts, ["fingerprint"], "copies", fingerprints.count()
    )
    return salted_join(
        fingerprints, component_lookup, ["fingerprint"], spread_by="id", hot=hot_keys
    ).selectExpr(
        f"id AS {quoted(id_col)}",
        "fingerprint",
        "coalesce(component_id, id) AS component_id",
    )


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compute each text's SimHash: a bitwise majority vote over its word shingles' XXH64 hashes, repeats included.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than ``shingle_words`` is one shingle.
    """
    batch_fn = partial(_fingerprint_batch, shingle_words=shingle_words)
    return map_texts(
        docs, batch_fn, [sanitize_text(text_col)], "fingerprint long", [id_col]
    )


def covering_masks(max_distance: int, agreed: int = 0) -> list[int]:
    """Return ``2^(r + 1) - 1`` masks containing the ``agreed`` bits, such that some mask excludes any r other bits.

    Here r is ``max_distance``. Each other bit is assigned a non-zero binary vector of length r + 1, and mask v
    includes the bits whose vector has an odd dot product with v. For any r vectors, some non-zero v is orthogonal to
    all of them. Unit vectors are assigned first so that every mask gains at least one bit, and the rest are shuffled
    so that each mask gains about half of the bits.
    """
    table_ids = range(1, 1 << max_distance + 1)
    vectors = sorted(
        random.Random(0).sample(table_ids, len(table_ids)),
        key=lambda vector: vector.bit_count() > 1,
    )
    assignments = list(
        zip((bit for bit in range(64) if not agreed >> bit & 1), cycle(vectors))
    )
    return [
        agreed
        | sum(
            ((vector & table_id).bit_count() & 1) << bit for bit, vector in assignments
        )
        for table_id in table_ids
    ]


def hamming_components(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return the connected ``component`` of each distinct ``fingerprint`` with a neighbour within ``max_distance``.

    Each bucket emits a spanning forest rather than all matching pairs.
    """
    edges = _build_bucket_edges(
        covering_buckets(fingerprints, max_distance, bucket_size), max_distance
    )
    return connected_components(edges).toDF("fingerprint", "component")


def covering_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Build LSH buckets of ``members`` such that any two distinct fingerprints within ``max_distance`` share one.

    A bucket's members match on all bits of its mask. Buckets larger than ``bucket_size`` are split with covering
    masks over the remaining bits, which loses no pairs. Bucket size is therefore bounded by the larger of
    ``bucket_size`` and ``2^MAX_FREE_BITS``, regardless of skew. For distances up to 4, one split is always enough.
    """
    masks = lit(_mask_array(max_distance, 0))
    assignments = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    final_assignments = []
    while True:
        assignments = assignments.withColumn(
            "bucket", expr("xxhash64(mask, fingerprint & mask)")
        )
        bucket_counts = (
            assignments.where(f"bit_count(~mask) > {MAX_FREE_BITS}")
            .groupBy("bucket")
            .count()
        )
        oversized_buckets = materialize(
            bucket_counts.where(col("count") > bucket_size).select("bucket")
        )
        if oversized_buckets.isEmpty():
            break
        oversized_buckets = broadcast_if_small(oversized_buckets)
        final_assignments.append(
            assignments.join(oversized_buckets, "bucket", "left_anti")
        )
        assignments = _refine_masks(
            assignments.join(oversized_buckets, "bucket", "left_semi"), max_distance
        )
    buckets = (
        union_all([*final_assignments, assignments])
        .select("bucket", "fingerprint")
        .repartition("bucket")
        .groupBy("bucket")
    )
    return (
        buckets.agg(collect_list("fingerprint").alias("members"))
        .where("size(members) > 1")
        .select("members")
    )


@lru_cache(1_024)
def _mask_array(max_distance: int, agreed: int) -> np.ndarray:
    """Return ``covering_masks`` as signed 64-bit integers, matching Spark's long type."""
    return np.array(covering_masks(max_distance, agreed % 2**64), np.uint64).view(
        np.int64
    )


def _refine_masks(assignments: DataFrame, max_distance: int) -> DataFrame:
    """Expand each ``fingerprint`` into one row per refinement of its current ``mask``."""

    def refine_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            masks = batch["mask"].to_numpy()
            for mask in np.unique(masks).tolist():
                members, refined_masks = np.meshgrid(
                    fingerprints[masks == mask], _mask_array(max_distance, mask)
                )
                yield pa.record_batch(
                    {"fingerprint": members.ravel(), "mask": refined_masks.ravel()}
                )

    return map_batches(
        assignments.select("fingerprint", "mask"),
        refine_batches,
        "fingerprint long, mask long",
    )


def _build_bucket_edges(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Return the spanning forest edges among each bucket's ``members``."""

    def generate_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "members", EDGES_PER_BATCH):
            edges: set[tuple[int, int]] = set()
            for members in batch["members"]:
                edges.update(
                    _spanning_forest_edges(members.values.to_numpy(), max_distance)
                )
            endpoints = np.array(list(edges), np.int64).reshape(-1, 2)
            yield pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    return map_batches(buckets, generate_edges, "a long, b long")


def _spanning_forest_edges(
    members: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield edges from each component's root, using a breadth-first search that compares only unvisited members."""
    unvisited = np.unique(members)
    while len(unvisited) > 1:
        component = [int(unvisited[0])]
        unvisited = unvisited[1:]
        for member in component:
            if not len(unvisited):
                break
            if (
                is_neighbour := np.bitwise_count((unvisited ^ member).view(np.uint64))
                <= max_distance
            ).any():
                component += unvisited[is_neighbour].tolist()
                unvisited = unvisited[~is_neighbour]
        yield from zip(repeat(component[0]), component[1:])


def _fingerprint_batch(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words, text_offsets = split_on_whitespace(lower_ascii(RaggedArray.of_bytes(texts)))
    n_words = np.diff(text_offsets)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    shingle_offsets = lengths_to_offsets(n_shingles)
    votes = np.zeros((len(texts), 64), np.int64)
    content = words.values.tobytes()
    for batch_start in range(0, shingle_offsets[-1], SHINGLES_PER_BATCH):
        batch_offsets = np.clip(
            shingle_offsets, batch_start, batch_start + SHINGLES_PER_BATCH
        )
        first_word_idx = ranges(
            (text_offsets + batch_offsets - shingle_offsets)[:-1],
            np.diff(batch_offsets),
        )
        starts, ends = (
            words.offsets[first_word_idx],
            words.offsets[first_word_idx + np.repeat(widths, np.diff(batch_offsets))]
            - 1,
        )
        hashes = [
            xxh64_intdigest(content[start:end], HASH_SEED)
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        votes += _bit_counts(np.array(hashes, "<u8"), batch_offsets - batch_start)
    majority = 2 * votes > n_shingles[:, None]
    return [np.packbits(majority, bitorder="little").view("<i8")]


def _bit_counts(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count how often each bit is set in each row.

    Runs of up to 255 hashes are summed first, so eight one-byte counters can be added at once without overflow.
    """
    counters = (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .view(np.uint64)
        .reshape(-1, 8)
    )
    run_offsets = np.union1d(offsets, np.arange(0, len(hashes), 255))
    return row_sums(
        row_sums(counters, run_offsets, np.uint64).view(np.uint8),
        np.searchsorted(run_offsets, offsets),
    )
