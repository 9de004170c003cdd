from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import crc32, lit
from tokenizers import Tokenizer

from ledgercast.llm import queries
from ledgercast.llm.packing import chunk_documents, assemble_sequences, pack_pieces
from ledgercast.llm.packing_plan import (
    best_fit_decreasing,
    plan_sequences,
    reduce_instance,
)
from ledgercast.llm.tasks import resolve_tokenizer_path
from tests.llm import plain
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import get_data_dir, frame, rows


def histogram(lengths: list[int], capacity: int) -> np.ndarray:
    return np.bincount(lengths, minlength=capacity + 1)


def expand_patterns(patterns) -> list[list[int]]:
    return [
        [length for length, count in pattern.contents for _ in range(count)]
        for pattern in patterns
        for _ in range(pattern.sequences)
    ]


def expected_pieces(docs, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    pieces = Counter()
    for doc_id, text, *_ in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = sorted(range(len(ids), 0, -capacity))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces[doc_id, piece, start, end - start, zlib.crc32(ids[start:end])] += 1
    return pieces


def get_sequence_lengths(packed_df) -> list[int]:
    """Return each sequence's token count, asserting that its pieces are contiguous from offset 0."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        rows(packed_df, "sequence_id", "offset", "length").elements()
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    assert list(sequences) == list(range(len(sequences)))
    return list(map(sum, sequences.values()))


@pytest.mark.parametrize(
    ("lengths", "first"),
    [
        ([95, 6, 7], [95]),
        ([60, 40, 5, 5, 5, 30], [60, 40]),
        ([60, 25, 30, 38], [60, 38]),
        ([60, 39, 14, 15, 16], [60, 39]),
        ([50, 33, 16, 15, 22], [50, 33, 16]),
        ([50, 31, 18, 17, 16], [50, 31, 18]),
    ],
)
def test_each_dominance_rule_assigns_longest_piece(lengths, first):
    fixed_sequences = expand_patterns(reduce_instance(histogram(lengths, 100))[0])
    assert fixed_sequences[0] == first


def test_reduction_preserves_optimal_sequence_count():
    rng, size_counts = random.Random(8), Counter()
    for _ in range(1_500):
        capacity = rng.randint(6, 40)
        lengths = [
            rng.randint(capacity // rng.randint(4, 6), capacity * 2 // 3)
            for _ in range(8)
        ]
        fixed_patterns, remaining_counts = reduce_instance(histogram(lengths, capacity))
        sequences, remaining_lengths = (
            expand_patterns(fixed_patterns),
            np.repeat(np.arange(capacity + 1), remaining_counts).tolist(),
        )
        assert sorted(sum(sequences, remaining_lengths)) == sorted(lengths) and all(
            sum(sequence) <= capacity for sequence in sequences
        )
        assert len(sequences) + plain.min_sequence_count(
            remaining_lengths, capacity
        ) == plain.min_sequence_count(lengths, capacity)
        size_counts.update(map(len, sequences))
    assert min(size_counts[size] for size in (1, 2, 3)) > 100


def test_reduction_can_use_fewer_sequences_than_best_fit_alone():
    lengths = [4, 4, 3, 3, 3, 3]
    assert (
        len(expand_patterns(plan_sequences(histogram(lengths, 10)))),
        len(plain.best_fit(lengths, 10)),
    ) == (2, 3)


def test_histogram_best_fit_matches_per_piece_reference():
    rng = random.Random(9)
    for _ in range(300):
        lengths = rng.choices(rng.sample(range(1, 51), 7), k=rng.randrange(1, 150))
        sequences = expand_patterns(best_fit_decreasing(histogram(lengths, 50)))
        assert sorted(map(sum, sequences)) == plain.best_fit(lengths, 50)
        assert sorted(sum(sequences, [])) == sorted(lengths)


def test_plan_for_trillion_pieces_is_compact_and_near_optimal():
    counts = np.append(0, 10**12 // (np.arange(1, 2_049) + 100) // 3)
    patterns = plan_sequences(counts)
    packed_counts = np.zeros_like(counts)
    for contents, num_sequences, _ in patterns:
        for length, count in contents:
            packed_counts[length] += count * num_sequences
    assert (packed_counts == counts).all() and len(patterns) < 10_000
    assert (
        sum(pattern.sequences for pattern in patterns)
        < 1.001 * (counts * np.arange(2_049)).sum() / 2_048
    )


def test_edge_case_documents_round_trip_through_packing(spark, like_a_cluster):
    docs = [
        *make_edge_case_rows(),
        *(
            (doc_id, generate_text(doc_id % 9, doc_id % 40))
            for doc_id in range(100, 400)
        ),
    ]
    pieces_df = chunk_documents(
        documents(spark, docs),
        resolve_tokenizer_path(queries.BYTE_TOKENIZER),
        capacity=64,
    )
    packed_df = pack_pieces(
        pieces_df.withColumns(
            dict.fromkeys(["offset", "size", "position"], lit("clash"))
        ),
        64,
    )
    assert rows(
        packed_df.select("doc_id", "piece", "start", "length", crc32("token_bytes"))
    ) == expected_pieces(docs, 64)
    assert max(get_sequence_lengths(packed_df)) == 64
    unpacked_pieces = Counter(
        (row.sequence_id, doc_id, row.token_bytes[4 * (end - length) : 4 * end])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, length, end in zip(
            row.doc_ids, row.lengths, accumulate(row.lengths), strict=True
        )
    )
    assert unpacked_pieces == rows(packed_df, "sequence_id", "doc_id", "token_bytes")


def test_packing_is_partition_independent_and_leaves_invalid_lengths_unassigned(spark):
    data = [(doc_id, doc_id % 7 + 1) for doc_id in range(200)] + [
        (-1, None),
        (-2, 0),
        (-3, 11),
    ]
    pieces_df = frame(spark, "doc_id long, length int", data)
    first, second = (
        rows(pack_pieces(pieces_df.repartition(num_partitions, "doc_id"), 10))
        for num_partitions in (1, 5)
    )
    assert first == second and first.total() == len(data)
    assert {row[0] for row in first if row[2] is None} == {-1, -2, -3}
    assert (
        pack_pieces(
            chunk_documents(
                documents(spark, []), resolve_tokenizer_path(queries.BYTE_TOKENIZER)
            )
        ).collect()
        == []
    )


def test_query_packs_corpus_within_one_sequence_of_lower_bound(spark):
    data_dir = get_data_dir("sf0.01")
    docs = zip(
        *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    packed_df = queries.packed_sequences(spark, data_dir)
    assert rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == expected_pieces(docs, 2_048)
    sequence_lengths = get_sequence_lengths(packed_df)
    assert (
        max(sequence_lengths) <= 2_048
        and len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 2_048) + 1
    )
