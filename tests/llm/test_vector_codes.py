from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, lit

from ledgercast.llm import queries, vector_codes
from ledgercast.llm.vector_codes import (
    Codebooks,
    QuantizationSettings,
    compress_vectors,
    with_label_errors,
)
from tests.llm import plain
from tests.support import get_data_dir, frame, rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"
CONFLICTING_COLUMNS = (
    "id",
    "vector",
    "kept",
    "parts",
    "to_pivots",
    "code",
    "error",
    "label_error",
)


def make_vectors_df(spark, values):
    return (
        frame(spark, VECTOR_SCHEMA, values)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))
        .repartition(3, "vec_id")
    )


def test_query_matches_brute_force_product_quantization(spark):
    data_dir = get_data_dir("sf0.001")
    table = (
        pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id").to_pydict()
    )
    encoded, codebooks = plain.product_quantize(table["embedding"], 8, 16, 6, 4096)
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    label_errors = Counter()
    for label, (_, error) in zip(table["label"], encoded):
        label_errors[label] += error
    reference_rows = zip(table["vec_id"], table["label"], encoded, strict=True)
    result_df = queries.vector_codes(spark, data_dir)
    assert rows(result_df.drop("n_evaluated")) == Counter(
        (vec_id, code.hex(), error, label_errors[label], digest)
        for vec_id, label, (code, error) in reference_rows
    )
    assert result_df.agg(avg("n_evaluated")).first()[0] < 8 * 16


def test_edge_case_vectors_and_ties_match_reference(spark):
    rng = random.Random(1)
    settings = QuantizationSettings(parts=3, entries=5, rounds=3, scale=4, pivots=2)
    valid_rows = [
        (vec_id, [rng.randrange(-5, 5) / 8 for _ in range(5)], vec_id % 3 or None)
        for vec_id in range(10, 90)
    ]
    valid_rows = [(2, [0.5] * 5, 1)] * 2 + [
        (3, [], None),
        (3, [-0.1], 2),
        *valid_rows,
        (None, [9.0] * 5, 2),
    ]
    invalid_rows = [
        (0, None, 1),
        (1, [0.0, None], 1),
        *((1, [1.0, x], 1) for x in (math.nan, math.inf, -math.inf)),
    ]
    codes_df, codebooks = compress_vectors(
        make_vectors_df(spark, invalid_rows + valid_rows[::-1]),
        settings,
        keep=["label", *CONFLICTING_COLUMNS],
    )
    encoded, expected_centroids = plain.product_quantize(
        [vector for _, vector, _ in valid_rows], 3, 5, 3, 4
    )
    expected = [
        (vec_id, label, *code_and_error)
        for (vec_id, _, label), code_and_error in zip(valid_rows, encoded, strict=True)
    ]
    label_errors = {
        label: sum(row[3] for row in expected if row[1] == label)
        for label in (None, 1, 2)
    }
    actual = rows(
        with_label_errors(codes_df),
        "vec_id",
        "label",
        "code",
        "error",
        "label_error",
        "parts",
    )
    assert actual == Counter((*row, label_errors[row[1]], "clash") for row in expected)
    assert codebooks.entries.tolist() == expected_centroids
    assert (
        (codebooks.decode(encoded[0][0]) * 4 - [2, 2, 2, 2, 2, 0]) ** 2
    ).sum() == encoded[0][1]


@pytest.mark.parametrize("size", [2, 1_000, 100_000_000])
def test_pruned_search_returns_first_nearest_centroid(size):
    rng = np.random.default_rng(size)
    centroids = rng.integers(-size, size, (4, 32, 3))
    centroids[:, 20:] = centroids[:, :12] + rng.integers(0, 2, (4, 12, 3))
    subvectors = centroids[
        np.arange(4), rng.integers(0, 32, (3_000, 4))
    ] + rng.integers(-2, 3, (3_000, 4, 3))
    codebooks = Codebooks(
        centroids,
        np.stack([vector_codes._choose_pivots(codebook, 4) for codebook in centroids]),
        1,
    )
    nearest, error, n_evaluated = codebooks.nearest(
        subvectors, vector_codes._pivot_distances(subvectors, codebooks.pivots)
    )
    distances = ((subvectors[:, :, None] - centroids) ** 2).sum(axis=3)
    assert (nearest == distances.argmin(axis=2)).all() and (
        error == distances.min(axis=2)
    ).all()
    assert size == 2 or n_evaluated.mean() < 3


def test_small_input_shrinks_codebooks_and_oversized_components_raise(spark):
    codes_df, codebooks = compress_vectors(
        make_vectors_df(spark, [(1, [0.5] * 8, 1), (2, [-0.5] * 8, 1)])
    )
    assert rows(codes_df, "code", "error") == Counter(
        [(bytes(8), 0), (bytes([1] * 8), 0)]
    )
    assert codebooks.entries.shape == (8, 2, 1)
    for input_rows in ([], [(1, None, 1)]):
        assert (
            with_label_errors(
                compress_vectors(
                    make_vectors_df(spark, input_rows), keep=["label"]
                ).codes
            ).collect()
            == []
        )
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(make_vectors_df(spark, [(1, [-1e30], 1)]))
