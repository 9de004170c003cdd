from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgercast.llm.simhash import (
    covering_buckets,
    covering_masks,
    hamming_components,
    near_duplicates,
)
from tests.llm import plain
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_masks_cover_every_bit_difference_within_radius(radius):
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], radius)],
        np.uint64,
    )
    masks = covering_masks(radius)
    assert np.logical_or.reduce(
        [differences & np.uint64(mask) == 0 for mask in masks]
    ).all()
    assert min(mask.bit_count() for mask in masks) >= 32


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_refined_masks_cover_free_bits_and_leave_at_most_16_free(radius):
    for mask in covering_masks(radius):
        free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
        differences = np.array(
            list(map(sum, combinations(free_bits, radius))), np.uint64
        )
        refined_masks = covering_masks(radius, mask)
        assert np.logical_or.reduce(
            [differences & np.uint64(refined) == 0 for refined in refined_masks]
        ).all()
        assert all(
            refined & mask == mask and refined.bit_count() >= 48
            for refined in refined_masks
        )


@pytest.mark.parametrize("radius", [5, 6, 7, 8])
def test_masks_remain_selective_for_large_radius(radius):
    assert min(mask.bit_count() for mask in covering_masks(radius)) >= 20


def test_fingerprints_colliding_on_one_mask_are_split_into_small_buckets(spark):
    mask = np.uint64(covering_masks(4)[0])
    fingerprints = np.unique(
        (np.random.default_rng(1).integers(0, 2**64, 20_000, np.uint64) | mask).view(
            np.int64
        )
    )
    buckets = covering_buckets(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 4
    ).toArrow()["members"]
    candidate_pairs = {
        pair
        for members in buckets.to_pylist()
        for pair in combinations(sorted(members), 2)
    }
    near_pairs = {
        (int(first), int(second))
        for start, first in enumerate(fingerprints, 1)
        for second in fingerprints[start:][
            np.bitwise_count((fingerprints[start:] ^ first).view(np.uint64)) <= 4
        ]
    }
    assert len(near_pairs) > 1_000 and near_pairs <= candidate_pairs
    assert max(map(len, buckets)) < 20


def test_clusters_match_brute_force_for_edge_cases_and_near_duplicates(spark):
    original = generate_text(9, 900)
    docs = [row[:2] for row in make_edge_case_rows()] + [
        (200 - n, f"{original.upper()} {generate_text(n, n)}") for n in range(25)
    ]
    docs += [(250, original)] + [(300 + n, generate_text(5)) for n in range(150)]
    fingerprints = {
        text: plain.fingerprint(text) for text in {text for _, text in docs}
    }
    sorted_docs = sorted(docs, key=lambda row: (row[0] is None, row[0] or 0))
    components = plain.find_hamming_components(
        {index: fingerprints[text] for index, (_, text) in enumerate(sorted_docs)}, 4
    )
    expected = [
        (doc_id, fingerprints[text], sorted_docs[components[index]][0])
        for index, (doc_id, text) in enumerate(sorted_docs)
    ]
    actual = near_duplicates(documents(spark, docs)).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, canonical_id)
        for doc_id, fingerprint, canonical_id in actual
    ) == Counter(expected)
    assert len(set(fingerprints.values())) > len(set(components.values())) + 5


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng, fingerprints = random.Random(4), []
    for _ in range(3):
        cluster = [rng.getrandbits(64)]
        for _ in range(110):
            flipped_bits = rng.sample(range(0, 64, 2), rng.choice([1, 3, 4, 4, 5]))
            cluster.append(
                rng.choice(cluster[:12] + cluster[-1:])
                ^ sum(1 << bit for bit in flipped_bits)
            )
        fingerprints += cluster
    signed_fingerprints = np.unique(np.array(fingerprints, np.uint64).view(np.int64))

    def group_by_component(pairs) -> set[frozenset]:
        members = defaultdict(set)
        for member, component_id in pairs:
            members[component_id].add(member)
        return {frozenset(group) for group in members.values() if len(group) > 1}

    components_df = hamming_components(
        spark.createDataFrame(pa.table({"fingerprint": signed_fingerprints})),
        4,
        bucket_size=3,
    )
    assert group_by_component(components_df.collect()) == group_by_component(
        plain.find_hamming_components(
            {n: n for n in signed_fingerprints.tolist()}, 4
        ).items()
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
