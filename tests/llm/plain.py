"""Naive reference implementations of the operators, used to compute expected results."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

from xxhash import xxh64_intdigest

ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def identifiers(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(pii_type: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        luhn_sum = sum(
            d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
            for i, d in enumerate(reversed(digits))
        )
        if pii_type == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if pii_type == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return pii_type == "email" or 9 <= len(digits) <= 15

    return [
        (pii_type, *match.span())
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]


def word_statistics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    collapsed_tokens = [
        word
        for i, word in enumerate(tokens)
        if tokens[max(0, i - 2) : i] != [word, word]
    ]
    content_word_count = sum(any(map(str.isalnum, word)) for word in collapsed_tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        content_word_count,
    )


def compute_contamination(
    texts: list[str | None], items: list[tuple], ngram_size: int = 10
) -> list[tuple[int, int, list[str]]]:
    """Return each text's word count, contaminated word count and matching item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = terms(text)
        for start in range(max(len(tokens) - ngram_size, 0) + 1 if tokens else 0):
            ngram_index[tuple(tokens[start : start + ngram_size])].add(
                "" if item_id is None else str(item_id)
            )
    results, sizes = [], set(map(len, ngram_index))
    for tokens in map(terms, texts):
        matched_positions, item_ids = set(), set()
        for size in sizes:
            for start in range(len(tokens) - size + 1):
                if (ngram := tuple(tokens[start : start + size])) in ngram_index:
                    matched_positions.update(range(start, start + size))
                    item_ids |= ngram_index[ngram]
        results.append((len(tokens), len(matched_positions), sorted(item_ids)))
    return results


def fingerprint(text: str | None, shingle_size: int = 4) -> int:
    tokens = words((text or "").translate(ASCII_LOWERCASE_MAP))
    shingles = (
        [
            tokens[start : start + shingle_size]
            for start in range(max(len(tokens) - shingle_size, 0) + 1)
        ]
        if tokens
        else []
    )
    hashes = Counter(
        xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    votes = [
        sum(count for value, count in hashes.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(shingles))


def find_hamming_components(
    fingerprints: dict[int, int], radius: int
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using all-pairs Hamming distances."""
    components: dict[int, int] = {}
    for root in sorted(fingerprints):
        queue = [] if root in components else [components.setdefault(root, root)]
        for member in queue:
            neighbors = [
                other
                for other in fingerprints
                if ((fingerprints[other] ^ fingerprints[member]) % 2**64).bit_count()
                <= radius
            ]
            queue += [other for other in neighbors if other not in components]
            components |= dict.fromkeys(neighbors, root)
    return components


def conversations(turns: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Group ``(id, turn, role, text)`` rows into an ordered list of ``(role, text)`` pairs per conversation."""
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            turns_by_id[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(conv_turns)]
        for conv_id, conv_turns in turns_by_id.items()
    }


def prefix_trie(turns_by_id: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Build a prefix trie of the conversations and return one tuple per node.

    Each tuple holds the smallest member ID, depth, parent's smallest member ID, member count, child count,
    leaf count, code points saved by prefix sharing, and a digest of the IDs that end at the node.
    """
    nodes = []

    def visit(members: list[int], depth: int, parent: int | None) -> tuple[int, int]:
        children = defaultdict(list)
        for conv_id in members:
            children[
                (
                    turns_by_id[conv_id][depth]
                    if len(turns_by_id[conv_id]) > depth
                    else None
                )
            ].append(conv_id)
        terminal_digest = hashlib.sha256(
            ",".join(map(str, children.pop(None, []))).encode()
        ).hexdigest()
        child_stats = [
            visit(child_members, depth + 1, members[0])
            for child_members in children.values()
        ]
        leaf_count = sum(count for count, _ in child_stats) or 1
        saved_chars = sum(count for _, count in child_stats) + (
            depth and (len(members) - 1) * len(turns_by_id[members[0]][depth - 1][1])
        )
        nodes.append(
            (
                members[0],
                depth,
                parent,
                len(members),
                len(children),
                leaf_count,
                saved_chars,
                terminal_digest,
            )
        )
        return leaf_count, saved_chars

    if turns_by_id:
        visit(sorted(turns_by_id), 0, None)
    return nodes


def product_quantize(
    vectors: list[list[float]],
    num_subspaces: int,
    num_centroids: int,
    num_iterations: int,
    scale: int,
) -> tuple[list, list]:
    """Return each vector's code and squared error, and the codebooks, which are initialized from the first vectors."""
    subspace_dim = math.ceil(max(map(len, vectors)) / num_subspaces)
    int_vectors = [
        [math.floor(x * scale) for x in vector]
        + [0] * (num_subspaces * subspace_dim - len(vector))
        for vector in vectors
    ]
    assignments, codebooks = [], []
    for subspace in range(num_subspaces):
        points = [
            vector[subspace * subspace_dim : (subspace + 1) * subspace_dim]
            for vector in int_vectors
        ]
        codebook = points[:num_centroids]
        for iteration in range(num_iterations + 1):
            distances = (
                [
                    sum((a - b) ** 2 for a, b in zip(point, centroid))
                    for centroid in codebook
                ]
                for point in points
            )
            nearest = [(min(row), row.index(min(row))) for row in distances]
            for centroid_index in range(
                len(codebook) if iteration < num_iterations else 0
            ):
                if members := [
                    point
                    for point, (_, code) in zip(points, nearest)
                    if code == centroid_index
                ]:
                    codebook[centroid_index] = [
                        sum(components) // len(members) for components in zip(*members)
                    ]
        assignments.append(nearest)
        codebooks.append(codebook)
    return [
        (bytes(code for _, code in row), sum(error for error, _ in row))
        for row in zip(*assignments)
    ], codebooks


def best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=None
        )
        if best_load is None:
            loads.append(length)
        else:
            loads[loads.index(best_load)] += length
    return sorted(loads)


def min_sequence_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum number of sequences needed to pack ``lengths``, by exhaustive search."""
    states = {()}
    for length in lengths:
        states = {
            tuple(sorted((*loads[:i], load + length, *loads[i + 1 :])))
            for loads in states
            for i, load in enumerate((*loads, 0))
            if load + length <= capacity
        }
    return min(map(len, states))
