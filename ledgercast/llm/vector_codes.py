"""Product quantization in exact integer arithmetic, compressing each vector to one small code per subvector.

Nearest-centroid search uses LAESA (Micó, Oncina and Vidal, 1994). Each subvector's distances to a few fixed pivots
are precomputed and stored with it. By the triangle inequality, the difference between a subvector's and a centroid's
distances to any pivot is a lower bound on the distance between them. Centroids are evaluated in ascending order of
that bound, until it exceeds the best distance found.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, asc_nulls_last, col, expr, lit, struct

from ledgercast.functions.keys import quoted
from ledgercast.llm.arrays import RaggedArray
from ledgercast.llm.tasks import split_batches, map_batches, map_texts
from ledgercast.operators.joins import salted_join
from ledgercast.runtime.scratch import materialize

# Pivot distances are float32. Lower bounds are relaxed by this fraction of them, well above the rounding error.
ROUNDING_TOLERANCE = 2.0**-20
# Approximate number of lower bounds (one per subvector and centroid) that a task holds in memory at once.
BOUNDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class QuantizationSettings:
    """Product quantization parameters.

    Each component x is quantized to ``floor(scale * x)``. ``pivots`` affects only the number of distance evaluations.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096
    pivots: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.parts, self.scale, self.pivots) < 1
            or self.rounds < 0
            or not 1 <= self.entries <= 256
        ):
            raise ValueError(
                "Codes need a part, a pivot, a positive scale, and 1 to 256 entries"
            )


@dataclass(frozen=True)
class Codebooks:
    """The centroids (``entries``) and ``pivots`` of each subspace, stored as rows of quantized components."""

    entries: np.ndarray
    pivots: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Return the SHA-256 digest of all centroid components, serialized in order as comma-separated decimals."""
        return sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct the approximate vector from its code."""
        return (
            self.entries[np.arange(len(self.entries)), list(code)].ravel() / self.scale
        )

    def nearest(
        self, subvectors: np.ndarray, pivot_dists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nearest centroid's index, its squared distance, and the number of centroids evaluated.

        Each array is indexed by vector and subspace. Ties go to the lowest centroid index.
        """
        (n_subspaces, n_centroids, sub_dim), shape = (
            self.entries.shape,
            subvectors.shape[:2],
        )
        centroid_pivot_dists = _pivot_distances(
            self.entries.transpose(1, 0, 2), self.pivots
        ).transpose(2, 1, 0)
        lower_bounds = np.zeros((*shape, n_centroids), np.float32)
        for pivot, distances in enumerate(centroid_pivot_dists):
            np.maximum(
                lower_bounds,
                np.abs(pivot_dists[:, :, pivot, None] - distances),
                out=lower_bounds,
            )
        lower_bounds -= ROUNDING_TOLERANCE * (
            pivot_dists.max(axis=2, keepdims=True) + centroid_pivot_dists.max()
        )
        lower_bounds = lower_bounds.reshape(-1, n_centroids)
        subvectors = subvectors.reshape(-1, sub_dim)
        centroids = self.entries.reshape(-1, sub_dim)

        order = lower_bounds.argsort(axis=1)
        active = np.arange(len(subvectors))
        best_idx = np.zeros(len(subvectors), np.int64)
        error = np.full(len(subvectors), np.iinfo(np.int64).max)
        n_evaluated = np.zeros(len(subvectors), np.int64)
        for rank in range(n_centroids):
            candidate = order[active, rank]
            unpruned = np.flatnonzero(
                lower_bounds[active, candidate] <= np.sqrt(error[active])
            )
            active = active[unpruned]
            candidate = candidate[unpruned]
            diffs = subvectors.take(active, axis=0) - centroids.take(
                active % n_subspaces * n_centroids + candidate, axis=0
            )
            sq_dist = np.einsum("ij,ij->i", diffs, diffs)
            best_sq_dist = error[active]
            improved = np.flatnonzero(
                (sq_dist < best_sq_dist)
                | ((sq_dist == best_sq_dist) & (candidate < best_idx[active]))
            )
            best_idx[active[improved]], error[active[improved]] = (
                candidate[improved],
                sq_dist[improved],
            )
            n_evaluated[active] += 1
        return best_idx.reshape(shape), error.reshape(shape), n_evaluated.reshape(shape)


class CompressedVectors(NamedTuple):
    """The encoded vectors and their codebooks.

    ``codes`` has the id and ``keep`` columns, a ``code`` of one byte per subvector, its squared ``error``, and
    ``n_evaluated``.
    """

    codes: DataFrame
    codebooks: Codebooks


def compress_vectors(
    vectors: DataFrame,
    settings: QuantizationSettings = QuantizationSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    keep: Sequence[str] = (),
) -> CompressedVectors:
    """Fit a k-means codebook per subspace on all vectors, and encode each vector as its nearest centroid indices.

    Centroids are initialized from the vectors with the smallest ids (nulls last, ties broken by vector). Each
    iteration updates every centroid to the floored mean of its assigned subvectors; centroids of empty clusters are
    unchanged. Distance ties go to the lower centroid index.

    Null vectors and vectors with a null or non-finite component are dropped. Empty or short vectors are zero-padded
    to the maximum length, rounded up to a multiple of ``settings.parts``. Duplicate rows count towards the fit and
    are preserved. A result column replaces any ``keep`` column with the same name. With fewer vectors than
    ``settings.entries`` the codebooks are smaller, and empty input gives empty output. Raises ``ValueError`` if
    squared distances would overflow.

    Vectors are never shuffled: each iteration scans them once and shuffles only partial sums.
    """
    keep_cols = [
        name
        for name in dict.fromkeys([id_col, *keep])
        if name.lower() not in ("code", "error", "n_evaluated")
    ]
    vector = col(quoted(vector_col)).cast("array<double>").alias("vector")
    input_df = vectors.select(
        struct(*map(quoted, keep_cols)).alias("kept"),
        col(quoted(id_col)).alias("id"),
        vector,
    )
    # A null component makes arrays_overlap return null, so those rows are filtered out too.
    valid_df = input_df.where(
        ~arrays_overlap("vector", lit([math.nan, math.inf, -math.inf]))
    )
    codebooks = _init_codebooks(valid_df, settings)
    subvectors_df = materialize(_with_pivot_distances(valid_df, codebooks))
    for _ in range(settings.rounds if codebooks.entries.size else 0):
        updated = _update_centroids(subvectors_df, codebooks)
        if np.array_equal(updated.entries, codebooks.entries):
            break
        codebooks = updated

    def encode(subvectors: pa.Array, pivot_dists: pa.Array) -> list:
        best_idx, error, n_evaluated = codebooks.nearest(
            *_deserialize_rows(subvectors, pivot_dists, codebooks)
        )
        return [
            _serialize_rows(best_idx.astype(np.uint8)),
            error.sum(axis=1),
            n_evaluated.sum(axis=1),
        ]

    input_cols = [col("parts"), col("to_pivots")]
    result_ddl = "code binary, error long, n_evaluated int"
    codes_df = materialize(
        map_texts(
            subvectors_df,
            encode,
            input_cols,
            result_ddl,
            ["kept"],
            _batch_bytes(codebooks),
        )
    )
    return CompressedVectors(
        codes_df.select("kept.*", "code", "error", "n_evaluated"), codebooks
    )


def with_label_errors(codes_df: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over all rows with the same label. Null labels form one group."""
    keyed_df = codes_df.withColumn("_label", struct(quoted(label_col)))
    totals_df = materialize(
        keyed_df.groupBy("_label").agg(F.sum("error").alias("label_error"))
    )
    return salted_join(
        keyed_df.drop("label_error"),
        totals_df,
        ["_label"],
        spread_by=codes_df.columns[0],
    ).drop("_label")


def _init_codebooks(valid_df: DataFrame, settings: QuantizationSettings) -> Codebooks:
    stats_df = valid_df.selectExpr(
        "max(size(vector))", "max(greatest(array_max(vector), -array_min(vector)))"
    )
    max_dim, max_abs = stats_df.first()
    sub_dim = math.ceil((max_dim or 1) / settings.parts)
    if (
        2 * ((max_abs or 0) * settings.scale + 1) * math.sqrt(sub_dim * settings.parts)
        >= 2**31.5
    ):
        raise ValueError(
            f"A component of {max_abs} is too large for exact distances at a scale of {settings.scale}"
        )
    seed_table = (
        valid_df.orderBy(asc_nulls_last("id"), "vector")
        .limit(settings.entries)
        .select("vector")
        .toArrow()
    )
    seeds = _quantize(
        seed_table["vector"].combine_chunks(), settings.parts, sub_dim, settings.scale
    ).transpose(1, 0, 2)
    return Codebooks(
        seeds.copy(),
        np.stack([_choose_pivots(sub_seeds, settings.pivots) for sub_seeds in seeds]),
        settings.scale,
    )


def _choose_pivots(seeds: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots from the seeds by farthest-first traversal, then scale them away from the mean.

    A pivot near the center is roughly equidistant from all points, so it would give weak lower bounds.
    """
    if not len(seeds):
        return np.zeros((n_pivots, seeds.shape[1]))
    center = seeds.mean(axis=0)
    min_dists = np.linalg.norm(seeds - center, axis=1)
    pivots = []
    for _ in range(n_pivots):
        pivots.append(seeds[min_dists.argmax()])
        min_dists = np.minimum(min_dists, np.linalg.norm(seeds - pivots[-1], axis=1))
    return center + 8 * (np.array(pivots) - center)


def _with_pivot_distances(valid_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    n_subspaces, _, sub_dim = codebooks.entries.shape

    def prepare_batch(vectors: pa.Array) -> list:
        subvectors = _quantize(vectors, n_subspaces, sub_dim, codebooks.scale)
        return [
            _serialize_rows(subvectors.astype("<i4")),
            _serialize_rows(_pivot_distances(subvectors, codebooks.pivots)),
        ]

    return map_texts(
        valid_df,
        prepare_batch,
        [col("vector")],
        "parts binary, to_pivots binary",
        ["kept"],
        1 << 18,
    )


def _update_centroids(subvectors_df: DataFrame, codebooks: Codebooks) -> Codebooks:
    n_subspaces, n_centroids, sub_dim = codebooks.entries.shape

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_subspaces * n_centroids, sub_dim), np.int64)
        counts = np.zeros(n_subspaces * n_centroids, np.int64)
        for batch in split_batches(batches, "parts", _batch_bytes(codebooks)):
            subvectors, pivot_dists = _deserialize_rows(*batch.columns, codebooks)
            cluster_ids = (
                codebooks.nearest(subvectors, pivot_dists)[0]
                + np.arange(n_subspaces) * n_centroids
            ).ravel()
            counts += np.bincount(cluster_ids, minlength=len(counts))
            for dim, components in enumerate(subvectors.reshape(-1, sub_dim).T):
                sums[:, dim] += np.bincount(
                    cluster_ids, components, len(counts)
                ).astype(np.int64)
        yield pa.record_batch(
            {
                "cell": np.arange(sums.size),
                "total": sums.ravel(),
                "n": np.repeat(counts, sub_dim),
            }
        )

    partial_sums_df = map_batches(
        subvectors_df.select("parts", "to_pivots"),
        compute_partial_sums,
        "cell long, total long, n long",
    ).where("n > 0")
    totals_df = partial_sums_df.groupBy("cell").agg(
        expr("sum(CAST(total AS DECIMAL(28)))"), F.sum("n")
    )
    centroids = codebooks.entries.copy()
    for flat_idx, total, count in totals_df.collect():
        centroids.flat[flat_idx] = int(total) // count
    return replace(codebooks, entries=centroids)


def _quantize(
    vectors: pa.Array, n_subspaces: int, sub_dim: int, scale: int
) -> np.ndarray:
    components = np.zeros((len(vectors), n_subspaces * sub_dim), np.int64)
    has_value = (
        np.arange(n_subspaces * sub_dim) < vectors.value_lengths().to_numpy()[:, None]
    )
    components[has_value] = np.floor(vectors.flatten().to_numpy() * scale)
    return components.reshape(len(vectors), n_subspaces, sub_dim)


def _pivot_distances(subvectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distances to the pivots, indexed by vector, subspace and pivot."""
    diffs = subvectors[:, :, None, :] - pivots
    return np.sqrt(np.einsum("ijkl,ijkl->ijk", diffs, diffs)).astype("<f4")


def _batch_bytes(codebooks: Codebooks) -> int:
    _, n_centroids, sub_dim = codebooks.entries.shape
    return min(4 << 20, 4 * sub_dim * BOUNDS_PER_BATCH // max(n_centroids, 1))


def _serialize_rows(rows: np.ndarray) -> pa.Array:
    return RaggedArray(
        rows.ravel(), np.arange(len(rows) + 1) * math.prod(rows.shape[1:])
    ).as_binary()


def _deserialize_rows(
    subvectors: pa.Array, pivot_dists: pa.Array, codebooks: Codebooks
) -> tuple[np.ndarray, np.ndarray]:
    shape = (len(subvectors), len(codebooks.entries), -1)
    components = RaggedArray.of_bytes(subvectors).values.view("<i4")
    distances = RaggedArray.of_bytes(pivot_dists).values.view("<f4")
    return components.reshape(shape), distances.reshape(shape)
