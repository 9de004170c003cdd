"""Bin training rows into blocks of one byte per feature, stored in the checkpoint folder and read by every pass.

*Examples* have a ``model`` index, a ``label``, an array of feature ``values``, and a ``watching`` flag that marks
validation rows for early stopping. They are read once into dictionary-encoded blocks, which store each feature's
distinct values and each row's index into them. Cut points and bins are then computed on the distinct values only.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, floor, lag, row_number, when
from pyspark.sql.pandas.types import from_arrow_schema

from ledgercast.models.packed_rows import PackedRows
from ledgercast.models.splits import FIXED_POINT_UNIT
from ledgercast.models.trees import as_matrix
from ledgercast.runtime.files import ScratchFolder
from ledgercast.runtime.scratch import SMALL_ROW_GROUPS, get_checkpoint_folder

# Leaves room for one more Arrow batch while a block's row indices still fit in two bytes.
ROWS_PER_BLOCK = 55_000
# Values are pre-aggregated into log-scale cells 0.4% wide. Below SMALLEST_SIZE, cell width stops shrinking.
CELLS_PER_E_FOLD, SMALLEST_SIZE = 256, 1 / 64
# Values within this relative tolerance may differ only by rounding error, so no cut is placed between them.
MIN_BIN_GAP = 1e-9

_HEADER_FIELDS = {"model": pa.int32(), "watching": pa.bool_(), "row_count": pa.int64()}
_BLOCK_ARROW_SCHEMA = pa.schema(
    _HEADER_FIELDS | dict.fromkeys(["bins", "labels", "scores"], pa.binary())
)
_ENCODED_ARROW_SCHEMA = pa.schema(
    _HEADER_FIELDS
    | {"label_units": pa.int64()}
    | dict.fromkeys(["labels", "codes", "ends", "values", "counts"], pa.binary())
)
BLOCK_SCHEMA = from_arrow_schema(_BLOCK_ARROW_SCHEMA)
_CELL_COUNTS_SCHEMA = (
    "model int, feature int, cell bigint, n bigint, low double, high double"
)

BinEdges = Sequence[np.ndarray]
"""The bin boundaries of each feature, in ascending order. Each boundary starts a new bin."""

_BlockChunk = tuple[tuple[int, bool], np.ndarray, np.ndarray]
"""A (model index, validation flag) key, with the feature matrix and labels for a chunk of its rows."""


class Block(NamedTuple):
    """A block of one model's rows: a matrix of bin indices, the labels, and the current ensemble scores."""

    model: int
    watching: bool
    bins: np.ndarray
    labels: np.ndarray
    scores: np.ndarray

    def take(self, indices: np.ndarray) -> Block:
        return self._replace(
            bins=self.bins.take(indices, axis=1),
            labels=self.labels[indices],
            scores=self.scores[indices],
        )

    def as_batch(self) -> pa.RecordBatch:
        """Serialize to a single-row batch, storing 0/1 labels as one byte each and a constant score only once."""
        labels = self.labels.astype(
            np.uint8 if ((self.labels == 0) | (self.labels == 1)).all() else np.float64
        )
        scores = (
            self.scores[:1] if (self.scores == self.scores[0]).all() else self.scores
        )
        fields = [
            self.model,
            self.watching,
            len(labels),
            self.bins.tobytes(),
            labels.tobytes(),
            scores.tobytes(),
        ]
        return pa.record_batch([[field] for field in fields], _BLOCK_ARROW_SCHEMA)


class StoredBlocks:
    """Blocks checkpointed to Parquet and optionally cached, so recovering from a lost executor takes only a re-read."""

    def __init__(self, blocks: DataFrame, cached: bool = True) -> None:
        spark = blocks.sparkSession
        self._folder = ScratchFolder(get_checkpoint_folder(spark))
        blocks.write.options(**SMALL_ROW_GROUPS).mode("append").parquet(
            self._folder.path
        )
        stored_df = spark.read.schema(blocks.schema).parquet(self._folder.path)
        self.partitions = stored_df.rdd.getNumPartitions()
        self.rows = stored_df.persist() if cached else stored_df

    def discard(self) -> None:
        self.rows.unpersist()
        self._folder.discard()


def encode_blocks(examples: DataFrame) -> DataFrame:
    """Dictionary-encode examples into blocks without a shuffle, each with its ``row_count`` and summed ``label_units``."""

    def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[_BlockChunk]:
        for batch in batches:
            keys = 2 * batch["model"].to_numpy() + batch["watching"].to_numpy(
                zero_copy_only=False
            )
            for key, sub_batch in _split_batch_by_key(batch, keys):
                matrix = as_matrix(sub_batch["values"], len(sub_batch["values"][0]))
                yield (key // 2, key % 2 == 1), matrix, sub_batch["label"].to_numpy()

    return _build_encoded_blocks(examples, iter_chunks)


def encode_packed_blocks(
    packed_rows: PackedRows, model_ids: Mapping[tuple, int], is_validation: Column
) -> DataFrame:
    """Encode packed rows like :func:`encode_blocks`. ``model_ids`` maps each group to include to its model index."""
    orders = packed_rows.orders
    layout = packed_rows.layout

    def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[_BlockChunk]:
        for batch in batches:
            validation_mask = batch["watching"].to_numpy(zero_copy_only=False)
            for group_rows in layout.spread(batch):
                matrix = (
                    group_rows.matrix
                    if layout.features
                    else np.zeros((1, len(group_rows.orders)))
                )
                model_id = model_ids.get(layout.groups[group_rows.place])
                for flag in (False, True):
                    if model_id is not None and len(
                        indices := np.flatnonzero(
                            validation_mask[group_rows.orders] == flag
                        )
                    ):
                        yield (model_id, flag), matrix.take(
                            indices, axis=1
                        ), group_rows.labels[indices]

    return _build_encoded_blocks(
        orders.withColumn("watching", is_validation).drop("order_id"), iter_chunks
    )


def _build_encoded_blocks(
    examples: DataFrame,
    iter_chunks: Callable[[Iterable[pa.RecordBatch]], Iterator[_BlockChunk]],
) -> DataFrame:
    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, matrix, labels in _coalesce_chunks(iter_chunks(batches)):
            encoded = [pa.array(values).dictionary_encode() for values in matrix]
            indices, values = [col.indices.to_numpy() for col in encoded], [
                col.dictionary.to_numpy() for col in encoded
            ]
            codes, end_offsets = np.array(
                indices, np.min_scalar_type(len(labels))
            ), np.cumsum(list(map(len, values)))
            counts = np.concatenate(list(map(np.bincount, indices))).astype(np.int32)
            label_units = int(
                pa.array(np.rint(labels / FIXED_POINT_UNIT))
                .cast(pa.int64())
                .to_numpy()
                .sum()
            )
            buffers = (
                array.tobytes()
                for array in (
                    labels,
                    codes,
                    end_offsets,
                    np.concatenate(values),
                    counts,
                )
            )
            yield pa.record_batch(
                [[field] for field in (*key, len(labels), label_units, *buffers)],
                _ENCODED_ARROW_SCHEMA,
            )

    return examples.mapInArrow(
        encode_partition, from_arrow_schema(_ENCODED_ARROW_SCHEMA)
    )


def count_cells(examples: DataFrame) -> DataFrame:
    """Return the value count ``n``, minimum ``low`` and maximum ``high`` per ``model``, ``feature`` and ``cell``.

    Accepts raw examples or encoded blocks. Each block is pre-aggregated map-side and emits one row per non-empty cell.
    """
    if "codes" not in examples.columns:
        examples = encode_blocks(
            examples.selectExpr("model", "values", "false AS watching", "0D AS label")
        )

    def count_block_cells(block: dict) -> pa.RecordBatch:
        stats = []
        value_counts = zip(
            _split_by_feature(block, "values", np.float64),
            _split_by_feature(block, "counts", np.int32),
        )
        for feature, (values, frequencies) in enumerate(value_counts):
            log_magnitudes = np.log1p(
                np.minimum(np.abs(values), np.finfo(float).max * SMALLEST_SIZE)
                / SMALLEST_SIZE
            )
            cells = np.floor(
                np.copysign(log_magnitudes, values) * CELLS_PER_E_FOLD
            ).astype(np.int64)
            offsets = cells - (min_cell := cells.min())
            counts = np.bincount(offsets, frequencies).astype(np.int64)
            non_empty, low, high = (
                np.flatnonzero(counts),
                np.full(len(counts), np.inf),
                np.full(len(counts), -np.inf),
            )
            np.minimum.at(low, offsets, values)
            np.maximum.at(high, offsets, values)
            keys = (
                np.full(len(non_empty), key, np.int32)
                for key in (block["model"], feature)
            )
            stats.append(
                [
                    *keys,
                    non_empty + min_cell,
                    counts[non_empty],
                    low[non_empty],
                    high[non_empty],
                ]
            )
        return pa.record_batch(
            list(map(np.concatenate, zip(*stats))),
            ["model", "feature", "cell", "n", "low", "high"],
        )

    def count_partition_cells(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(count_block_cells, _records(batches))

    return (
        examples.select("model", "ends", "values", "counts")
        .mapInArrow(count_partition_cells, _CELL_COUNTS_SCHEMA)
        .groupBy("model", "feature", "cell")
        .agg(expr("sum(n) AS n"), expr("min(low) AS low"), expr("max(high) AS high"))
    )


def cut_points(examples: DataFrame, bins: Column) -> dict[tuple[int, int], np.ndarray]:
    """Return the cut points that split the examples into at most ``bins`` bins, keyed by model and feature.

    Cuts weight row quantiles and the rank of non-empty cells equally, so neither a frequent value nor a long tail
    dominates. Each cut is the midpoint of two adjacent values, so it never equals an observed value.
    """
    feature_window = Window.partitionBy("model", "feature")
    ordered_window = feature_window.orderBy("cell")
    row_quantile = (F.sum("n").over(ordered_window) - F.col("n") / 2) / F.sum("n").over(
        feature_window
    )
    cell_rank = row_number().over(ordered_window)
    num_cells = count("*").over(feature_window)
    bin_index = when(num_cells <= bins, cell_rank).otherwise(
        floor(bins * (row_quantile + (cell_rank - 0.5) / num_cells) / 2)
    )
    cuts_df = (
        count_cells(examples)
        .withColumn("bin", bin_index)
        .withColumns(
            {
                "bin_before": lag("bin").over(ordered_window),
                "below": lag("high").over(ordered_window),
            }
        )
        .where(
            f"bin > bin_before AND low - below > {MIN_BIN_GAP!r}D * greatest(abs(low), 1D)"
        )
        .groupBy("model", "feature")
        .agg(expr("sort_array(collect_list(below / 2 + low / 2))"))
    )
    return {
        (model_id, feature): np.array(cuts)
        for model_id, feature, cuts in cuts_df.collect()
    }


def build_binned_blocks(
    encoded_df: DataFrame,
    cuts: Mapping[int, BinEdges],
    base_scores: Mapping[int, float],
) -> DataFrame:
    """Convert encoded blocks to blocks of bin indices, coalescing small blocks."""

    def bin_block(block: dict) -> _BlockChunk:
        labels = np.frombuffer(block["labels"], np.float64)
        codes = np.frombuffer(block["codes"], np.min_scalar_type(len(labels))).reshape(
            -1, len(labels)
        )
        features = zip(
            cuts[block["model"]],
            _split_by_feature(block, "values", np.float64),
            codes,
            strict=True,
        )
        bins = [
            edges.searchsorted(values, "right").astype(np.uint8).take(indices)
            for edges, values, indices in features
        ]
        return (block["model"], block["watching"]), np.stack(bins), labels

    def bin_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (model_id, is_validation), bins, labels in _coalesce_chunks(
            map(bin_block, _records(batches))
        ):
            yield Block(
                model_id,
                is_validation,
                bins,
                labels,
                np.full(len(labels), base_scores[model_id]),
            ).as_batch()

    return encoded_df.drop("counts").mapInArrow(bin_partition, BLOCK_SCHEMA)


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for block in _records(batches):
        row_count = block["row_count"]
        labels = np.frombuffer(
            block["labels"],
            np.uint8 if len(block["labels"]) == row_count else np.float64,
        )
        scores = np.broadcast_to(np.frombuffer(block["scores"], np.float64), row_count)
        bins = np.frombuffer(block["bins"], np.uint8).reshape(-1, row_count)
        yield Block(
            block["model"],
            block["watching"],
            bins,
            np.require(labels, requirements="A"),
            scores,
        )


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict keyed by column name. Binary values are returned as zero-copy buffers."""
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            values = (
                (
                    scalar.as_buffer()
                    if isinstance(scalar, pa.BinaryScalar)
                    else scalar.as_py()
                )
                for scalar in row
            )
            yield dict(zip(batch.schema.names, values, strict=True))


def _split_by_feature(block: dict, column: str, dtype: type) -> list[np.ndarray]:
    return np.split(
        np.frombuffer(block[column], dtype), np.frombuffer(block["ends"], np.int64)[:-1]
    )


def _coalesce_chunks(chunks: Iterable[_BlockChunk]) -> Iterator[_BlockChunk]:
    """Buffer chunks by key and yield them concatenated once they reach ``ROWS_PER_BLOCK`` rows or the input ends."""
    buffers, row_counts = defaultdict(list), Counter()

    def flush(key: tuple[int, bool]) -> _BlockChunk:
        del row_counts[key]
        return key, *(
            np.concatenate(arrays, axis=-1)
            for arrays in zip(*buffers.pop(key), strict=True)
        )

    for key, matrix, labels in chunks:
        buffers[key].append((matrix, labels))
        row_counts[key] += len(labels)
        if row_counts[key] >= ROWS_PER_BLOCK:
            yield flush(key)
    yield from map(flush, list(buffers))


def _split_batch_by_key(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for key in np.flatnonzero(np.bincount(keys)).tolist():
        yield key, batch.take(np.flatnonzero(keys == key))
