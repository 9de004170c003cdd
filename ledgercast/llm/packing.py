"""Bin-pack tokenized documents into as few training sequences as possible, splitting only those that exceed capacity.

The packing plan is computed once for the whole corpus from a histogram of piece lengths. The n-th piece of each
length is then assigned to the plan's n-th slot for that length, so each task only needs its own pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when, xxhash64
from pyspark.sql.types import StructType

from ledgercast.functions.keys import quoted
from ledgercast.llm.arrays import RaggedArray, ranges
from ledgercast.llm.byte_bpe import LibraryTokenizer
from ledgercast.llm.packing_plan import PackingPattern, plan_sequences
from ledgercast.llm.positions import row_number_within_group
from ledgercast.llm.tasks import BATCH_BYTES, split_batches, map_batches, sanitize_text
from ledgercast.operators.joins import broadcast_if_small
from ledgercast.runtime.scratch import materialize

SEQUENCE_LENGTH = 2_048

_RESULT_COLUMNS = ("sequence_id", "offset", "by_reduction")
_SLOTS_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in (
            "length",
            "before",
            "places",
            "per_sequence",
            "first_sequence",
            "first_offset",
        )
    }
).append(pa.field("by_reduction", pa.bool_()))


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and split documents into rows of ``doc_id``, 0-based ``piece``, ``start``, ``length`` and ``token_bytes``.

    Each document is encoded as its token ids followed by ``eos_token_id``, stored as little-endian 32-bit integers.
    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the rest are full.
    Null or empty text yields just the EOS token, and texts are never truncated. Every row is treated as a document,
    including duplicates and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        col(quoted(id_col)).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        LibraryTokenizer(tokenizer_path)
    )
    piece_fields = StructType.fromDDL(
        "piece int, start long, length long, token_bytes binary"
    )
    schema = StructType([texts.schema["doc_id"], *piece_fields])

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BATCH_BYTES):
            token_ids = tokenizer.value.encode(batch["text"]).ended_with(eos_token_id)
            n_splits, remainder = np.divmod(token_ids.lengths - 1, capacity)
            doc_index = np.repeat(np.arange(len(token_ids)), n_splits + 1)
            piece_index = ranges(np.zeros_like(n_splits), n_splits + 1)
            lengths = np.where(piece_index == 0, remainder[doc_index] + 1, capacity)
            starts = np.maximum(
                0, remainder[doc_index] + 1 + (piece_index - 1) * capacity
            )
            token_bytes = RaggedArray.of_lengths(
                token_ids.values.astype("<u4"), lengths
            ).as_binary()
            columns = [
                batch["doc_id"].take(doc_index),
                piece_index.astype(np.int32),
                starts,
                lengths,
                token_bytes,
            ]
            yield pa.record_batch(columns, schema.names)

    return map_batches(texts, chunk_batches, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, length_col: str = "length"
) -> DataFrame:
    """Add each row's 0-based ``sequence_id``, its ``offset`` in that sequence, and whether it was placed ``by_reduction``.

    Pieces within a sequence are contiguous. Pieces of equal length are ordered by row hash, so the result does not
    depend on input order or partitioning. Duplicate rows each get their own slot. Rows whose length is null,
    non-positive or greater than ``capacity`` get nulls in the result columns. Existing columns with the same names
    are replaced, and empty input produces empty output. The rows are shuffled once.
    """
    payload = struct(
        *(
            quoted(name)
            for name in pieces.columns
            if name.lower() not in _RESULT_COLUMNS
        )
    )
    length = col(quoted(length_col)).cast("long")
    packable_length = when(length.between(1, capacity), length).otherwise(0)
    df = materialize(
        pieces.select(payload.alias("kept"), packable_length.alias("length"))
    )
    length_counts = np.zeros(capacity + 1, np.int64)
    for piece_length, count in (
        df.where("length > 0").groupBy("length").count().collect()
    ):
        length_counts[piece_length] = count
    slots = broadcast_if_small(
        pieces.sparkSession.createDataFrame(
            _build_slot_table(plan_sequences(length_counts))
        )
    )
    numbered = row_number_within_group(
        df.withColumn("draw", xxhash64("kept")), "length", ["draw"], ["kept"]
    )
    join_condition = expr(
        "size = length AND position > before AND position <= before + places"
    )
    return (
        numbered.withColumnRenamed("length", "size")
        .join(slots, join_condition, "left")
        .selectExpr(
            "kept.*",
            "first_sequence + (position - before - 1) DIV per_sequence AS sequence_id",
            "first_offset + (position - before - 1) % per_sequence * size AS offset",
            "by_reduction",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``token_bytes``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, length, token_bytes))) AS pieces"
    )
    grouped = (
        packed.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    concat_sql = "aggregate(pieces.token_bytes, X'', (so_far, piece) -> concat(so_far, piece)) AS token_bytes"
    return grouped.selectExpr(
        "sequence_id",
        concat_sql,
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per (pattern, length), with its slot count (``places``) and that of earlier patterns (``before``)."""
    rows, slots_by_length, first_sequence = [], {}, 0
    for contents, n_sequences, by_reduction in patterns:
        offset = 0
        for length, per_sequence in contents:
            slots_before = slots_by_length.get(length, 0)
            rows.append(
                (
                    length,
                    slots_before,
                    per_sequence * n_sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                    by_reduction,
                )
            )
            slots_by_length[length], offset = (
                slots_before + per_sequence * n_sequences,
                offset + per_sequence * length,
            )
        first_sequence += n_sequences
    return pa.Table.from_pylist(
        [dict(zip(_SLOTS_SCHEMA.names, row, strict=True)) for row in rows],
        _SLOTS_SCHEMA,
    )
