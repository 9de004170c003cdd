"""A positional inverted index of a corpus, stored as a table.

The index is partitioned by document: a *segment* holds a few megabytes of whole documents and numbers
their words consecutively. This bounds the size of a posting list regardless of term frequency, and keeps
all posting lists needed for a match in the same segment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from ledgercast.functions.keys import quoted
from ledgercast.llm.arrays import RaggedArray, factorize_rows, lengths_to_offsets
from ledgercast.llm.tasks import split_batches, map_batches, sanitize_text
from ledgercast.llm.words import between, lower_ascii, split_words
from ledgercast.runtime.scratch import materialize

SEGMENT_BYTES = 8 << 20
# Term separators after lowercasing A-Z: every non-alphanumeric ASCII character.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class PositionalIndex:
    """An index with one row per segment and ``term``, whose positions are delta-encoded as 32-bit ``gaps``.

    Each segment also has one row with a null term, which lists its documents' ``ids`` and ``lengths``.
    """

    table: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PositionalIndex:
        """Index every word in ``docs`` without a shuffle, writing to a new directory ``path`` or to scratch storage."""
        texts_df = docs.select(
            col(quoted(id_col)).alias("id"), sanitize_text(text_col).alias("text")
        )
        schema = StructType.fromDDL(
            "segment long, term string, gaps binary, lengths array<int>"
        )
        schema.add("ids", ArrayType(texts_df.schema["id"].dataType))
        arrow_schema = to_arrow_schema(schema)

        def index_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment = TaskContext.get().partitionId() << 32
            for segment, batch in enumerate(
                split_batches(batches, "text", segment_bytes), first_segment
            ):
                yield from _build_postings(segment, batch, arrow_schema)

        postings_df = map_batches(texts_df, index_partition, schema)
        if path is None:
            return cls(materialize(postings_df))
        postings_df.write.parquet(path, compression="zstd")
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return each indexed document's ``segment``, ``slot`` within that segment, ``id`` and ``n_words``."""
        return (
            self.table.where("term IS NULL")
            .selectExpr(
                "segment", "posexplode(arrays_zip(ids, lengths)) AS (slot, document)"
            )
            .selectExpr(
                "segment",
                "slot",
                "document.ids AS id",
                "CAST(document.lengths AS BIGINT) AS n_words",
            )
        )


def decode_positions(gaps: pa.Array) -> RaggedArray:
    """Decode each delta-encoded posting list into ascending positions."""
    encoded = RaggedArray.of_bytes(gaps)
    lengths = encoded.lengths // 4
    prefix_sums = lengths_to_offsets(encoded.values.view("<u4"))
    return RaggedArray.of_lengths(
        prefix_sums[1:] - np.repeat(prefix_sums[encoded.offsets[:-1] // 4], lengths),
        lengths,
    )


def _factorize_terms(batch: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, the term id of each word, and the word offsets of each text."""
    texts = lower_ascii(RaggedArray.of_bytes(batch))
    content = texts.values
    words, doc_offsets = split_words(
        texts,
        between(content, "a", "z") | between(content, "0", "9") | (content > 0x7F),
    )
    return *factorize_rows(words), doc_offsets


def _build_postings(
    segment: int, batch: pa.RecordBatch, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    terms, term_ids, doc_offsets = _factorize_terms(batch["text"])
    sorted_keys = np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
    positions = sorted_keys.astype("<u4")
    offsets = lengths_to_offsets(np.bincount(term_ids, minlength=len(terms)))
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]

    def make_batch(n_rows: int, **columns: pa.Array) -> pa.RecordBatch:
        columns["segment"] = pa.array(np.full(n_rows, segment))
        arrays = [
            columns[name].cast(dtype) if name in columns else pa.nulls(n_rows, dtype)
            for name, dtype in fields
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=schema)

    fields = list(zip(schema.names, schema.types, strict=True))
    yield make_batch(
        len(terms),
        term=pc.ascii_rtrim(terms.view(pa.string()), " "),
        gaps=RaggedArray(gaps, offsets).as_binary(),
    )
    yield make_batch(
        1,
        lengths=pa.array([np.diff(doc_offsets)]),
        ids=pa.ListArray.from_arrays([0, len(batch)], batch["id"]),
    )
