"""Read and write a tokenized corpus as entropy-coded binary blocks, sorted by document id.

A dataset is a directory of three Parquet tables. ``frequencies`` is the frequency table, computed over the whole
corpus. ``blocks`` has one row per block of whole documents: the encoded ``stream``, its ``checkpoints``, its corpus
offset ``first_token``, the document ``ids`` and ``lengths``, and a ``header_hash`` checksum that excludes the
stream. Its ``shard`` partitions, and the rows within each, are in corpus order. ``totals`` holds the total token
count; it is written last and serves as the commit marker.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from ledgercast.functions.keys import quoted
from ledgercast.llm.arrays import RaggedArray, lengths_to_offsets
from ledgercast.llm.byte_bpe import LibraryTokenizer
from ledgercast.llm.rans import Checkpoint, CorruptBlockError, FrequencyTable
from ledgercast.llm.tasks import split_batches, map_batches, sanitize_text
from ledgercast.runtime.scratch import SMALL_ROW_GROUPS, materialize

# Target block size, in bytes of input text.
BLOCK_BYTES = 2 << 20

_STAGED_SCHEMA = "shard int, token long, n_tokens long, lengths array<int>, packed binary, counts map<int, int>"
_BLOCK_SCHEMA = """shard int, first_token long, n_tokens long, lengths array<int>, stream binary,
    checkpoints array<struct<token: int, n_tokens: int, word: int, states: binary, crc32: long>>"""
_HEADER_HASH_SQL = "xxhash64(first_token, n_tokens, ids, lengths, checkpoints)"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the tokens to a new directory in ascending document id order.

    A null or empty text produces only the EOS token. Null ids sort first. Rows with duplicate ids are all written,
    ordered deterministically by text hash. A text larger than ``block_bytes`` gets its own oversized block. Other
    columns are ignored, and empty input produces an empty dataset. The texts are shuffled once and
    tokenized once.
    """
    spark = docs.sparkSession
    tokenizer = LibraryTokenizer(tokenizer_path)
    texts_df = docs.select(
        col(quoted(id_col)).alias("id"), sanitize_text(text_col).alias("text")
    )
    # Salt with the input partition id so that identical rows do not skew one shard. Their order does not matter.
    texts_df = texts_df.withColumns(
        {"tie": xxhash64("text"), "origin": spark_partition_id()}
    )
    sorted_df = (
        texts_df.repartitionByRange("id", "tie", "origin")
        .sortWithinPartitions("id", "tie")
        .select("id", "text")
    )
    staged_df = materialize(
        _tokenize(
            sorted_df, spark.sparkContext.broadcast(tokenizer), eos_id, block_bytes
        )
    )

    token_counts = (
        staged_df.selectExpr("explode(counts) AS (id, n)")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(max(tokenizer.size, eos_id + 1), np.int64)
    counts[token_counts["id"].to_numpy()] = token_counts["n"].to_numpy()
    freq_table = FrequencyTable.from_counts(counts)
    shard_sizes = sorted(staged_df.groupBy("shard").sum("n_tokens").collect())
    shard_offsets = dict(
        zip(
            (shard for shard, _ in shard_sizes),
            lengths_to_offsets([size for _, size in shard_sizes]).tolist(),
        )
    )

    blocks_df = _encode_blocks(
        staged_df.drop("counts"),
        spark.sparkContext.broadcast((freq_table, shard_offsets)),
    )
    checksummed_df = blocks_df.withColumn(
        "header_hash", expr(_HEADER_HASH_SQL)
    ).sortWithinPartitions("shard", "first_token")
    writer = checksummed_df.write.options(**SMALL_ROW_GROUPS, compression="none")
    # Skip partitioning for empty input: a partitioned write would leave no file to infer the schema from.
    writer.partitionBy(["shard"] if shard_sizes else []).parquet(f"{path}/blocks")
    frequencies = pa.table(
        {
            "id": np.arange(len(counts)),
            "frequency": freq_table.frequencies.view(np.int64),
        }
    )
    spark.createDataFrame(frequencies).coalesce(1).write.parquet(f"{path}/frequencies")
    spark.range(1, numPartitions=1).selectExpr(
        f"{counts.sum()}L AS n_tokens"
    ).write.parquet(f"{path}/totals")


def read_token_files(
    spark: SparkSession, path: str, id_col: str = "doc_id", tokens: range | None = None
) -> DataFrame:
    """Return each document's id, corpus offset ``start``, ``n_tokens`` and ``token_bytes`` (little-endian 32-bit ids).

    If ``tokens`` is given, only documents that overlap that token range are returned, and only the segments that
    contain them are decoded. Raises ``CorruptBlockError`` if a block is missing, duplicated or corrupt.
    """
    frequencies = spark.read.parquet(f"{path}/frequencies").toArrow().sort_by("id")
    freq_table_bc = spark.sparkContext.broadcast(
        FrequencyTable(frequencies["frequency"].to_numpy())
    )
    blocks_df = spark.read.parquet(f"{path}/blocks")
    total_tokens = spark.read.parquet(f"{path}/totals").first().n_tokens
    token_range = (
        range(total_tokens)
        if tokens is None
        else range(max(tokens.start, 0), min(tokens.stop, total_tokens))
    )
    if tokens is not None:
        blocks_df = blocks_df.where(
            f"first_token < {tokens.stop} AND first_token + n_tokens > {tokens.start}"
        )
    _validate_block_coverage(blocks_df, token_range)
    blocks_df = blocks_df.withColumn(
        "intact", expr(f"header_hash <=> {_HEADER_HASH_SQL}")
    )
    schema = StructType().add(id_col, blocks_df.schema["ids"].dataType.elementType)
    schema = StructType(
        [*schema, *StructType.fromDDL("start long, n_tokens long, token_bytes binary")]
    )

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            yield pa.RecordBatch.from_arrays(
                _decode_block(block, freq_table_bc.value, tokens), schema.names
            )

    return map_batches(blocks_df, decode_partition, schema)


def _validate_block_coverage(blocks_df: DataFrame, token_range: range) -> None:
    """Check that the blocks cover ``token_range`` without gaps or overlaps.

    Contiguous blocks share their boundaries, so XORing the boundary hashes cancels all but the outer two.
    """
    start, stop, is_contiguous = (
        blocks_df.selectExpr("first_token AS start", "first_token + n_tokens AS stop")
        .selectExpr(
            "coalesce(min(start), 0)",
            "coalesce(max(stop), 0)",
            """sum(stop - start) = max(stop) - min(start)
               AND bit_xor(xxhash64(start) ^ xxhash64(stop)) = xxhash64(min(start)) ^ xxhash64(max(stop))""",
        )
        .first()
    )
    if token_range and not (
        is_contiguous and start <= token_range.start and stop >= token_range.stop
    ):
        raise CorruptBlockError(
            f"The blocks do not hold each of the tokens {token_range.start} to {token_range.stop} once"
        )


def _schema_with_ids(ddl: str, id_type: DataType) -> StructType:
    return StructType.fromDDL(ddl).add("ids", ArrayType(id_type))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for row_idx in range(len(batch)):
            yield {name: batch[name][row_idx] for name in batch.schema.names}


def _single_row_batch(layout: pa.Schema, **values) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values], layout)


def _tokenize(
    sorted_df: DataFrame, tokenizer_bc: Broadcast, eos_id: int, block_bytes: int
) -> DataFrame:
    """Tokenize texts into lightly compressed blocks with token counts, staged until the frequency table is built."""
    schema = _schema_with_ids(_STAGED_SCHEMA, sorted_df.schema["id"].dataType)
    arrow_schema = to_arrow_schema(schema)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in split_batches(batches, "text", block_bytes):
            token_ids = tokenizer_bc.value.encode(batch["text"]).ended_with(eos_id)
            counts = np.bincount(token_ids.values)
            distinct_ids = np.flatnonzero(counts)
            yield _single_row_batch(
                arrow_schema,
                shard=TaskContext.get().partitionId(),
                token=token_offset,
                n_tokens=len(token_ids.values),
                lengths=token_ids.lengths.tolist(),
                packed=zstandard.compress(
                    token_ids.values.astype("<u4")
                    .view(np.uint8)
                    .reshape(-1, 4)
                    .T.tobytes(),
                    1,
                ),
                counts=list(
                    zip(
                        distinct_ids.tolist(),
                        counts[distinct_ids].tolist(),
                        strict=True,
                    )
                ),
                ids=batch["id"].to_pylist(),
            )
            token_offset += len(token_ids.values)

    return map_batches(sorted_df, tokenize_partition, schema)


def _encode_blocks(staged_df: DataFrame, table_and_offsets_bc: Broadcast) -> DataFrame:
    schema = _schema_with_ids(
        _BLOCK_SCHEMA, staged_df.schema["ids"].dataType.elementType
    )
    arrow_schema = to_arrow_schema(schema)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freq_table, shard_offsets = table_and_offsets_bc.value
        for row in _iter_rows(batches):
            block = {name: value.as_py() for name, value in row.items()}
            byte_planes = np.frombuffer(
                zstandard.decompress(block["packed"]), np.uint8
            ).reshape(4, -1)
            stream, checkpoints = freq_table.encode(
                reduce(
                    lambda high, low: high << 8 | low,
                    byte_planes[::-1].astype(np.int32),
                )
            )
            first_token = shard_offsets[block["shard"]] + block["token"]
            yield _single_row_batch(
                arrow_schema,
                **block,
                first_token=first_token,
                stream=stream,
                checkpoints=checkpoints,
            )

    return map_batches(staged_df, encode_partition, schema)


def _decode_block(
    block: dict[str, pa.Scalar], freq_table: FrequencyTable, tokens: range | None
) -> list[pa.Array]:
    first_token = block["first_token"].as_py()
    lengths = block["lengths"].values.to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(lengths)
    doc_start = 0
    doc_stop = len(lengths)
    checkpoints = [
        Checkpoint(**checkpoint) for checkpoint in block["checkpoints"].as_py()
    ]
    if not block["intact"].as_py():
        raise CorruptBlockError(
            f"The header of the block at token {first_token} is damaged"
        )
    if tokens is not None:
        doc_start = int(
            np.searchsorted(offsets[1:], tokens.start - first_token, "right")
        )
        doc_stop = max(
            doc_start, int(np.searchsorted(offsets[:-1], tokens.stop - first_token))
        )
    stream = block["stream"].as_py()
    token_start = offsets[doc_start]
    token_stop = offsets[doc_stop]
    segments = [
        freq_table.decode(stream, checkpoint)[
            max(0, token_start - checkpoint.token) : token_stop - checkpoint.token
        ]
        for checkpoint in checkpoints
        if checkpoint.token < token_stop
        and checkpoint.token + checkpoint.n_tokens > token_start
    ]
    token_ids = RaggedArray.of_lengths(
        np.concatenate([np.empty(0, np.int32), *segments]).astype("<u4"),
        lengths[doc_start:doc_stop],
    )
    corpus_offsets = pa.array(first_token + offsets[doc_start:doc_stop])
    return [
        block["ids"].values[doc_start:doc_stop],
        corpus_offsets,
        pa.array(lengths[doc_start:doc_stop]),
        token_ids.as_binary(),
    ]
