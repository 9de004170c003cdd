"""SentencePiece encoding and decoding of DataFrames. Neither needs a shuffle.

The model is compiled once and broadcast; its size depends only on the vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from ledgercast.functions.keys import quoted
from ledgercast.llm.arrays import RaggedArray, row_sums
from ledgercast.llm.piece_model import PieceModel
from ledgercast.llm.piece_transducer import PieceTransducer
from ledgercast.llm.tasks import map_texts, sanitize_text


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns with each text's ``piece_ids``, ``n_pieces``, ``n_byte_pieces`` and ``round_trip``.

    ``round_trip`` is true if the ids decode back to the input text. With byte fallback, it is false only when
    normalisation is lossy: U+2581 is treated as a space, and a model may collapse spaces or map characters.
    A null or empty text has no pieces. A ``keep`` column with the same name as a result column is overwritten.
    Texts are never truncated, merges of equal rank are applied left to right, duplicate rows are preserved,
    and an empty input gives an empty result.
    """
    transducer = _broadcast_transducer(docs, model_path)

    def encode_batch(texts: pa.Array) -> list:
        ids = transducer.value.encode(texts)
        n_byte_pieces = row_sums(transducer.value.is_byte[ids.values], ids.offsets)
        return [
            ids.as_lists(),
            ids.lengths,
            n_byte_pieces,
            pc.equal(pa.array(transducer.value.decode(ids)), texts),
        ]

    result_schema = (
        "piece_ids array<int>, n_pieces long, n_byte_pieces long, round_trip boolean"
    )
    return map_texts(docs, encode_batch, [sanitize_text(text_col)], result_schema, keep)


def decode_pieces(
    encoded_df: DataFrame,
    model_path: str,
    ids_col: str = "piece_ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the decoded ``text`` of each list of ids.

    A null or empty list decodes to an empty string. Control ids are skipped, and null or out-of-vocabulary ids
    decode as the unknown piece. Lists are never truncated, duplicate rows are preserved, a ``keep`` column
    named ``text`` is overwritten, and an empty input gives an empty result.
    """
    transducer = _broadcast_transducer(encoded_df, model_path)

    def decode_batch(ids: pa.Array) -> list:
        id_lists = RaggedArray.of_lengths(
            ids.flatten().fill_null(-1).to_numpy(), ids.value_lengths().to_numpy()
        )
        return [transducer.value.decode(id_lists)]

    ids = coalesce(col(quoted(ids_col)), array()).cast("array<long>")
    return map_texts(encoded_df, decode_batch, [ids], "text string", keep)


def _broadcast_transducer(df: DataFrame, model_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        PieceTransducer(PieceModel.read(model_path))
    )
