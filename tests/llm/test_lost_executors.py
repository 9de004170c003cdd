"""Check that each operator step returns the same rows when half of its shuffle output is lost and recomputed.

All chat turns in this module are synthetic test data.
"""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from ledgercast.llm.chat import format_conversations
from ledgercast.llm.decontamination import find_contamination
from ledgercast.llm.language import identify_languages
from ledgercast.llm.language_profiles import LanguageProfiles
from ledgercast.llm.licenses import scan_licenses
from ledgercast.llm.packing import pack_pieces
from ledgercast.llm.prefix_trie import build_prefix_trie, with_end_digests
from ledgercast.llm.quality import filter_by_perplexity
from ledgercast.llm.queries import BYTE_TOKENIZER
from ledgercast.llm.simhash import near_duplicates
from ledgercast.llm.tasks import resolve_tokenizer_path
from ledgercast.llm.token_files import read_token_files, write_token_files
from ledgercast.llm.vector_codes import (
    QuantizationSettings,
    compress_vectors,
    with_label_errors,
)
from ledgercast.runtime.scratch import get_checkpoint_folder
from tests.llm.corpus import documents, generate_text
from tests.support import drop_half_of_map_outputs, options

DOCS = [
    (
        i % 35,
        f"{generate_text(i % 7, 300)} All rights reserved {i % 5}",
        "en",
        f"{i % 3}.org",
    )
    for i in range(40)
]


def chat(docs):
    return format_conversations(
        docs.selectExpr("source AS conv_id", "doc_id AS turn", "'user' AS role", "text")
    )


def contamination(docs):
    return find_contamination(
        docs,
        docs.where("doc_id < 3").selectExpr(
            "doc_id AS item_id", "left(text, 99) AS text"
        ),
    )


def languages(docs):
    return identify_languages(docs, LanguageProfiles.fit(docs))


def token_files(docs):
    path = get_checkpoint_folder(docs.sparkSession).new_child("tokens").path
    write_token_files(docs, path, resolve_tokenizer_path(BYTE_TOKENIZER))
    return read_token_files(docs.sparkSession, path)


def trie(docs):
    turns_df = docs.selectExpr(
        "doc_id % 14 AS conv_id",
        "doc_id AS turn",
        "'user' AS role",
        "left(text, 99) AS text",
    )
    return with_end_digests(build_prefix_trie(turns_df))


def codes(docs):
    vectors_df = docs.selectExpr(
        "doc_id AS vec_id",
        "array(sin(doc_id), cos(doc_id)) AS embedding",
        "source AS label",
    )
    return with_label_errors(
        compress_vectors(
            vectors_df, QuantizationSettings(parts=2, rounds=1), keep=["label"]
        ).codes
    )


def packing(docs):
    return pack_pieces(
        docs.selectExpr("doc_id", "length(text) % 9 + 1 AS length"), capacity=16
    )


OPERATORS = [
    chat,
    contamination,
    languages,
    token_files,
    scan_licenses,
    near_duplicates,
    filter_by_perplexity,
]


@pytest.mark.parametrize("operator", [*OPERATORS, trie, codes, packing])
def test_output_is_deterministic_after_shuffle_output_loss(
    spark, monkeypatch, operator
):
    original_write = DataFrameWriter.parquet
    dropped_counts = []

    def assert_recompute_matches(df) -> list[str]:
        original_rows = sorted(map(repr, df.collect()))
        dropped_counts.append(drop_half_of_map_outputs(spark))
        assert sorted(map(repr, df.collect())) == original_rows
        return original_rows

    def check_and_write(writer, *args, **kwargs):
        assert_recompute_matches(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
    with options(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"},
    ):
        assert assert_recompute_matches(operator(documents(spark, DOCS)))
    assert sum(dropped_counts) > 0
