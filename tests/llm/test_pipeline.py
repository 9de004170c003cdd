"""All documents in this module, including the address in one of them, are synthetic test data."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from ledgercast.llm import queries
from ledgercast.llm.tasks import resolve_tokenizer_path
from ledgercast.runtime.files import ScratchFolder
from ledgercast.runtime.workers import distribute_package
from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_data_dir, frame, rows

QUESTION = generate_text(500, 14)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 150, lang), lang)
    for doc_id, lang in enumerate(["en", "de", "fr"] * 6, 100)
]
DEFECTIVE_DOCS = [
    (1, generate_text(200, 2_000), "en"),
    (2, generate_text(200, 2_000) + " the", "en"),
    (3, generate_text(200, 2_000), "en"),
    (4, f"{generate_text(201)} {QUESTION.upper()}", "en"),
    (5, f"{generate_text(202)} kim [at] mail.example 192.0.2.1", "en"),
    (6, "Это совсем другой язык, которого модель не знает", None),
    (7, generate_text(203, lang="de"), "en"),
    (8, None, "en"),
]


def write_source(spark, source_dir, docs) -> str:
    documents(spark, docs).write.parquet(f"{source_dir}/documents.parquet")
    benchmark_df = frame(
        spark, "item_id long, text string", [(9, QUESTION), (10, QUESTION)]
    )
    benchmark_df.write.parquet(f"{source_dir}/benchmark.parquet")
    return str(source_dir)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    return write_source(
        spark, tmp_path_factory.mktemp("corpus"), CLEAN_DOCS + DEFECTIVE_DOCS
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, source):
    decode = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    ).decode
    actual = [
        (row.doc_id, decode(row.piece_ids), row.lang)
        for row in corpus_pipeline.run(spark, source).collect()
    ]
    processed_docs = [
        DEFECTIVE_DOCS[0],
        (5, f"{generate_text(202)} [EMAIL] [IP]", "en"),
        (7, generate_text(203, lang="de"), "de"),
    ]
    assert sorted(actual) == processed_docs + CLEAN_DOCS


def test_pipeline_handles_empty_corpus_and_deletes_intermediate_results(
    spark, tmp_path, monkeypatch
):
    distribute_package(spark)
    created_folders = []
    original_make_folder = ScratchFolder.make_folder
    monkeypatch.setattr(
        ScratchFolder,
        "make_folder",
        lambda folder: created_folders.append(folder) or original_make_folder(folder),
    )
    assert corpus_pipeline.run(spark, write_source(spark, tmp_path, [])).collect() == []
    assert (
        len(created_folders) > 5
        and sum(folder.exists() for folder in created_folders) == 1
    )


@pytest.mark.parametrize(
    ("stage", "gone"),
    [
        (corpus_pipeline.keep_known_languages, [0, 1, 2, 8, 9]),
        (corpus_pipeline.drop_near_duplicates, [1, 2, 50, 50, 80]),
        (corpus_pipeline.drop_contaminated, [None]),
        (corpus_pipeline.mask_personal_data, []),
        (corpus_pipeline.encode_documents, []),
    ],
)
def test_each_stage_filters_edge_case_rows_individually(spark, source, stage, gone):
    ambiguous_ids = (
        (3, 4, 5, 6, 7, 10) if stage is corpus_pipeline.keep_known_languages else ()
    )
    docs = [row for row in make_edge_case_rows() if row[0] not in ambiguous_ids] + [
        (None, QUESTION),
        (80, generate_text(80)),
        (80, generate_text(80)),
    ]
    result_df = stage(spark, documents(spark, docs), source)
    assert rows(result_df, "doc_id") == Counter(row[:1] for row in docs) - Counter(
        (doc_id,) for doc_id in gone
    )
    if stage is not corpus_pipeline.encode_documents:
        assert result_df.dtypes == frame(spark, DOCUMENT_SCHEMA, []).dtypes


def test_queries_return_expected_summaries_and_checksums(spark, source):
    texts = {doc_id: text for doc_id, text, _ in DEFECTIVE_DOCS}

    def get_result_row(query, doc_id: int) -> tuple:
        return tuple(query(spark, source).where(f"doc_id = {doc_id}").first())

    start = len(generate_text(202)) + 1
    ip_span = f"ip:{start + 22}:{start + 31}"
    assert get_result_row(queries.personal_data_spans, 5) == (
        5,
        0,
        1,
        0,
        0,
        sha256(ip_span),
        f"email:{start}:{start + 21},{ip_span}",
        1,
    )
    assert get_result_row(queries.benchmark_contamination, 4)[:6] == (
        4,
        134,
        14,
        2,
        sha256("10,9"),
        True,
    )
    assert get_result_row(queries.near_duplicate_classes, 2) == (
        2,
        f"{plain.fingerprint(texts[2]):016x}",
        1,
    )
    first_encoding, second_encoding = Tokenizer.from_file(
        resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    ).encode_batch([texts[1], texts[2]])
    checksum = zlib.crc32(np.array([*second_encoding.ids, 0], "<u4"))
    assert get_result_row(queries.token_file_round_trip, 2) == (
        2,
        len(first_encoding) + 1,
        len(second_encoding) + 1,
        checksum,
    )


@pytest.mark.parametrize(
    ("query", "table", "finding"),
    [
        (queries.formatted_chats, "conversations", "size(assistant_spans) > 0"),
        (queries.perplexity_verdicts, "documents", "kept"),
        (queries.page_languages, "pages", "accepted"),
        (queries.license_findings, "documents", "category IS NULL"),
        (queries.sentence_pieces, "documents", "round_trip"),
        (queries.token_counts, "documents", "n_tokens > 0"),
    ],
)
def test_query_returns_one_row_per_input_id(spark, query, table, finding):
    result_df = query(spark, get_data_dir("sf0.001"))
    result_rows = result_df.selectExpr(result_df.columns[0], finding).collect()
    input_ids = rows(
        queries.read_table(spark, get_data_dir("sf0.001"), table), result_df.columns[0]
    )
    assert (
        sorted(row[:1] for row in result_rows) == sorted(input_ids)
        and sum(row[1] for row in result_rows) > len(result_rows) / 2
    )
