"""Queries that run each operator on a full source table with production settings and return a flat schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, sha2

from ledgercast.llm.chat import format_conversations
from ledgercast.llm.decontamination import find_contamination
from ledgercast.llm.language import identify_page_languages
from ledgercast.llm.language_profiles import LanguageProfiles
from ledgercast.llm.licenses import scan_licenses
from ledgercast.llm.packing import chunk_documents, pack_pieces
from ledgercast.llm.personal_data import PII_TYPES, find_personal_data
from ledgercast.llm.pieces import encode_pieces
from ledgercast.llm.quality import filter_by_perplexity
from ledgercast.llm.simhash import near_duplicates
from ledgercast.llm.tasks import resolve_tokenizer_path
from ledgercast.llm.token_counts import count_tokens
from ledgercast.llm.token_files import read_token_files, write_token_files
from ledgercast.llm.vector_codes import compress_vectors, with_label_errors
from ledgercast.runtime.files import ScratchFolder
from ledgercast.runtime.scratch import get_checkpoint_folder

# Tokenizer file names, relative to TOKENIZER_DIR.
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def formatted_chats(spark: SparkSession, source: str) -> DataFrame:
    """Apply the minimum-cost repair to each conversation and render it."""
    return format_conversations(read_table(spark, source, "conversations"))


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return per-document counts and a digest of unobfuscated PII, plus all spans as ``kind:start:end``."""

    def format_spans(spans_col: str) -> Column:
        return expr(
            f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
        )

    detections = find_personal_data(read_table(spark, source, "documents"))
    return detections.withColumn(
        "plain", expr("filter(spans, s -> NOT s.disguised)")
    ).select(
        "doc_id",
        *(
            expr(
                f"CAST(size(filter(plain, s -> s.kind = '{pii_type}')) AS BIGINT) AS n_{pii_type}"
            )
            for pii_type in PII_TYPES
        ),
        sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        expr("CAST(size(spans) - size(plain) AS BIGINT) AS n_disguised"),
    )


def perplexity_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word statistics, perplexity and whether it passes the quality filter."""
    results = filter_by_perplexity(read_table(spark, source, "documents"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_cols, *(name for name in results.columns if name not in leading_cols)
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's count of words in benchmark-matching windows, and a digest of the matched item ids."""
    report = find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "n_near",
    )


def page_languages(spark: SparkSession, source: str) -> DataFrame:
    """Identify the language of each web page using trigram profiles fitted on the labelled documents."""
    profiles = LanguageProfiles.fit(read_table(spark, source, "documents"))
    return identify_page_languages(read_table(spark, source, "pages"), profiles)


def token_file_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents as entropy-coded token files, then read them back and summarize each document."""
    path = ScratchFolder(get_checkpoint_folder(spark)).path
    write_token_files(
        read_table(spark, source, "documents"),
        path,
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_bytes) AS ids_crc32"
    )


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, source, "documents"))


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = near_duplicates(read_table(spark, source, "documents"))
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def sentence_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_pieces(
        read_table(spark, source, "documents"), resolve_tokenizer_path(PIECE_MODEL)
    )


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    return count_tokens(
        read_table(spark, source, "documents"), resolve_tokenizer_path(WORD_TOKENIZER)
    )


def vector_codes(spark: SparkSession, source: str) -> DataFrame:
    """Return each valid vector's hex code, its quantization error, its label's error and a codebook digest."""
    codes, codebooks = compress_vectors(
        read_table(spark, source, "embeddings"), keep=["label"]
    )
    digest_sql = f"'{codebooks.sha256()}' AS codebooks_sha256"
    return with_label_errors(codes).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        digest_sql,
        "n_evaluated",
    )


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Return each document chunk with a checksum of its token ids and its position in a 2,048-token sequence."""
    chunks = chunk_documents(
        read_table(spark, source, "documents"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("token_bytes")).drop("token_bytes")
    )
