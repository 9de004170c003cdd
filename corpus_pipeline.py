"""Preprocess a text corpus: language filtering, deduplication, decontamination, PII redaction and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source table directory. All but the last
return the columns of ``documents`` and drop any others. Texts are never truncated. Any value may be null, and
rows with null or duplicate ids are still evaluated individually. Duplicate rows are preserved by every stage
except near-duplicate removal. Empty input produces empty output.

    python corpus_pipeline.py SOURCE_FOLDER TARGET_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, length, struct, xxhash64

from ledgercast.llm.decontamination import find_contamination
from ledgercast.llm.language import identify_languages
from ledgercast.llm.language_profiles import LanguageProfiles
from ledgercast.llm.personal_data import redact_personal_data
from ledgercast.llm.pieces import encode_pieces
from ledgercast.llm.queries import PIECE_MODEL, read_table
from ledgercast.llm.simhash import near_duplicates
from ledgercast.llm.tasks import resolve_tokenizer_path
from ledgercast.operators.joins import broadcast_if_small
from ledgercast.runtime.files import ScratchFolder
from ledgercast.runtime.scratch import (
    materialize,
    get_checkpoint_folder,
    short_lived_scratch,
)
from ledgercast.runtime.session import start_session

OUTPUT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including null and empty texts, and correct ``lang``.

    ``lang`` is used as the declared language and ``source`` as the host.
    """
    docs = _with_row_key(docs)
    predictions = identify_languages(
        docs, LanguageProfiles.fit(read_table(spark, sf_dir, "documents")), id_col="row"
    )
    changes = _join_decisions(
        predictions.where("NOT accepted OR NOT language <=> declared"),
        "language",
        "accepted",
    )
    accepted_docs = docs.join(changes, "row", "left").where("accepted IS NOT FALSE")
    return accepted_docs.withColumn("lang", coalesce("language", "lang")).select(
        *OUTPUT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the row with the smallest id in each near-duplicate cluster.

    Null, empty and blank texts form one cluster. Null ids sort first, and ties are broken by row hash.
    """
    docs = _with_row_key(docs)
    row_counts = (
        near_duplicates(docs, id_col="row").groupBy("row", "component_id").count()
    )
    duplicates = _join_decisions(
        row_counts.where("row != component_id OR count > 1"),
        "row = component_id AS first",
    )
    deduped_representatives = docs.join(
        duplicates.where("first"), "row", "left_semi"
    ).distinct()
    return (
        docs.join(duplicates, "row", "left_anti")
        .unionByName(deduped_representatives)
        .select(*OUTPUT_COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept.
    """
    docs = _with_row_key(docs)
    report = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), slop=0, id_col="row"
    )
    return docs.join(
        _join_decisions(report.where("contaminated")), "row", "left_anti"
    ).select(*OUTPUT_COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where the text length changes.

    Null and empty texts are left unchanged.
    """
    docs = docs.select(*OUTPUT_COLUMNS, length("text").alias("length"))
    masked = redact_personal_data(docs, keep=docs.columns)
    return masked.withColumn(
        "n_chars", expr("IF(length(text) != length, length(text), n_chars)")
    ).select(*OUTPUT_COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, language, source and SentencePiece token ids, with a round-trip decoding check.

    Null and empty texts produce no tokens.
    """
    return encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL), keep=("doc_id", "lang", "source")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet for the next stage to read.

    A stage's temporary tables and the previous checkpoint are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in STAGES:
        folder = ScratchFolder(get_checkpoint_folder(spark))
        with short_lived_scratch():
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(folder.path)
        if previous_folder:
            previous_folder.discard()
        docs = spark.read.schema(result.schema).parquet(folder.path)
        previous_folder = folder
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(start_session(), args.source).write.parquet(args.target)


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Add a ``row`` key that sorts by id and uses a content hash to distinguish rows with null or duplicate ids."""
    return docs.select(
        *OUTPUT_COLUMNS,
        struct("doc_id", xxhash64(*OUTPUT_COLUMNS).alias("content")).alias("row"),
    )


def _join_decisions(changed_rows: DataFrame, *columns: str) -> DataFrame:
    """Materialize only the changed rows for joining back, broadcasting them if small to avoid shuffling the texts."""
    return broadcast_if_small(
        materialize(changed_rows.selectExpr("row", *columns).distinct())
    )


if __name__ == "__main__":
    main()
