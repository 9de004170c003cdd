from __future__ import annotations

import json
import shutil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import reverse
from tokenizers import Tokenizer

from ledgercast.llm import rans
from ledgercast.llm.byte_bpe import LibraryTokenizer
from ledgercast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from ledgercast.llm.tasks import resolve_tokenizer_path
from ledgercast.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    THOROUGH_SETTINGS,
    documents,
    text_strategy,
    make_edge_case_rows,
    generate_text,
    generate_fragment_texts,
)

FRAGMENTS = (
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\x85",
    "\x1c",
    "the",
    "'s",
    "7",
    "é",
    "à",
    "!",
    "<|endoftext|>",
)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def both(request):
    return LibraryTokenizer(resolve_tokenizer_path(request.param)), Tokenizer.from_file(
        resolve_tokenizer_path(request.param)
    )


def assert_same_ids(tokenizer_pair, texts):
    cached, reference = tokenizer_pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert cached.encode(pa.array(texts)).as_lists().to_pylist() == expected


@THOROUGH_SETTINGS
@given(texts=st.lists(text_strategy(*FRAGMENTS), min_size=1, max_size=6))
def test_cached_word_encoding_matches_reference(both, texts):
    assert_same_ids(both, texts)


def test_whitespace_splitting_preserves_token_ids(both):
    assert_same_ids(both, generate_fragment_texts(1, 3_000, *FRAGMENTS))


def test_punctuation_splitting_preserves_token_ids(both):
    fragments = (
        " ",
        " the",
        " Then",
        "re",
        "'",
        "é",
        "7",
        *",.:;!?",
        "...",
        "<|endoftext|>",
    )
    assert_same_ids(both, generate_fragment_texts(2, 3_000, *fragments))


def with_merge_across_words(definition: dict) -> None:
    model = definition["model"]
    model["vocab"]["eĠ"] = len(model["vocab"])
    model["merges"].insert(
        0, "e Ġ" if isinstance(model["merges"][0], str) else ["e", "Ġ"]
    )


def with_added_token(content: str):
    def add_token(definition: dict) -> None:
        last_token = definition["added_tokens"][-1]
        definition["added_tokens"].append(
            last_token | {"id": last_token["id"] + 1, "content": content}
        )

    return add_token


@pytest.mark.parametrize(
    "alter",
    [with_merge_across_words, with_added_token("zzq"), with_added_token("the.zzq")],
)
def test_encoding_matches_reference_when_vocabulary_disables_fast_path(tmp_path, alter):
    definition = json.loads(
        LibraryTokenizer(resolve_tokenizer_path(BYTE_TOKENIZER)).definition
    )
    path = tmp_path / "altered.json"
    alter(definition)
    path.write_text(json.dumps(definition))
    tokenizer_pair = LibraryTokenizer(str(path)), Tokenizer.from_file(str(path))
    assert_same_ids(
        tokenizer_pair,
        generate_fragment_texts(3, 500, " ", " the", "the", " are", "zzq", ".", ","),
    )


@pytest.mark.parametrize("size", [1, 2, 255, 256, 70_001, 1_200_000])
def test_segments_decode_independently_and_stream_size_is_near_entropy(size):
    ids = np.minimum(np.random.default_rng(size).zipf(1.3, size), 50_000)
    counts = np.bincount(ids, minlength=50_257)
    table = rans.FrequencyTable.from_counts(counts)
    ids[0] = 50_256
    stream, checkpoints = table.encode(ids)
    assert sum(checkpoint.n_tokens for checkpoint in checkpoints) == size
    for checkpoint in reversed(checkpoints):
        assert (
            table.decode(stream, checkpoint)
            == ids[checkpoint.token :][: checkpoint.n_tokens]
        ).all()
    entropy_bytes = -(counts[counts > 0] * np.log2(counts[counts > 0] / size)).sum() / 8
    assert len(stream) <= 1.03 * entropy_bytes + 8


def test_detects_corruption_in_affected_segment():
    ids = np.random.default_rng(0).integers(0, 900, 600_000)
    table = rans.FrequencyTable.from_counts(np.bincount(ids))
    stream, (first, second) = table.encode(ids)
    # Deliberately corrupt the stream in two ways: flip one bit, and truncate the end.
    bit_flipped = stream[:40] + bytes([stream[40] ^ 1]) + stream[41:]
    assert (table.decode(bit_flipped, second) == ids[second.token :]).all()
    for corrupted, checkpoint in ((bit_flipped, first), (stream[:-400], second)):
        with pytest.raises(rans.CorruptBlockError):
            table.decode(corrupted, checkpoint)


def test_edge_case_rows_round_trip_in_id_order_for_full_and_range_reads(
    spark, tmp_path, like_a_cluster
):
    docs = [
        *((doc_id, generate_text(doc_id)) for doc_id in range(190, 100, -1)),
        *make_edge_case_rows(),
    ]
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    write_token_files(documents(spark, docs), str(tmp_path), path, block_bytes=5_000)
    all_rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in all_rows] == [
        None,
        *sorted(row[0] for row in docs if row[0] is not None),
    ]
    assert [row.start for row in all_rows] == np.cumsum(
        [0, *(row.n_tokens for row in all_rows)]
    )[:-1].tolist()
    reference = Tokenizer.from_file(path)
    expected = [
        (
            str(row[0]),
            [*reference.encode(row[1] or "", add_special_tokens=False).ids, 0],
        )
        for row in docs
    ]
    actual = [
        (str(row.doc_id), np.frombuffer(row.token_bytes, "<u4").tolist())
        for row in all_rows
    ]
    assert sorted(actual) == sorted(expected)
    token_range = range(all_rows[30].start + 1, all_rows[41].start)
    range_rows = read_token_files(spark, str(tmp_path), tokens=token_range).collect()
    assert sorted(range_rows, key=lambda row: row.start) == all_rows[30:41]


def test_empty_corpus_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_detects_missing_shard_duplicate_shard_and_modified_header(
    spark, tmp_path, like_a_cluster
):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 9)) for doc_id in range(80)]
    )
    write_token_files(
        docs_df, f"{tmp_path}/whole", resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    blocks_df = spark.read.parquet(f"{tmp_path}/whole/blocks")

    def read_with_blocks(name: str, corrupted_df, tokens: range | None = None) -> list:
        shutil.copytree(
            tmp_path / "whole", tmp_path / name, ignore=shutil.ignore_patterns("blocks")
        )
        corrupted_df.write.parquet(f"{tmp_path}/{name}/blocks")
        return read_token_files(spark, f"{tmp_path}/{name}", tokens=tokens).collect()

    # These datasets are deliberately corrupted.
    cases = {
        f"without {shard}": blocks_df.where(f"shard != {shard}") for shard in (0, 3, 7)
    }
    for name, corrupted_df in (
        cases | {"twice": blocks_df.union(blocks_df.where("shard = 3"))}
    ).items():
        with pytest.raises(rans.CorruptBlockError):
            read_with_blocks(name, corrupted_df)
    assert len(read_with_blocks("elsewhere", cases["without 7"], range(1))) == 1
    with pytest.raises(PythonException, match="CorruptBlockError"):
        read_with_blocks("other ids", blocks_df.withColumn("ids", reverse("ids")))
