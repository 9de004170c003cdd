from __future__ import annotations

import re
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from ledgercast.llm.piece_model import PieceModel
from ledgercast.llm.piece_normaliser import Normaliser
from ledgercast.llm.piece_transducer import PieceTransducer
from ledgercast.llm.pieces import decode_pieces, encode_pieces
from ledgercast.llm.queries import PIECE_MODEL
from ledgercast.llm.tasks import resolve_tokenizer_path
from tests.llm.corpus import (
    THOROUGH_SETTINGS,
    documents,
    text_strategy,
    make_edge_case_rows,
    generate_text,
    generate_fragment_texts,
)
from tests.support import frame, get_physical_plan, rows

FRAGMENTS = (
    " ",
    "   ",
    "▁",
    "\n",
    "a",
    "aa",
    "in",
    "the",
    "=",
    "--",
    ".",
    "é",
    "語",
    "\U0001f9ff",
    "<s>",
    "10",
)
# Protobuf fields to append to a model file: switch to unigram, remove extra whitespace, or add a character map.
AS_UNIGRAM = b"\x12\x02\x18\x01"
SQUEEZING = b"\x1a\x02\x20\x01"
MAPPING = b"\x1a\x03\x12\x01\x00"
# Text that Unicode normalization expands, shortens, composes or removes.
NORMALIZATION_FRAGMENTS = (
    "ﬁ",
    "Ａ",
    "㍿",
    "e",
    "\u0301",
    "\u0323",
    "\u1112",
    "\u1161",
    "\u11ab",
    "¨",
    "\xa0",
    "\t",
    "\x01",
    "\x00",
)
USER_PIECES = ("<sep>", "<sep><sep>", "p><s", "<Ａ>", "a▁<", "\U0001f9ff")


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def transducer(path):
    return PieceTransducer(PieceModel.read(path))


def variant(path: str, output_dir: Path, extra_fields: bytes) -> str:
    (output_dir / "variant.model").write_bytes(Path(path).read_bytes() + extra_fields)
    return str(output_dir / "variant.model")


def character_map(rule_name: str) -> bytes:
    """Serialize a field that sets a built-in SentencePiece character map without changing the whitespace rules."""
    whitespace_options = {"add_dummy_prefix": True, "escape_whitespaces": True}
    return SentencePieceNormalizer(
        rule_name=rule_name, **whitespace_options
    ).serialized_model_proto()


def serialize_user_pieces() -> bytes:
    entries = (
        b"\x0a%c%s\x18\x04" % (len(piece.encode()), piece.encode())
        for piece in USER_PIECES
    )
    return b"".join(b"\x0a%c%s" % (len(entry), entry) for entry in entries)


@THOROUGH_SETTINGS
@given(texts=st.lists(text_strategy(*FRAGMENTS), min_size=1, max_size=6))
def test_shortest_path_encoding_matches_sentencepiece(transducer, library, texts):
    ids = transducer.encode(pa.array(texts))
    assert ids.as_lists().to_pylist() == library.encode(texts)
    assert transducer.decode(ids) == [text.replace("▁", " ") for text in texts]


def test_merges_of_concatenated_pieces_match_sentencepiece(transducer, library, path):
    texts = (
        generate_fragment_texts(1, 2_000, *PieceModel.read(path).pieces)
        + generate_fragment_texts(2, 2_000, *FRAGMENTS)
        + ["ab" * 9_000, " " * 999]
    )
    assert transducer.encode(pa.array(texts)).as_lists().to_pylist() == library.encode(
        texts
    )


def test_unigram_model_selects_highest_scoring_path(path, tmp_path):
    model_path = variant(path, tmp_path, AS_UNIGRAM + SQUEEZING)
    texts = [
        "  several   spaces ",
        "",
        *(generate_text(seed, 4).replace("\n", " ") for seed in range(200)),
    ]
    processor = SentencePieceProcessor(model_file=model_path)
    actual = (
        PieceTransducer(PieceModel.read(model_path))
        .encode(pa.array(texts))
        .as_lists()
        .to_pylist()
    )
    for ids, expected in zip(actual, processor.encode(texts), strict=True):
        assert processor.decode(ids) == processor.decode(expected)
        # SentencePiece sums scores in single precision, so its path can score slightly lower.
        assert sum(map(processor.get_score, ids)) >= sum(
            map(processor.get_score, expected)
        )


def test_character_normalization_matches_sentencepiece(path, tmp_path):
    model_path = variant(path, tmp_path, character_map("nmt_nfkc_cf") + SQUEEZING)
    characters = [
        chr(code_point)
        for code_point in range(0x30000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(characters[start : start + 50])
        for start in range(0, len(characters), 50)
    ]
    expected = [
        text.replace("▁", " ")
        for text in SentencePieceProcessor(model_file=model_path).normalize(texts)
    ]
    assert (
        Normaliser(PieceModel.read(model_path)).apply(pa.array(texts)).to_pylist()
        == expected
    )


@pytest.mark.parametrize(
    "spaces", [b"", SQUEEZING], ids=["spaces kept", "spaces squeezed"]
)
def test_encoding_with_character_map_and_user_defined_pieces_matches_sentencepiece(
    path, tmp_path, spaces
):
    model_path = variant(
        path, tmp_path, serialize_user_pieces() + character_map("nmt_nfkc") + spaces
    )
    processor = SentencePieceProcessor(model_file=model_path)
    transducer = PieceTransducer(PieceModel.read(model_path))
    texts = [
        *NORMALIZATION_FRAGMENTS,
        *generate_fragment_texts(
            3, 3_000, *FRAGMENTS, *NORMALIZATION_FRAGMENTS, *USER_PIECES
        ),
        "<sep>" * 5_001,
    ]
    ids = transducer.encode(pa.array(texts))
    assert ids.as_lists().to_pylist() == processor.encode(texts)
    texts_without_marker = [text for text in texts if "▁" not in text]
    assert transducer.decode(
        transducer.encode(pa.array(texts_without_marker))
    ) == processor.decode(processor.encode(texts_without_marker))


def test_unigram_model_uses_user_defined_pieces(path, tmp_path):
    model_path = variant(
        path,
        tmp_path,
        serialize_user_pieces() + character_map("nmt_nfkc") + AS_UNIGRAM + SQUEEZING,
    )
    # Whitespace scores -1e9 in this model, which would swamp all other scores in SentencePiece's single-precision sums.
    Path(model_path).write_bytes(
        Path(model_path)
        .read_bytes()
        .replace(struct.pack("<f", -1e9), struct.pack("<f", -40_000))
    )
    texts = ["the<sep>the", "<sep><sep>", "Ａ <Ａ> ﬁ", "in \U0001f9ff"]
    actual = PieceTransducer(PieceModel.read(model_path)).encode(pa.array(texts))
    assert actual.as_lists().to_pylist() == SentencePieceProcessor(
        model_file=model_path
    ).encode(texts)


def test_merges_consecutive_unknown_characters_without_byte_fallback(path, tmp_path):
    # Convert byte pieces to control pieces and append a field that disables byte fallback.
    model_proto = (
        re.sub(rb"(<0x..>\x15....\x18)\x06", b"\\1\x03", Path(path).read_bytes())
        + b"\x12\x03\x98\x02\x00"
    )
    (tmp_path / "plain.model").write_bytes(model_proto)
    texts = [
        "\U0001f9ff",
        "\U0001f9ff\n",
        *generate_fragment_texts(4, 1_000, *FRAGMENTS),
    ]
    actual = PieceTransducer(PieceModel.read(str(tmp_path / "plain.model"))).encode(
        pa.array(texts)
    )
    assert actual.as_lists().to_pylist() == SentencePieceProcessor(
        model_proto=model_proto
    ).encode(texts)


def test_rejects_model_with_invalid_character_map(path, tmp_path):
    with pytest.raises(ValueError, match="character map"):
        PieceModel.read(variant(path, tmp_path, MAPPING))


def test_encodes_and_decodes_edge_case_rows_without_shuffle(spark, path, library):
    encoded_df = encode_pieces(
        documents(spark, make_edge_case_rows()), path, keep=["doc_id", "piece_ids"]
    )
    assert "Exchange" not in get_physical_plan(encoded_df)
    texts = [(row[0], row[1] or "") for row in make_edge_case_rows()]
    expected = Counter(
        (doc_id, tuple(library.encode(text)), "▁" not in text) for doc_id, text in texts
    )
    assert rows(encoded_df, "doc_id", "piece_ids", "round_trip") == expected
    edge_case_ids = [
        (70, None),
        (71, [1, *library.encode("kept"), 2]),
        (72, [None, -5, 10**6]),
        (73, [3 + 0xC3]),
    ]
    ids_df = encoded_df.select("doc_id", "piece_ids").union(
        frame(spark, "doc_id long, piece_ids array<int>", edge_case_ids)
    )
    texts += [(70, ""), (71, "kept"), (72, library.decode([0, 0, 0])), (73, "�")]
    assert rows(decode_pieces(ids_df, path)) == Counter(
        (doc_id, text.replace("▁", " ")) for doc_id, text in texts
    )
    assert encode_pieces(documents(spark, []), path).collect() == []
