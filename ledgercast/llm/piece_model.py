"""Parse SentencePiece model files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np

# The piece types and model types of the SentencePiece file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# The marker that represents a space in pieces, and the decoded text of the unknown piece.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "


@dataclass(frozen=True)
class CharacterMap:
    """Normalisation rules: a double-array trie of ``units`` whose leaves point into null-terminated ``replacements``.

    Each unit stores its label in bits 0 to 7, an end-of-rule flag in bit 8, and the offset of its children from
    bit 10 up, scaled by 256 if bit 9 is set. Bit 31 marks a leaf, whose remaining bits hold its value.
    """

    units: np.ndarray
    replacements: np.ndarray

    @classmethod
    def parse(cls, blob: bytes) -> CharacterMap:
        size = int.from_bytes(blob[:4], "little")
        if not size or size % 1024 or len(blob) <= 4 + size or blob[-1]:
            raise ValueError("The model's character map is damaged")
        return cls(
            np.frombuffer(blob, "<u4", size // 4, 4),
            np.frombuffer(blob, np.uint8, offset=4 + size),
        )


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary, indexed by id and with space markers replaced by plain spaces, and the encoding options."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    merges_pairs: bool
    adds_prefix: bool
    squeezes_spaces: bool
    has_byte_fallback: bool
    character_map: CharacterMap | None

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Read a unigram or BPE model. Raise ``ValueError`` if it uses options these fields cannot represent."""
        entries, trainer, normalizer = [], {}, {}
        for field_number, message in _fields(Path(path).read_bytes()):
            if field_number == 1:
                entries.append(dict(_fields(message)))
            elif field_number in (2, 3):
                (trainer if field_number == 2 else normalizer).update(_fields(message))
        types = [entry.get(3, NORMAL) for entry in entries]
        feature_checks = {
            "a word or character model": trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE),
            "spaces at the end of pieces": trainer.get(24, False),
            "unescaped spaces": not normalizer.get(5, True)
            or any(b" " in entry[1] for entry in entries),
            "unused pieces": UNUSED in types,
        }
        if unsupported := [name for name, present in feature_checks.items() if present]:
            raise ValueError(
                f"{path} cannot be compiled: it has {', '.join(unsupported)}"
            )
        return cls(
            pieces=[entry[1].decode().replace(SPACE_MARK, " ") for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            types=types,
            merges_pairs=trainer.get(3) == BPE,
            adds_prefix=bool(normalizer.get(3, True)),
            squeezes_spaces=bool(normalizer.get(4, True)),
            has_byte_fallback=bool(trainer.get(35, False)),
            character_map=(
                CharacterMap.parse(normalizer[2]) if normalizer.get(2) else None
            ),
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
