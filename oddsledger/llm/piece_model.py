"""Load the vocabulary of a SentencePiece BPE model file into lookup tables."""

import struct
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

# SentencePiece escapes spaces as this character.
SPACE_MARKER = "▁"
NO_PIECE = -1

# Field numbers and enum values of the model's protocol buffer.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_SURFACE_FIELD = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value |= (message[pos] & 0x7F) << shift
        shift, pos = shift + 7, pos + 1
    return value | message[pos] << shift, pos + 1


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class PieceModel:
    """A BPE model with byte fallback and no normalization. Other models raise ``ValueError``.

    A *symbol* is a piece id or, for an out-of-vocabulary character, ``size`` plus its code point.
    """

    def __init__(self, path: str):
        fields = list(_iter_proto_fields(Path(path).read_bytes()))
        pieces = [
            dict(_iter_proto_fields(value))
            for number, value in fields
            if number == _PIECE
        ]
        specs = dict(fields)
        trainer = dict(_iter_proto_fields(specs[_TRAINER]))
        normalizer = dict(_iter_proto_fields(specs[_NORMALIZER]))
        texts = [piece[_TEXT].decode().replace(SPACE_MARKER, " ") for piece in pieces]
        kinds = np.array([piece.get(_KIND, _NORMAL) for piece in pieces])
        piece_to_id = {
            texts[id_]: id_ for id_ in np.flatnonzero(kinds == _NORMAL).tolist()
        }
        unsupported = {
            "is not BPE": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
            "normalizes text": normalizer.get(_CHARACTER_MAP) or _DENORMALIZER in specs,
            "removes spaces": normalizer.get(_REMOVE_EXTRA_SPACES, 1),
            "does not mark spaces": not normalizer.get(_ESCAPE_SPACES, 1),
            "has special pieces": not set(kinds)
            <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
            "has pieces that span words": any(
                " " in text.lstrip(" ") for text in piece_to_id
            ),
        }
        if errors := [error for error, failed in unsupported.items() if failed]:
            raise ValueError(f"the model in {path} {' and '.join(errors)}")

        self.size = len(pieces)
        self.longest_piece = max(map(len, piece_to_id))
        self.begin_id = trainer.get(_BEGIN_ID, 1)
        self.end_id = trainer.get(_END_ID, 2)
        self.prefix = " " if normalizer.get(_DUMMY_PREFIX, 1) else ""
        self.is_control = kinds == _CONTROL
        self.byte_ids = np.array(
            [texts.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        scores = [
            struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
        ]
        # Equal scores share a rank. The final entry is for NO_PIECE, which ranks last.
        self.ranks = np.append(
            np.unique(np.negative(scores), return_inverse=True)[1], self.size
        )
        self._index_merges(piece_to_id)
        self._index_surfaces(
            texts, kinds, trainer.get(_UNKNOWN_SURFACE_FIELD, " ⁇ ".encode())
        )

    def _index_merges(self, piece_to_id: dict[str, int]) -> None:
        characters = sorted({character for text in piece_to_id for character in text})
        text_to_symbol = {
            character: self.size + ord(character) for character in characters
        } | piece_to_id
        merges = [
            (text_to_symbol[text[:split]], text_to_symbol[text[split:]], id_)
            for text, id_ in piece_to_id.items()
            for split in range(1, len(text))
            if text[:split] in text_to_symbol and text[split:] in text_to_symbol
        ]
        left, right, merged = np.array(merges).T
        adjacent = np.array(
            [(ord(a), ord(b)) for text in piece_to_id for a, b in pairwise(text)]
        )
        self._characters = pd.Index([ord(character) for character in characters])
        self._character_symbols = np.array(
            [text_to_symbol[character] for character in characters]
        )
        self._pairs = pd.Index(_pair_keys(left, right))
        self._merged = np.append(merged, NO_PIECE).astype(np.int32)
        self._adjacent = pd.Index(np.unique(_pair_keys(*adjacent.T)))

    def _index_surfaces(
        self, texts: list[str], kinds: np.ndarray, unknown_surface: bytes
    ) -> None:
        """Build the decoding table: mid-text forms, start-of-text forms, then U+FFFD for bad bytes."""
        special_surfaces = {_UNKNOWN: unknown_surface, _CONTROL: b""}

        def to_surface(text: str, kind: int) -> bytes:
            return (
                bytes.fromhex(text[3:5])
                if kind == _BYTE
                else special_surfaces.get(kind, text.encode())
            )

        inner_surfaces = map(to_surface, texts, kinds)
        leading_surfaces = map(
            to_surface, [text.removeprefix(self.prefix) for text in texts], kinds
        )
        self.surfaces = pa.array(
            [*inner_surfaces, *leading_surfaces, "�".encode()], pa.large_binary()
        )

    def symbols(self, code_points: np.ndarray) -> np.ndarray:
        indices = self._characters.get_indexer(code_points)
        known_symbols = self._character_symbols[indices]
        return np.where(indices >= 0, known_symbols, self.size + code_points).astype(
            np.int32
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the id of the piece that each symbol pair merges into, or ``NO_PIECE``."""
        return self._merged[self._pairs.get_indexer(_pair_keys(left, right))]

    def may_join(self, code_points: np.ndarray) -> np.ndarray:
        """Return whether each pair of consecutive characters occurs in any piece."""
        return (
            self._adjacent.get_indexer(_pair_keys(code_points[:-1], code_points[1:]))
            >= 0
        )
