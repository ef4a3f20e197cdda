"""Load a SentencePiece model into lookup tables for segmentation and decoding."""

from __future__ import annotations

from collections.abc import Iterator
from io import BytesIO

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from quayside.llm.arrays import code_points

SPACE_MARK = "▁"
# The odd multiplier used in Fibonacci hashing.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Constants from the model's protobuf schema: the field numbers of the trainer spec and its
# model type, and two of the model type's enum values.
_TRAINER_FIELD, _MODEL_TYPE_FIELD = 2, 3
_UNIGRAM, _BPE = 1, 2
# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10

_PAIR_TABLE_BITS = 20


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while (byte := stream.read(1)[0]) & 0x80:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
    return value | byte << shift


def _iter_field_values(message: bytes, target_field: int) -> Iterator[int | bytes]:
    """Yield the values of one field of a serialized protobuf message."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            value = _read_varint(stream)
        else:
            value = stream.read({1: 8, 5: 4}.get(wire_type) or _read_varint(stream))
        if field == target_field:
            yield value


def _read_model_type(model: bytes) -> int:
    trainer_spec = b"".join(_iter_field_values(model, _TRAINER_FIELD))
    return [_UNIGRAM, *_iter_field_values(trainer_spec, _MODEL_TYPE_FIELD)][-1]


def _pair_slots(codepoints: np.ndarray) -> np.ndarray:
    """Map each pair of adjacent code points to a hash table slot."""
    multiplier = np.uint32(HASH_MULTIPLIER >> 32)
    return (
        codepoints[:-1] * multiplier + codepoints[1:]
    ) * multiplier >> 32 - _PAIR_TABLE_BITS


class PieceModel:
    """The vocabulary of a unigram or BPE model, stored as arrays.

    ``keys`` holds the sorted hashes of all pieces and their prefixes. ``ids`` holds the piece id
    for each key, or -1 if the key is only a prefix. The other arrays are indexed by id.
    """

    def __init__(self, model: bytes) -> None:
        if _read_model_type(model) not in (_UNIGRAM, _BPE):
            raise ValueError(
                "Only unigram and BPE models have pieces to choose between"
            )
        self.merges_pairs = _read_model_type(model) == _BPE
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        all_ids = list(range(processor.get_piece_size()))
        vocab = processor.id_to_piece(all_ids)
        self.unknown = processor.unk_id()
        self.is_byte = np.array(processor.is_byte(all_ids))
        self.is_control = np.array(processor.is_control(all_ids))
        is_text = ~(self.is_byte | self.is_control | processor.is_unused(all_ids))
        is_text[self.unknown] = False

        self.pieces = [
            piece if is_text_piece else ""
            for piece, is_text_piece in zip(vocab, is_text)
        ]
        self.longest = max(map(len, self.pieces))
        self.scores = np.array(processor.get_score(all_ids))
        self.scores[self.unknown] = self.scores[is_text].min() - _UNKNOWN_PENALTY
        self.keys, self.ids = self._index_pieces()
        self._within_piece = np.zeros(1 << _PAIR_TABLE_BITS, bool)
        pairs = {
            piece[i : i + 2] for piece in self.pieces for i in range(len(piece) - 1)
        }
        self._within_piece[_pair_slots(code_points("".join(pairs)))[::2]] = True

        surfaces = [piece.replace(SPACE_MARK, " ").encode() for piece in self.pieces]
        surfaces[self.unknown] = processor.decode([self.unknown]).encode()
        self.byte_ids = np.empty(0, np.int32)
        if self.is_byte.any():
            byte_pieces = [f"<0x{byte:02X}>" for byte in range(256)]
            self.byte_ids = np.array(processor.piece_to_id(byte_pieces), np.int32)
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.binary())
        adds_dummy_prefix = self.normalise(["a"])[0].startswith(SPACE_MARK)
        self.opens_text = adds_dummy_prefix & np.char.startswith(
            self.pieces, SPACE_MARK
        )

    def _index_pieces(self) -> tuple[np.ndarray, np.ndarray]:
        ids_by_key: dict[int, int] = {}
        for piece_id, piece in enumerate(self.pieces):
            key = 1
            for character in piece:
                key = (key * HASH_MULTIPLIER + ord(character)) % 2**64
                ids_by_key.setdefault(key, -1)
            if piece:
                ids_by_key[key] = piece_id
        keys = sorted(ids_by_key)
        return np.array(keys, np.uint64), np.array(
            [ids_by_key[key] for key in keys], np.int32
        )

    def normalise(self, texts: list[str]) -> list[str]:
        """Apply the model's Unicode and whitespace normalisation rules."""
        return self._processor.normalize(texts)

    def may_join(self, codepoints: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent code point pairs that may occur within a single piece."""
        return self._within_piece[_pair_slots(codepoints)]
