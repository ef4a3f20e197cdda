"""Encode text columns to SentencePiece ids and decode ids back to text.

Each batch is split into words at boundaries that no piece can span. Distinct words are grouped by
length and segmented once each. The resulting ids match the native SentencePiece encoder.
"""

from __future__ import annotations

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from quayside.llm.arrays import (
    TokenizedTexts,
    binary_column,
    code_points,
    flat_values,
    list_column,
    lengths_to_offsets,
    expand_token_ids,
    struct_column,
)
from quayside.llm.batches import MIB, make_batched_udf, sanitize_text
from quayside.llm.piece_model import PieceModel
from quayside.llm.viterbi import Segmenter

# The smallest code points that require two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


class PieceCodec:
    """Column functions for the unigram or BPE model in a SentencePiece file."""

    def __init__(self, model_path: str) -> None:
        self._model = PieceModel(Path(model_path).read_bytes())

    @cached_property
    def _segmenter(self) -> Segmenter:
        return Segmenter(self._model)

    def _cut(self, texts: pa.Array) -> TokenizedTexts:
        """Normalise texts and pre-tokenize them into words, stored as code points."""
        normalised = self._model.normalise(texts.to_pylist())
        codepoints = code_points("".join(normalised))
        offsets = lengths_to_offsets(list(map(len, normalised)))
        is_boundary = np.ones(len(codepoints) + 1, bool)
        is_boundary[1:-1] = ~self._model.may_join(codepoints)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_column(codepoints, boundaries).dictionary_encode()
        return TokenizedTexts(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        model = self._model
        codepoints, offsets = flat_values(words, np.uint32)
        lengths = np.diff(offsets)
        ids_by_start = np.empty(len(codepoints), np.int32)
        for length in np.unique(lengths):
            positions = np.arange(length)[:, None] + offsets[:-1][lengths == length]
            ids_by_start[positions] = self._segmenter.segment(codepoints[positions])

        # Byte fallback: encode unknown characters as UTF-8 bytes if the model has byte pieces.
        is_fallback = (ids_by_start == model.unknown) & (len(model.byte_ids) > 0)
        n_ids = (ids_by_start >= 0).astype(np.int64)
        n_ids[is_fallback] += np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, codepoints[is_fallback], "right"
        )
        ids = np.repeat(ids_by_start, n_ids)
        utf8 = codepoints[is_fallback].tobytes().decode("utf-32-le").encode()
        ids[np.repeat(is_fallback, n_ids)] = model.byte_ids[
            np.frombuffer(utf8, np.uint8)
        ]
        return list_column(ids, lengths_to_offsets(n_ids)[offsets])

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        words = self._cut(texts)
        return expand_token_ids(self._encode_words(words.distinct), words)

    def _decode(self, id_lists: pa.ListArray) -> pa.Array:
        model = self._model
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(model.pieces)), ids, model.unknown)
        is_content = ~model.is_control[ids]
        offsets = lengths_to_offsets(is_content)[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        ids = ids[is_content]
        data, byte_offsets = flat_values(model.surfaces.take(ids))
        has_dummy_prefix = np.append(model.opens_text[ids], False)[offsets[:-1]]
        spans = zip(
            byte_offsets[offsets[:-1]] + has_dummy_prefix, byte_offsets[offsets[1:]]
        )
        return pa.array(
            [str(data[start:stop], "utf-8", "replace") for start, stop in spans]
        )

    def _encode_checked(self, texts: pa.Array) -> pa.StructArray:
        ids = self._encode(texts)
        return struct_column(ids=ids, round_trip=pc.equal(self._decode(ids), texts))

    def encode(self, text: Column | str) -> Column:
        """Return the token ids of the full text, without BOS or EOS tokens.

        Null or empty text yields an empty array. Ties between paths go to the longer final piece.
        Words of any length are segmented exactly, in linear time.
        """
        return make_batched_udf(self._encode, "array<int>")(sanitize_text(text))

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and whether they decode to the input (``round_trip``).

        Selecting both ``encode`` and ``decode`` of its result would make Spark encode twice.
        """
        schema = "ids array<int>, round_trip boolean"
        return make_batched_udf(self._encode_checked, schema)(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text; a null or empty array yields an empty string.

        The result matches the original text up to normalisation: the whitespace marker U+2581
        always decodes to a space. Control ids are dropped, null or out-of-range ids decode to the
        unknown piece, and invalid UTF-8 is replaced with U+FFFD.
        """
        return make_batched_udf(self._decode, "string", 2 * MIB)(ids)
