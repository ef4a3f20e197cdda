"""Tokenization using a ``tokenizers`` file, encoding each distinct word only once per batch."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quayside.llm.arrays import (
    TokenizedTexts,
    binary_column,
    flat_values,
    list_column,
    lengths_to_offsets,
    expand_token_ids,
)

# True for bytes that cannot start a UTF-8 whitespace character.
_IS_NON_SPACE_LEAD_BYTE = ~np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))
_WORDS_PER_CALL = 256


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Mark the offset before each word's leading space. No byte-level token spans these offsets."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = _IS_NON_SPACE_LEAD_BYTE[data[spaces + 1]]
    return is_boundary


def _split_before_spaces(texts: pa.Array) -> TokenizedTexts:
    data, offsets = flat_values(texts)
    is_boundary = _find_safe_split_points(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = binary_column(data, boundaries).dictionary_encode()
    distinct = words.dictionary.cast(pa.string())
    return TokenizedTexts(
        distinct, words.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )


class TextEncoder:
    """Encodes full texts without special tokens; any in the input are treated as plain text."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._by_word = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
            and not config["model"].get("end_of_word_suffix")
            and not config["model"].get("continuing_subword_prefix")
            and all(token["special"] for token in config.get("added_tokens", []))
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated chunks, then split the ids per word by byte offset."""
        data, offsets = flat_values(words)
        is_chunk_start = ~_find_safe_split_points(data)[offsets] | (
            np.diff(offsets, append=0) < 2
        )
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = (
            binary_column(data, offsets[is_chunk_start]).cast(pa.string()).to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, chunks)), np.uint32)
        return list_column(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text as unsigned 32-bit integers."""
        if not self._by_word:
            return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.uint32()))
        words = _split_before_spaces(texts)
        return expand_token_ids(self._encode_words(words.distinct), words)
