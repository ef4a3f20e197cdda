"""Language identification using rank-order profiles.

A profile ranks the most frequent character n-grams of a text. Each text is assigned the language
whose profile has the smallest out-of-place distance to its own. See Cavnar and Trenkle,
"N-gram-based text categorization", 1994.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from quayside.llm.arrays import code_points, lookup_sorted, struct_column
from quayside.llm.batches import MIB, make_batched_udf, rebatch, sanitize_text

UNDETERMINED = "und"

# N-grams of up to three characters are packed into one integer, using this many bits per character.
_CHARACTER_BITS = 21
_WORD_SEPARATOR = ord(" ")
_WINDOW_CHARACTERS = 1 << 16
_MAX_PENDING_NGRAMS = 1 << 20

NgramCounts = tuple[np.ndarray, np.ndarray]


def _letter_table() -> np.ndarray:
    """Build a lookup table mapping letters to themselves and all else to the word separator."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(np.char.isalpha(codes.view("U1")), codes, _WORD_SEPARATOR).astype(
        np.int64
    )


def _merge_counts(left: NgramCounts, right: NgramCounts) -> NgramCounts:
    ngrams, inverse = np.unique(
        np.concatenate([left[0], right[0]]), return_inverse=True
    )
    return ngrams, np.bincount(inverse, np.concatenate([left[1], right[1]])).astype(
        np.int64
    )


def _count_ngrams(text: str, letter_table: np.ndarray) -> NgramCounts:
    """Count character 1-, 2- and 3-grams, padding each word with a separator on both sides."""
    padded = f" {text}  "

    def count_window(start: int) -> NgramCounts:
        window = letter_table[
            code_points(padded[start : start + _WINDOW_CHARACTERS + 2])
        ]
        left = window[:-2]
        middle = window[1:-1]
        right = window[2:]
        bigrams = left << _CHARACTER_BITS | middle
        trigrams = bigrams << _CHARACTER_BITS | right
        in_word = middle != _WORD_SEPARATOR
        ngrams = [
            middle[in_word],
            bigrams[in_word | (left != _WORD_SEPARATOR)],
            trigrams[in_word],
        ]
        return np.unique(np.concatenate(ngrams), return_counts=True)

    return reduce(
        _merge_counts, map(count_window, range(0, len(padded) - 2, _WINDOW_CHARACTERS))
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[g, l]`` is the rank of ``grams[g]`` in ``languages[l]``, or -1 if it is unranked."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    language_size: int
    document_size: int

    @cached_property
    def _letters(self) -> np.ndarray:
        return _letter_table()

    def _nearest(self, text: str) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text, self._letters)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        indices = lookup_sorted(self.grams, ngrams)[
            np.argsort(-counts, kind="stable")[: self.document_size]
        ]
        ranks = np.where(indices[:, None] < 0, -1, self.ranks[indices])
        rank_diffs = np.abs(ranks - np.arange(len(ranks))[:, None])
        distances = np.where(ranks < 0, self.language_size, rank_diffs).sum(axis=0)
        best = distances.argmin()
        return self.languages[best], 1 - distances[best] / (
            len(ranks) * self.language_size
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the predicted ``lang`` of the full text and a ``score`` from 0 to 1.

        The score is one minus the out-of-place distance normalized by its maximum. Ties between
        n-grams and between languages are broken by ascending sort order. Null texts and texts with
        no letters return ``und`` with score 0, as do all texts if the model has no profiles.
        """

        def identify_language(texts: pa.Array) -> pa.Array:
            languages, scores = zip(
                *map(self._nearest, pc.utf8_lower(texts).to_pylist())
            )
            return struct_column(
                lang=pa.array(languages), score=pa.array(scores, pa.float64())
            )

        return make_batched_udf(identify_language, "lang string, score double")(
            sanitize_text(text)
        )


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's n-gram counts by language, flushing when the buffer is full."""
    letter_table = _letter_table()
    pending: dict[str, NgramCounts] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while pending:
            lang, (ngrams, counts) = pending.popitem()
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
            )

    for batch in rebatch(batches, 4 * MIB):
        for lang in batch["lang"].unique().to_pylist():
            texts = pc.utf8_lower(batch["text"].filter(pc.equal(batch["lang"], lang)))
            counts = _count_ngrams(" ".join(texts.to_pylist()), letter_table)
            pending[lang] = (
                _merge_counts(pending[lang], counts) if lang in pending else counts
            )
        if sum(len(ngrams) for ngrams, _ in pending.values()) > _MAX_PENDING_NGRAMS:
            yield from flush()
    yield from flush()


def fit_profiles(
    labelled_docs: DataFrame,
    language_size: int = 1000,
    document_size: int = 300,
    max_languages: int = 1000,
) -> LanguageProfiles:
    """Fit one profile per ``lang`` on the full ``text`` of each row, skipping null labels.

    Each language keeps its top ``language_size`` n-grams by frequency, and documents are compared
    on their top ``document_size``. To bound the model size, more than ``max_languages`` languages
    raises ``ValueError``.
    """
    if not 0 < document_size <= language_size:
        raise ValueError("document_size must lie between 1 and language_size")
    rank_window = Window.partitionBy("lang").orderBy(desc("n"), "gram")
    top_ngrams = (
        labelled_docs.filter(col("lang").isNotNull())
        .select(col("lang").cast("string"), sanitize_text("text").alias("text"))
        .mapInArrow(_partial_counts, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= language_size)
        .orderBy("rank")
        .limit(max_languages * language_size + 1)
        .toArrow()
    )
    languages, lang_indices = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > max_languages:
        raise ValueError(f"The lang column holds more than {max_languages} languages")
    ngrams, ngram_indices = np.unique(
        top_ngrams["gram"].to_numpy(), return_inverse=True
    )
    ranks = np.full(
        (len(ngrams), len(languages)), -1, np.min_scalar_type(-language_size)
    )
    ranks[ngram_indices, lang_indices] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(
        tuple(languages), ngrams, ranks, language_size, document_size
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.6,
    wanted: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep documents whose language scores at least ``min_score`` and is in ``wanted``, if given.

    Prose in a trained language scores about 0.9, and text in an unknown script scores 0. The
    default threshold allows short and mixed-language texts. Null texts and texts with no letters
    are always rejected.
    """
    prediction = profiles.identify("text")
    allowed = set(profiles.languages if wanted is None else wanted) - {UNDETERMINED}
    return docs.filter(
        prediction["lang"].isin(sorted(allowed)) & (prediction["score"] >= min_score)
    )
