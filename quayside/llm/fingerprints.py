"""Fingerprints of texts and their spans, computed from polynomial prefix hashes.

A text hashes to the sum of ``(character + 1) * BASE ** position``, modulo each of three primes.
With precomputed prefix sums, hashing any span takes constant time, and the longest common
extension of two positions is found by binary search. See Karp and Rabin, "Efficient randomized
pattern-matching algorithms", 1987.

Positions (zero-based) and lengths are in code points. A null text is treated as empty. The 93 bits
make accidental collisions negligible, but do not protect against adversarial input.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, transform

from quayside.llm.arrays import (
    code_points,
    list_column,
    lengths_to_offsets,
    struct_column,
)
from quayside.llm.batches import MIB, make_batched_udf, sanitize_text

# The three largest primes below 2 ** 31, so that a product of two residues fits in 64 bits.
PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASE = 1_000_000_007

_WINDOW = 1 << 14


def _fast_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Compute ``values % prime`` using floor division, which is several times faster in NumPy."""
    return values - values // prime * prime


def _modular_powers(base: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, _fast_mod(powers * pow(base, len(powers), prime), prime)]
        )
    return powers


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = lengths_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


class _PrefixHashes:
    """The hashes of all prefixes of one string, modulo one prime."""

    def __init__(self, char_codes: np.ndarray, prime: int) -> None:
        self._prime = prime
        self._sums = np.zeros(len(char_codes) + 1, np.uint32)
        powers = _modular_powers(BASE, _WINDOW, prime)
        for start in range(0, len(char_codes), _WINDOW):
            window = char_codes[start : start + _WINDOW] + 1
            window_sums = _fast_mod(
                np.cumsum(_fast_mod(window * powers[: len(window)], prime)), prime
            )
            shifted = window_sums * pow(BASE, start, prime) + self._sums[start]
            self._sums[start + 1 : start + 1 + _WINDOW] = _fast_mod(shifted, prime)
        self._back_steps = _modular_powers(pow(BASE, -1, prime), _WINDOW, prime)
        self._back_windows = _modular_powers(
            pow(BASE, -_WINDOW, prime), len(char_codes) // _WINDOW + 1, prime
        )

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the hash of each span as if it were a standalone string."""
        prime = self._prime
        sums = (
            self._sums[starts + lengths].astype(np.uint64) + prime - self._sums[starts]
        )
        inverse_powers = (
            self._back_windows[starts // _WINDOW]
            * self._back_steps[starts % _WINDOW]
            % prime
        )
        return sums * inverse_powers % prime

    def many_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute ``spans`` in chunks to limit memory use."""
        hashes = np.empty(len(starts), np.uint32)
        for start in range(0, len(starts), _WINDOW):
            window = slice(start, start + _WINDOW)
            hashes[window] = self.spans(starts[window], lengths[window])
        return hashes


class SpanIndex:
    """Index over concatenated texts; ``starts[c, r]`` is the offset of column ``c``, row ``r``."""

    def __init__(self, *columns: pa.Array) -> None:
        texts = [text for column in columns for text in column.to_pylist()]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.lengths = lengths.reshape(len(columns), -1)
        self.starts = lengths_to_offsets(lengths)[:-1].reshape(len(columns), -1)
        char_codes = code_points("".join(texts))
        self._arrays = [_PrefixHashes(char_codes, prime) for prime in PRIMES]

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.stack(
            [array.spans(starts, lengths) for array in self._arrays], axis=-1
        )

    def fingerprints(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return a 24-digit hex fingerprint for each span."""
        hashes = self._hashes(starts, lengths).astype(">u4")
        return pa.array([residues.tobytes().hex() for residues in hashes], pa.string())

    def equal(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return whether the spans starting at ``left`` and ``right`` contain the same text."""
        return (self._hashes(left, lengths) == self._hashes(right, lengths)).all(
            axis=-1
        )

    def extension(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limits: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Return the longest common extension of each pair of positions, capped at ``limits``."""
        low, high = np.zeros_like(limits), limits
        while (low < high).any():
            mid = (low + high + 1) // 2
            shift = mid if backward else 0
            is_match = self.equal(left - shift, right - shift, mid)
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid - 1)
        return low

    def shared(
        self, starts: np.ndarray, lengths: np.ndarray, widths: np.ndarray
    ) -> np.ndarray:
        """Count the characters covered by spans common to each row's two substrings.

        Spans of the row's width are compared at every position. The n-th occurrence of a span is
        paired with its n-th occurrence in the other substring, and the lower coverage is returned.
        """
        counts = np.where(lengths.min(axis=0) >= widths, lengths - widths + 1, 0)
        positions = _concat_ranges(starts.ravel(), counts.ravel())
        rows = np.repeat(
            np.tile(np.arange(len(widths), dtype=np.uint32), 2), counts.ravel()
        )

        # Prefilter on a few bits of one hash to drop most unmatched spans, with no false negatives.
        buckets = self._arrays[0].many_spans(
            positions, widths[rows]
        ) + rows * np.uint32(BASE)
        buckets &= (1 << min((8 * len(buckets)).bit_length(), 28)) - 1
        left, right = np.split(buckets, [counts[0].sum()])
        in_right = np.isin(left, right, kind="table")
        in_left = np.isin(right, left, kind="table")
        is_candidate = np.concatenate([in_right, in_left])
        positions, rows = positions[is_candidate], rows[is_candidate]

        keys = [
            *(array.many_spans(positions, widths[rows]) for array in self._arrays),
            rows,
        ]
        order = np.lexsort(keys)
        is_group_start = np.arange(len(rows)) == 0
        for key in keys:
            is_group_start[1:] |= np.diff(key[order]) != 0
        group_starts = np.flatnonzero(is_group_start)
        n_left = np.add.reduceat(order < in_right.sum(), group_starts, dtype=np.int64)
        n_pairs = np.minimum(n_left, np.diff(group_starts, append=len(order)) - n_left)

        def count_covered_chars(first_occurrences: np.ndarray) -> np.ndarray:
            paired = np.sort(order[_concat_ranges(first_occurrences, n_pairs)])
            coverage = widths[rows[paired]]
            coverage[:-1] = np.minimum(coverage[:-1], np.diff(positions[paired]))
            return np.bincount(rows[paired], coverage, len(widths)).astype(np.int64)

        return np.minimum(
            count_covered_chars(group_starts),
            count_covered_chars(group_starts + n_left),
        )


def _place(value: Column | int) -> Column:
    return greatest(lit(value).cast("long"), lit(0))


def fingerprint(text: Column | str) -> Column:
    """Return a 24-digit hex fingerprint of the whole text; equal texts get equal fingerprints."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        index = SpanIndex(texts)
        return index.fingerprints(index.starts[0], index.lengths[0])

    return make_batched_udf(hash_texts, "string", MIB)(sanitize_text(text))


def span_fingerprints(
    text: Column | str, starts: Column, length: Column | int
) -> Column:
    """Return the ``fingerprint`` of the ``length`` characters at each position in ``starts``.

    Spans are truncated at the end of the text. A null or negative start or length is treated as 0,
    and a null array as empty.
    """

    def hash_spans(texts: pa.Array, positions: pa.Array, widths: pa.Array) -> pa.Array:
        index = SpanIndex(texts)
        rows = positions.value_parent_indices().to_numpy()
        clamped_starts = np.minimum(
            positions.flatten().to_numpy(), index.lengths[0, rows]
        )
        lengths = np.minimum(
            widths.to_numpy()[rows], index.lengths[0, rows] - clamped_starts
        )
        hashes = index.fingerprints(index.starts[0, rows] + clamped_starts, lengths)
        return list_column(
            hashes, lengths_to_offsets(positions.value_lengths().to_numpy())
        )

    positions = transform(coalesce(starts, F.array()), lambda start: _place(start))
    hash_udf = make_batched_udf(hash_spans, "array<string>", MIB)
    return hash_udf(sanitize_text(text), positions, _place(length))


def longest_common_extension(
    text: Column | str,
    start: Column | int,
    other: Column | str,
    other_start: Column | int,
) -> Column:
    """Return how many consecutive characters match in two texts, from the given start positions.

    A null or negative position is treated as 0. A position past the end of its text returns 0.
    """

    def extend(
        texts: pa.Array, other_texts: pa.Array, *positions: pa.Array
    ) -> pa.Array:
        index = SpanIndex(texts, other_texts)
        clamped_starts = np.minimum(
            [position.to_numpy() for position in positions], index.lengths
        )
        limits = (index.lengths - clamped_starts).min(axis=0)
        return pa.array(index.extension(*(index.starts + clamped_starts), limits))

    extension_udf = make_batched_udf(extend, "long", MIB)
    return extension_udf(
        sanitize_text(text), sanitize_text(other), _place(start), _place(other_start)
    )


def _compare_text_batch(
    texts: pa.Array, other_texts: pa.Array, min_span: int
) -> pa.Array:
    index = SpanIndex(texts, other_texts)
    min_lengths = index.lengths.min(axis=0)
    max_lengths = index.lengths.max(axis=0)
    prefix = index.extension(*index.starts, min_lengths)
    suffix = index.extension(
        *(index.starts + index.lengths), min_lengths - prefix, backward=True
    )
    middle_lengths = index.lengths - prefix - suffix
    widths = np.clip(middle_lengths.max(axis=0) // 2, 1, min_span)
    overlap = (
        prefix + suffix + index.shared(index.starts + prefix, middle_lengths, widths)
    )
    # Keep the similarity below 1 for texts that contain the same spans in a different order.
    overlap = np.minimum(overlap, max_lengths - (prefix < max_lengths))
    return struct_column(
        fingerprint=index.fingerprints(index.starts[0], index.lengths[0]),
        other_fingerprint=index.fingerprints(index.starts[1], index.lengths[1]),
        prefix=prefix,
        suffix=suffix,
        likeness=np.where(max_lengths > 0, overlap / np.maximum(max_lengths, 1), 1.0),
    )


def compare(text: Column | str, other: Column | str, min_span: int = 12) -> Column:
    """Locate the region in which two texts differ, such as two versions of a page.

    Returns a struct of ``fingerprint`` and ``other_fingerprint``, the lengths of the common
    ``prefix`` and of the remainder's common ``suffix``, and the similarity score ``likeness``: the
    fraction of the longer text covered by the prefix, the suffix and all shared spans between them,
    in any order. The score is 1 if and only if the texts are equal, including when both are empty.

    Unrelated texts also share letters and short words, so a span must be at least ``min_span``
    characters long, or half the longer section between prefix and suffix if that is less.
    """
    if min_span < 1:
        raise ValueError("A shared stretch needs min_span >= 1")

    def compare_texts(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        return _compare_text_batch(texts, other_texts, min_span)

    fields = "fingerprint string, other_fingerprint string, prefix long, suffix long"
    compare_udf = make_batched_udf(compare_texts, f"{fields}, likeness double", 2 * MIB)
    return compare_udf(sanitize_text(text), sanitize_text(other))
