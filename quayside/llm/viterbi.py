"""Vectorized Viterbi segmentation for batches of equal-length words.

Each step advances all words by one character. Hashes of the substrings ending at that position are
looked up in the sorted piece keys, and an argmax over each word's candidates selects its best last
piece. The segmentation is then recovered by following the backpointers from the end.

For a unigram model, the best path has the highest total score. BPE scores are only merge ranks, and
the BPE segmentation is the unique path on which every pair of adjacent pieces is reproduced when
encoded in isolation. All other transitions are therefore disallowed for BPE models.
"""

from __future__ import annotations

import math
from functools import cache
from itertools import pairwise

import numpy as np

from quayside.llm.arrays import lookup_sorted
from quayside.llm.piece_model import HASH_MULTIPLIER, PieceModel

_CACHE_BITS = 21
# One vectorized step costs as much as this many scalar steps. This only matters for outliers,
# such as a letter repeated a million times, with no words of equal length to amortize the cost.
_MIN_WORDS = 16
_LONG_WORD_THRESHOLD = 1024


class _MergeRule:
    """Checks which pieces may be adjacent under BPE, using a fixed-size cache of pairs."""

    def __init__(self, model: PieceModel) -> None:
        self._pieces = model.pieces
        self._scores = dict(zip(model.pieces, model.scores.tolist()))
        # Each cache slot holds 2 * pair_id, plus 1 if the pair is allowed.
        self._memo = np.full(1 << _CACHE_BITS, -1)

    def stay_apart(self, pair_id: int) -> bool:
        """Return whether running BPE on a pair's concatenated text yields the same two pieces."""
        left, right = (
            self._pieces[piece_id] for piece_id in divmod(pair_id, len(self._pieces))
        )
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            best = scores.index(max(scores))
            if scores[best] == -math.inf:
                break
            symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
        return symbols == [piece for piece in (left, right) if piece]

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of allowed id pairs. The unknown piece is empty and also means no piece."""
        pair_ids = left.astype(np.int64) * len(self._pieces) + right
        slots = (
            pair_ids.view(np.uint64) * np.uint64(HASH_MULTIPLIER) >> 64 - _CACHE_BITS
        ).view(np.int64)
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pair_ids)
        if len(misses):
            new_ids, inverse = np.unique(pair_ids[misses], return_inverse=True)
            entries[misses] = (
                2 * new_ids + list(map(self.stay_apart, new_ids.tolist()))
            )[inverse]
            self._memo[slots[misses]] = entries[misses]
        return entries & 1 == 1


class Segmenter:
    """Segments words into subword pieces using the given model."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._rule = _MergeRule(model) if model.merges_pairs else None

    def _forward(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the id and width of the best last piece for each end position in each word."""
        model = self._model
        length, n_words = words.shape
        all_rows = np.arange(n_words)
        path_scores = np.zeros((length + 1, n_words))
        last_ids = np.full((length + 1, n_words), model.unknown, np.int32)
        last_widths = np.zeros((length + 1, n_words), np.int16)

        # Word index, width and hash of each substring that ends here and is a prefix of a piece.
        rows = all_rows[:0]
        widths = all_rows[:0]
        hashes = np.empty(0, np.uint64)
        zeros = np.zeros(n_words, int)
        ones = np.ones(n_words, np.uint64)
        for end in range(1, length + 1):
            rows = np.concatenate([all_rows, rows])
            widths = np.concatenate([zeros, widths]) + 1
            hashes = (
                np.concatenate([ones, hashes]) * np.uint64(HASH_MULTIPLIER)
                + words[end - 1][rows]
            )
            key_indices = lookup_sorted(model.keys, hashes)
            is_prefix = key_indices >= 0
            ids = np.where(is_prefix, model.ids[key_indices], -1)
            ids[:n_words][ids[:n_words] < 0] = model.unknown

            hits = np.flatnonzero(ids >= 0)
            predecessors = (end - widths[hits]) * n_words + rows[hits]
            scores = path_scores.take(predecessors) + model.scores[ids[hits]]
            if self._rule:
                scores[~self._rule.allows(last_ids.take(predecessors), ids[hits])] = (
                    -np.inf
                )

            # Order candidates longest first so that argmax breaks ties by length.
            max_width = widths[-1]
            cells = rows[hits], max_width - widths[hits]
            candidates = np.full((n_words, max_width), -np.inf)
            candidate_ids = np.empty((n_words, max_width), np.int32)
            candidates[cells], candidate_ids[cells] = scores, ids[hits]
            best = candidates.argmax(axis=1)
            path_scores[end], last_ids[end] = (
                candidates[all_rows, best],
                candidate_ids[all_rows, best],
            )
            last_widths[end] = max_width - best
            rows = rows[is_prefix]
            widths = widths[is_prefix]
            hashes = hashes[is_prefix]
        return last_ids, last_widths

    def _forward_alone(self, code_points: np.ndarray) -> tuple[list[int], list[int]]:
        """Run the scalar equivalent of ``_forward`` on a single word."""
        model = self._model
        word = code_points.tobytes().decode("utf-32-le")
        vocab = {piece: n for n, piece in enumerate(model.pieces)}
        scores = model.scores.tolist()
        is_allowed = cache(self._rule.stay_apart) if self._rule else lambda _: True
        path_scores = [0.0]
        last_ids = [model.unknown]
        last_widths = [0]
        for end in range(1, len(word) + 1):
            best = (-math.inf, 1, model.unknown)
            for start in range(max(end - model.longest, 0), end):
                piece_id = vocab.get(
                    word[start:end], model.unknown if start == end - 1 else None
                )
                if piece_id is not None and is_allowed(
                    last_ids[start] * len(scores) + piece_id
                ):
                    best = max(
                        best,
                        (path_scores[start] + scores[piece_id], end - start, piece_id),
                    )
            for column, value in zip((path_scores, last_widths, last_ids), best):
                column.append(value)
        return last_ids, last_widths

    def segment(self, words: np.ndarray) -> np.ndarray:
        """Return the piece id starting at each code point, or -1. Each column is one word."""
        if len(words) >= _LONG_WORD_THRESHOLD and words.shape[1] < _MIN_WORDS:
            last_ids, last_widths = np.stack(
                list(map(self._forward_alone, words.T)), axis=-1
            )
        else:
            last_ids, last_widths = self._forward(words)
        piece_ids = np.full(words.shape, -1, np.int32)
        rows = np.arange(words.shape[1])
        ends = np.full(words.shape[1], len(words))
        while len(rows):
            starts = ends - last_widths[ends, rows]
            piece_ids[starts, rows] = last_ids[ends, rows]
            rows, ends = rows[starts > 0], starts[starts > 0]
        return piece_ids
