"""Match many glob patterns at once with a bit-parallel automaton.

Each pattern gets one bit for its start state and one for each character it consumes; all patterns
are packed into as many 64-bit words as needed. Each input character shifts every bit left by one
and keeps those that accept the character (Shift-And). A ``*`` adds a self-loop to the previous
state. See Navarro and Raffinot, "Flexible pattern matching in strings", 2002, chapter 4.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from quayside.llm.arrays import code_points, lookup_sorted, lengths_to_offsets

_WORD_BITS = 64
# Sized so that the states of one block of strings fit in the CPU cache.
_WORDS_PER_BLOCK = 1 << 15


class GlobSet:
    """Globs where ``?`` matches one character and ``*`` zero or more, excluding ``separator``."""

    def __init__(self, patterns: Sequence[str], separator: str) -> None:
        alphabet = sorted({separator, *"".join(patterns)} - {"*", "?"})
        char_to_row = {char: row for row, char in enumerate(alphabet)}
        state_ends = np.cumsum(
            [1 + len(pattern.replace("*", "")) for pattern in patterns], dtype=int
        )
        n_words = int(state_ends.max(initial=0)) // _WORD_BITS + 1

        # The masks have one row per alphabet character, plus a final row for all other characters.
        self._alphabet = code_points("".join(alphabet))
        self._enter, self._stay = np.zeros((2, len(alphabet) + 1, n_words), np.uint64)
        self._initial, self._final = np.zeros((2, n_words), np.uint64)
        self._final_states = state_ends - 1
        wildcard_rows = np.arange(len(alphabet) + 1) != char_to_row[separator]

        state = -1
        for pattern in patterns:
            state += 1
            self._initial[state // _WORD_BITS] |= self._bit(state)
            for char in pattern:
                state += char != "*"
                masks = self._stay if char == "*" else self._enter
                masks[
                    char_to_row.get(char, wildcard_rows), state // _WORD_BITS
                ] |= self._bit(state)
            self._final[state // _WORD_BITS] |= self._bit(state)

    @staticmethod
    def _bit(state: int) -> np.uint64:
        return np.uint64(1 << state % _WORD_BITS)

    def _run(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the active states after each string. Strings must be sorted shortest first."""
        states = np.tile(self._initial, (len(starts), 1))
        for position, n_finished in enumerate(
            np.searchsorted(lengths, np.arange(lengths[-1]), "right")
        ):
            active = states[n_finished:]
            current_symbols = symbols[starts[n_finished:] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> _WORD_BITS - 1
            active[:] = (
                shifted & self._enter[current_symbols]
                | active & self._stay[current_symbols]
            )
        return states

    def first_match(self, strings: Sequence[str]) -> np.ndarray:
        """Return the index of the first pattern that fully matches each string, or -1."""
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        symbols = lookup_sorted(self._alphabet, code_points("".join(strings)))
        starts = lengths_to_offsets(lengths)
        length_order = np.argsort(lengths)
        matches = np.full(len(strings), -1)
        block_size = max(_WORDS_PER_BLOCK // len(self._final), 1)
        for block_start in range(0, len(strings), block_size):
            block = length_order[block_start : block_start + block_size]
            accepted = self._run(symbols, starts[block], lengths[block]) & self._final
            bits = np.unpackbits(accepted.view(np.uint8), axis=1, bitorder="little")
            pattern_indices = np.searchsorted(self._final_states, bits.argmax(axis=1))
            matches[block] = np.where(accepted.any(axis=1), pattern_indices, -1)
        return matches
