"""Golomb-Rice coding of sorted integer sets (Golomb coding with a power-of-two divisor).

Deltas between uniformly distributed values are geometric, so the encoding is within a fraction of a
bit of optimal: about ``log2(universe / count) + 1.5`` bits per value. All remainders are written
first, followed by all unary quotients, so that both sections can be vectorized.
"""

from __future__ import annotations

import numpy as np


def _remainder_bits(count: int, universe: int) -> int:
    return max((universe // max(count, 1)).bit_length() - 1, 0)


def encode(values: np.ndarray, universe: int) -> bytes:
    """Encode ascending integers in the range 0 to ``universe``."""
    width = _remainder_bits(len(values), universe)
    deltas = np.diff(values.astype(np.int64), prepend=0)
    remainders = (deltas[:, None] >> np.arange(width) & 1).astype(np.uint8)
    unary_lengths = (deltas >> width) + 1
    quotients = np.zeros(unary_lengths.sum(), np.uint8)
    quotients[np.cumsum(unary_lengths) - 1] = 1
    return np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()


def decode(encoded: bytes, count: int, universe: int) -> np.ndarray:
    """Decode ``count`` values from the output of ``encode``."""
    width = _remainder_bits(count, universe)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8))
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)
