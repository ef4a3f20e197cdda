"""Test that compact integer encodings round-trip losslessly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.short_numbers import (
    compress,
    decompress,
    delta_decode,
    pack,
    delta_encode,
    unpack,
)

BOUNDARY_VALUES = [
    0,
    1,
    *(256**n + delta for n in range(1, 8) for delta in (-2, -1, 0)),
    2**64 - 1,
]


@pytest.mark.parametrize(
    "numbers", [[], [0], [255, 3], [256], [2**32, 1], BOUNDARY_VALUES]
)
def test_compression_round_trips(numbers):
    assert (
        decompress(pa.scalar(compress(np.array(numbers, np.uint64)))).tolist()
        == numbers
    )


def test_unpacks_rows_with_mixed_byte_widths():
    widths = [3, 1, 8, 2, 7, 4, 1, 6, 5]
    rows = [[], *([*BOUNDARY_VALUES, *[256**width - 2] * 500] for width in widths)]
    packed_rows = [
        pack("n", np.array(row, np.uint64), np.array([0, len(row)])) for row in rows
    ]
    packed = pa.concat_tables(map(pa.table, packed_rows))
    assert packed["n_width"].to_pylist()[1:] == widths
    numbers, offsets = unpack("n", packed)
    assert [row.tolist() for row in np.split(numbers, offsets[1:-1])] == rows


def test_delta_encoding_resets_for_each_row():
    keys = np.array([5, 6, 2**64 - 1, 7, 0, 9], np.uint64)
    offsets = np.array([0, 3, 4, 6])
    deltas = delta_encode(keys, offsets)
    assert deltas.tolist() == [5, 1, 2**64 - 7, 7, 0, 9]
    assert delta_decode(deltas, offsets).tolist() == keys.tolist()
