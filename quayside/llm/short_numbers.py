"""Compact encodings for transferring and storing 64-bit integers that are mostly small."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import binary_column, flat_values, lengths_to_offsets

# Header of a compressed buffer: the value count and the byte width of the largest value.
_HEADER_FORMAT = "<QB"


def compress(values: np.ndarray) -> bytes:
    """Compress non-negative integers."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    # Split into byte planes, which compress well because the high bytes are nearly all zero.
    planes = values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T[:width]
    compressed = pa.compress(np.concatenate(list(planes)), "zstd", asbytes=True)
    return struct.pack(_HEADER_FORMAT, len(values), width) + compressed


def decompress(cell: pa.BinaryScalar) -> np.ndarray:
    """Decompress integers into the smallest unsigned dtype that holds them."""
    compressed = cell.as_buffer()
    size, width = struct.unpack_from(_HEADER_FORMAT, compressed)
    planes = pa.decompress(
        compressed[struct.calcsize(_HEADER_FORMAT) :], size * width, "zstd"
    )
    high_plane, *lower_planes = np.frombuffer(planes, np.uint8).reshape(width, size)[
        ::-1
    ]
    values = high_plane.astype(np.min_scalar_type(256**width - 1))
    for plane in lower_planes:
        values <<= 8
        values |= plane
    return values


def delta_encode(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Replace each key with its delta from the previous key, keeping each row's first key as is."""
    deltas = np.diff(keys, prepend=np.uint64(0))
    row_starts = offsets[:-1]
    deltas[row_starts] = keys[row_starts]
    return deltas


def delta_decode(deltas: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Invert ``delta_encode``. Both functions require non-empty rows."""
    row_sums = np.add.reduceat(deltas, offsets[:-1])
    keys = deltas.copy()
    keys[offsets[1:-1]] -= row_sums[:-1]
    return np.cumsum(keys, out=keys)


def packed_schema(name: str) -> str:
    """Return the DDL schema of the columns produced by ``pack``."""
    return f"{name} binary, {name}_width tinyint, {name}_large binary"


def pack(name: str, values: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Pack 64-bit integers into rows, using the byte width with the smallest estimated output.

    Values are stored as ``value + 1``. Zero marks an overflow, stored separately at full width.
    """
    values = values.view(np.uint64)
    sample = values[:: len(values) // 1000 + 1]
    width = min(
        range(1, 9), key=lambda n: n * len(sample) + 8 * np.sum(sample >= 256**n - 1)
    )
    overflow_indices = np.flatnonzero(values >= 256**width - 1)
    encoded = (values + 1).astype("<u8", copy=False)
    encoded[overflow_indices] = 0
    low_bytes = np.ndarray(len(encoded), f"V{width}", encoded, strides=8)
    return {
        name: binary_column(low_bytes.copy().view(np.uint8), offsets * width),
        f"{name}_width": pa.array(np.full(len(offsets) - 1, width, np.int8)),
        f"{name}_large": binary_column(
            values.take(overflow_indices), np.searchsorted(overflow_indices, offsets)
        ),
    }


def unpack(name: str, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack rows into unsigned integers and row offsets. Byte widths may differ between rows."""
    widths = table[f"{name}_width"].to_numpy()
    lengths = pc.binary_length(table[name]).to_numpy() // widths
    values = np.empty(lengths.sum(), np.uint64)
    for width in np.unique(widths).tolist():
        has_width = widths == width
        low_bytes, _ = flat_values(table[name].filter(has_width))
        padded = np.append(low_bytes, np.zeros(8, np.uint8))
        strided_view = np.ndarray(len(low_bytes) // width, "<u8", padded, strides=width)
        values[np.repeat(has_width, lengths)] = strided_view & np.uint64(256**width - 1)
    overflow_indices = np.flatnonzero(values == 0)
    values -= 1
    values[overflow_indices] = flat_values(table[f"{name}_large"], np.uint64)[0]
    return values, lengths_to_offsets(lengths)
