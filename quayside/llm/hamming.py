"""Similarity search that links all 64-bit fingerprints within a small Hamming distance.

Fingerprints that differ in at most ``radius`` bits match on two of ``radius + 2`` bit groups, so
they are bucketed by each pair of groups and compared only within a bucket. Oversized buckets are
split the same way, on the bits where their members may still differ. Neither step loses a match.

Comparison within a bucket is bit-sliced: each machine word holds one bit from 64 fingerprints, so
a few bitwise operations update 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from quayside.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from quayside.operators.joins import lookup_join
from quayside.storage.scratch import store

BITS = 64
_LANES = 64
_ALL_LANES = ~np.uint64(0)
_PLANES_BETWEEN_CHECKS = 8


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose: bit ``l`` of ``planes[b, k]`` is bit ``b`` of fingerprint ``64 * k + l``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    planes = np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(planes).view(np.uint64)


def find_close_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs ``i < j < stops[i]`` with Hamming distance at most ``radius``."""
    planes = _to_bit_planes(fingerprints)
    starts = np.arange(1, len(stops) + 1)
    n_blocks = np.where(starts < stops, (stops - 1) // _LANES - starts // _LANES + 1, 0)
    offsets = lengths_to_offsets(n_blocks)
    probes = offsets_to_row_indices(offsets)
    blocks = starts[probes] // _LANES + np.arange(len(probes)) - offsets[probes]
    lanes_before = np.maximum(starts[probes] - _LANES * blocks, 0).astype(np.uint64)
    lanes_after = np.maximum(_LANES * (blocks + 1) - stops[probes], 0).astype(np.uint64)
    active_lanes = (_ALL_LANES << lanes_before) & (_ALL_LANES >> lanes_after)

    # Row d holds bit d of 64 counters, initialized to overflow once a distance exceeds the radius.
    bit_positions = np.arange(max(radius.bit_length(), 1))
    initial_bits = np.where(~radius >> bit_positions & 1, _ALL_LANES, np.uint64(0))
    counters = np.repeat(initial_bits[:, None], len(probes), axis=1)

    for start_bit in range(0, BITS, _PLANES_BETWEEN_CHECKS):
        probe_bits = fingerprints[probes]
        for bit in range(start_bit, start_bit + _PLANES_BETWEEN_CHECKS, 2):
            a, b = (
                planes[n][blocks] ^ (probe_bits >> n & 1) * _ALL_LANES
                for n in (bit, bit + 1)
            )
            # Carry-save adder: add two bit planes and propagate a single carry.
            partial_sum = a ^ b
            carry = a & b | partial_sum & counters[0]
            counters[0] ^= partial_sum
            for counter_plane in counters[1:]:
                counter_plane ^= carry
                carry &= ~counter_plane
            active_lanes &= ~carry
        active = np.flatnonzero(active_lanes)
        probes, blocks, active_lanes = (
            probes[active],
            blocks[active],
            active_lanes[active],
        )
        counters = counters[:, active]

    matches, lanes = np.nonzero(_unpack_bits(active_lanes))
    return probes[matches], _LANES * blocks[matches] + lanes


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and bucket offsets from sorted batches without splitting any bucket."""
    rows = np.empty((0, 3), np.int64)
    for batch in batches:
        columns = [batch[name].to_numpy() for name in ("mask", "shared", "fingerprint")]
        rows = np.concatenate([rows, np.column_stack(columns)])
        offsets = np.flatnonzero(
            np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]
        )
        yield rows[: offsets[-1], 2], offsets
        rows = rows[offsets[-1] :]
    yield rows[:, 2], np.array([0, len(rows)])


def _find_spanning_edges(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Link each fingerprint to its component root in the bucket instead of emitting all pairs."""
    stops = offsets[1:][offsets_to_row_indices(offsets)]
    left, right = find_close_pairs(fingerprints.astype(np.uint64), stops, radius)
    roots = fingerprints[_find_component_roots(len(fingerprints), left, right)]
    return pa.record_batch({"node": fingerprints, "other": roots}).filter(
        fingerprints != roots
    )


def _build_bucket_masks(stride: int, radius: int) -> list[int]:
    """Return a mask per pair of ``radius + 2`` groups, filled round-robin ``stride`` bits each."""
    bit_groups = np.arange(BITS) // stride % (radius + 2)
    mask_bits = [
        np.isin(bit_groups, pair) for pair in combinations(range(radius + 2), 2)
    ]
    return np.unique(
        np.packbits(mask_bits, axis=1, bitorder="little").view(np.int64)
    ).tolist()


def assign_buckets(fingerprints: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Explode fingerprints into buckets keyed by ``mask`` and the masked bits (``shared``)."""
    bucket_cols = ["mask", "shared"]
    entries = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    finalized, stride = [], 1
    while True:
        masks = [
            col("mask").bitwiseOR(mask) for mask in _build_bucket_masks(stride, radius)
        ]
        entries = entries.select("fingerprint", explode(array(*masks)).alias("mask"))
        entries = entries.withColumn(
            "shared", col("fingerprint").bitwiseAND(col("mask"))
        )
        stride *= radius + 2
        if stride >= BITS:
            break
        oversized = store(
            entries.groupBy(*bucket_cols).count().filter(col("count") > bucket_size)
        )
        if not oversized.n_rows:
            break
        joined = lookup_join(entries, oversized, bucket_cols)
        finalized.append(joined.filter(col("count").isNull()).drop("count"))
        entries = joined.filter(col("count").isNotNull())
    return reduce(DataFrame.unionByName, finalized, entries)


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int = 4096
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connected components as all pairs in ``radius``.

    ``fingerprints`` must be unique on ``fingerprint``. Buckets larger than ``bucket_size`` are
    split; at radius 2, the final split leaves at most 256 fingerprints in any bucket.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(*chunk, radius)
            for chunk in _iter_complete_buckets(batches)
        )

    return (
        assign_buckets(fingerprints, radius, bucket_size)
        .repartition("mask", "shared")
        .sortWithinPartitions("mask", "shared", "fingerprint")
        .mapInArrow(find_edges, "node long, other long")
    )
