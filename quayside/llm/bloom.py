"""A Bloom filter stored as a table, so that Spark builds, broadcasts and probes it without Python.

Each row is a block of eight 64-bit words. A key hashes to one block and sets one bit in each of its
words, so a probe is a single join. See Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters", 2007.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from quayside.operators.joins import BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES
from quayside.storage.scratch import MaterializedResult, store

_WORDS = [f"_word{i}" for i in range(8)]
# 16 bits per key gives a false positive rate of about 1 in 1,000.
_KEYS_PER_BLOCK = 32
# Covers the words, the block index and the per-row hash table overhead.
_BLOCK_BYTES = 104


def _block(key_col: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key_col), n_blocks)


def _bit_masks(key_col: str) -> list[Column]:
    """Return a key's bit position in each word, using a hash independent of the block hash."""
    key_hash = xxhash64(lit(1), key_col)
    return [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_WORDS))
    ]


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter, with no false negatives and few false positives."""

    blocks: DataFrame
    n_blocks: int

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add ``output_col``, true if the row's key may be in the filter. Requires no shuffle."""
        bit_checks = (
            getbit(word, bit).eqNullSafe(1)
            for word, bit in zip(_WORDS, _bit_masks(key_col))
        )
        return (
            df.withColumn("_block", _block(key_col, self.n_blocks))
            .join(broadcast(self.blocks), "_block", "left")
            .withColumn(output_col, reduce(and_, bit_checks))
            .drop("_block", *_WORDS)
        )


def build_bloom_filter(table: MaterializedResult, key_col: str) -> BloomFilter:
    """Build a Bloom filter from a table's keys, treating null as a regular key.

    Its size is capped at the session's broadcast limit; 64 MiB holds 20 million keys. Beyond that
    capacity the false positive rate rises, but there are still no false negatives.
    """
    conf = table.rows.sparkSession.conf
    max_bytes = int(conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))
    n_blocks = max(
        min(-(-table.n_rows // _KEYS_PER_BLOCK), max_bytes // _BLOCK_BYTES), 1
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), bit)
        for bit in _bit_masks(key_col)
    )
    blocks_df = table.rows.groupBy(_block(key_col, n_blocks).alias("_block")).agg(
        *(bit_or(mask).alias(word) for word, mask in zip(_WORDS, masks))
    )
    return BloomFilter(store(blocks_df).rows, n_blocks)
