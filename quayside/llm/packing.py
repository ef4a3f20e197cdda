"""Pack documents into full training sequences with balanced compute cost.

With attention masked between documents, a piece of ``n`` tokens costs ``n + attention * n * n``.
Sequences of equal length can therefore vary widely in cost, and the most expensive one determines
the training step time. Pieces are assigned longest first to the lowest-cost sequence they fit in.

Each task packs its own partition, one pool (batch of documents) at a time, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from quayside.llm.arrays import binary_column, lengths_to_offsets
from quayside.llm.batches import MIB, rebatch, sanitize_text
from quayside.llm.token_ids import TextEncoder

# A transformer layer with hidden size d costs 24 * d * d FLOPs per token and 4 * d per token pair.
# This is the ratio of pair cost to token cost for d = 1024.
DEFAULT_ATTENTION = 1 / (6 * 1024)

_PIECES_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary
"""
_SEQUENCE_BITS_PER_PARTITION = 32


def bin_pack(lengths: list[int], capacity: int, attention: float) -> np.ndarray:
    """Pack documents into the fewest sequences; return (document, start, length, sequence, offset).

    Long documents are first split into full sequences. A piece that fits in no sequence is split
    to fill the one with the most free space, and the remainder is requeued. Pieces are returned
    in document order.
    """
    placements, pending = [], []
    for doc_index, length in enumerate(lengths):
        remainder = length % capacity
        for start in range(0, length - remainder, capacity):
            placements.append((doc_index, start, capacity, len(placements), 0))
        if remainder:
            pending.append((-remainder, doc_index, length - remainder))
    heapify(pending)

    # Pieces are processed longest first, so a sequence that fits one also fits any later piece.
    eligible_by_cost: list[tuple[float, int, int]] = []
    waiting_by_size = [
        (0, sequence, 0.0)
        for sequence in range(len(placements), -(-sum(lengths) // capacity))
    ]
    while pending:
        neg_length, doc_index, start = heappop(pending)
        length = -neg_length
        while waiting_by_size and waiting_by_size[0][0] + length <= capacity:
            used, sequence, cost = heappop(waiting_by_size)
            heappush(eligible_by_cost, (cost, sequence, used))
        if eligible_by_cost:
            cost, sequence, used = heappop(eligible_by_cost)
        else:
            used, sequence, cost = heappop(waiting_by_size)
            length = capacity - used
            heappush(pending, (neg_length + length, doc_index, start + length))
        placements.append((doc_index, start, length, sequence, used))
        heappush(
            waiting_by_size,
            (used + length, sequence, cost + length + attention * length * length),
        )
    return np.array(sorted(placements), np.int64).reshape(-1, 5)


def _pack_pool(
    pool: pa.RecordBatch,
    encoder: TextEncoder,
    first_sequence_id: int,
    end_id: int,
    capacity: int,
    attention: float,
) -> pa.RecordBatch:
    encoded = encoder.encode(pool["text"])
    ids = np.insert(encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id)
    doc_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
    placements = bin_pack(doc_tokens.tolist(), capacity, attention)
    doc_indices, starts, lengths, sequences, offsets = placements.T
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": first_sequence_id + sequences,
            "offset": offsets,
            "ids": binary_column(
                ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
            ),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    attention: float = DEFAULT_ATTENTION,
    pool_bytes: int = 8 * MIB,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and pack the tokens into sequences.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as
    little-endian uint32 values. Null or empty text yields only ``end_id``. Each row is a separate
    document, including duplicates and rows with a null id. On length ties, the smaller id is first.

    Each pool of ``pool_bytes`` of text leaves less than one sequence of unused capacity. Sequence
    assignment depends on the partitioning of ``docs`` but not on row order within a partition, so
    task retries produce the same pieces.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, n_sequences = None, 0
        for pool in rebatch(batches, pool_bytes):
            encoder = encoder or TextEncoder(tokenizer_broadcast.value)
            first_sequence_id = (
                pool["partition"][0].as_py() << _SEQUENCE_BITS_PER_PARTITION
            ) + n_sequences
            pieces = _pack_pool(
                pool, encoder, first_sequence_id, end_id, capacity, attention
            )
            n_sequences += len(pieces["sequence_id"].unique())
            yield pieces
            # Workers are reused across tasks, and Arrow would otherwise retain this batch's memory.
            del pieces
            pa.default_memory_pool().release_unused()

    return (
        docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("partition", spark_partition_id())
        .mapInArrow(pack_partition, _PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate stored pieces by ``sequence_id`` into ``ids``, ``doc_ids`` and ``lengths``.

    A sequence has at most as many pieces as tokens, so every group is small.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
