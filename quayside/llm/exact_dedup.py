"""Exact deduplication by exchanging Golomb-coded fingerprints.

Most documents are unique, and about two bytes per document are enough to prove it:

1. Each partition sorts and compresses short fingerprints of its texts and sends them to their
   owners, the reducers responsible for each fingerprint range.
2. Each owner replies to every message with a bitmap of the fingerprints seen in other messages too.
3. Only texts flagged in a bitmap, or duplicated locally, are shuffled and compared byte by byte.

See Sanders, Schlag and Müller, "Communication efficient algorithms for fundamental big data
problems", 2013.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    getbit,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    sha2,
    shiftright,
)

from quayside.llm import golomb
from quayside.llm.arrays import (
    flat_values,
    list_column,
    lengths_to_offsets,
    offsets_to_row_indices,
    struct_column,
)
from quayside.llm.batches import MIB, make_batched_udf, rebatch
from quayside.llm.groups import deduplicate_groups, row_key, filter_by_keys
from quayside.operators.joins import lookup_join, salted_join
from quayside.storage.scratch import store

# Only ``code`` and its header are shuffled to the owner. ``rows`` is joined to the reply later;
# ``slot`` is the index of a row's fingerprint within the message.
_MESSAGE_SCHEMA = """
    owner long, count long, code binary,
    rows array<struct<
        row_key: struct<doc_id: long, text_hash: long>, digest: binary, slot: int, repeated: boolean
    >>
"""
# About 100,000 digests are sorted and sent per batch.
_SENDER_BYTES = 28 * MIB


def _lower_ascii(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts.fill_null(""))


def _digest_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = flat_values(_lower_ascii(batch["text"]))
    digests = [hashlib.sha256(text).digest() for text in np.split(data, offsets[1:-1])]
    return pa.record_batch({"row_key": batch["row_key"], "digest": digests})


@dataclass(frozen=True)
class _FingerprintExchange:
    """Exchanges fingerprints: pairs of an owner and a value below ``universe``, from a digest."""

    n_owners: int
    universe: int

    def _messages(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        digest_prefixes = flat_values(batch["digest"], "<u8")[0][::4]
        fingerprints = (digest_prefixes % (self.n_owners * self.universe)).astype(
            np.int64
        )
        batch = batch.take(np.argsort(fingerprints))
        distinct, frequencies = np.unique(fingerprints, return_counts=True)
        owners, counts = np.unique(distinct // self.universe, return_counts=True)
        offsets = lengths_to_offsets(counts)
        slots = np.arange(len(distinct)) - offsets[offsets_to_row_indices(offsets)]
        row_metadata = struct_column(
            row_key=batch["row_key"],
            digest=batch["digest"],
            slot=np.repeat(slots, frequencies).astype(np.int32),
            repeated=np.repeat(frequencies > 1, frequencies),
        )
        values_by_owner = np.split(distinct % self.universe, offsets[1:-1])
        return pa.record_batch(
            {
                "owner": owners,
                "count": counts,
                "code": [
                    golomb.encode(values, self.universe) for values in values_by_owner
                ],
                "rows": list_column(
                    row_metadata, lengths_to_offsets(frequencies)[offsets]
                ),
            }
        )

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode a partition's texts as messages, deduplicating fingerprints within each batch."""
        digests = map(_digest_batch, rebatch(batches, 4 * MIB))
        return map(self._messages, rebatch(digests, _SENDER_BYTES))

    def answer(self, messages: pa.Table) -> pa.Table:
        """Return a bitmap for each of an owner's messages, flagging fingerprints seen in others."""
        counts = messages["count"].to_pylist()
        codes = zip(messages["code"].to_pylist(), counts)
        values = np.concatenate(
            [golomb.decode(code, n, self.universe) for code, n in codes]
        )
        _, inverse, sender_counts = np.unique(
            values, return_inverse=True, return_counts=True
        )
        offsets = lengths_to_offsets(counts)
        word_offsets = lengths_to_offsets((np.array(counts) + 63) // 64)
        padding = (64 * word_offsets - offsets)[offsets_to_row_indices(offsets)]
        bits = np.zeros(64 * word_offsets[-1], bool)
        bits[np.arange(len(values)) + padding] = sender_counts[inverse] > 1
        bitmaps = list_column(
            np.packbits(bits, bitorder="little").view("<i8"), word_offsets
        )
        return pa.table({"message": messages["message"], "bitmap": bitmaps})


def flag_duplicate_candidates(
    docs: DataFrame, false_alarm_rate: float, fingerprints_per_owner: int
) -> DataFrame:
    """Return each row's ``row_key``, ``digest`` and a ``suspect`` flag for duplicate candidates."""
    n_docs = max(docs.count(), 1)
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_owners = max(n_partitions, math.ceil(n_docs / fingerprints_per_owner))
    exchange = _FingerprintExchange(
        n_owners, math.ceil(n_docs / n_owners / false_alarm_rate)
    )
    messages_df = store(
        docs.select(row_key().alias("row_key"), col("text").cast("string"))
        .mapInArrow(lambda batches: exchange.send(batches), _MESSAGE_SCHEMA)
        .withColumn("message", monotonically_increasing_id())
    ).rows
    bitmaps_df = (
        messages_df.drop("rows")
        .groupBy("owner")
        .applyInArrow(
            lambda messages: exchange.answer(messages),
            "message long, bitmap array<long>",
        )
    )
    is_flagged = getbit(get("bitmap", shiftright("slot", 6)), col("slot") % 64) == 1
    return (
        lookup_join(
            messages_df.select("message", "rows"), bitmaps_df, ["message"], "inner"
        )
        .select("bitmap", inline("rows"))
        .select("row_key", "digest", (col("repeated") | is_flagged).alias("suspect"))
    )


def _verify_candidates(docs: DataFrame, flagged_df: DataFrame) -> DataFrame:
    """Group candidates by their normalised bytes and add each group's ``keeper`` and ``group_size``.

    Duplicates are aggregated map-side before the shuffle, and the join back is salted against skew.
    """
    normalised = make_batched_udf(_lower_ascii, "string")(col("text").cast("string"))
    candidates_df = store(
        filter_by_keys(
            docs, store(flagged_df.filter("suspect").select("row_key"))
        ).select(row_key().alias("row_key"), normalised.cast("binary").alias("bytes"))
    ).rows
    groups_df = store(
        candidates_df.groupBy("bytes").agg(
            F.max("row_key").alias("keeper"), count("*").alias("group_size")
        )
    ).rows
    return salted_join(candidates_df, groups_df, ["bytes"], "inner")


def exact_duplicates(
    docs: DataFrame,
    false_alarm_rate: float = 1 / 1024,
    fingerprints_per_owner: int = 1 << 21,
) -> DataFrame:
    """Group texts that are equal after ASCII lowercasing, and select the largest id in each group.

    Returns, for every row, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised
    text's ``text_sha256``. A null text is treated as empty and a null id as the smallest. Identical
    rows all count toward ``group_size`` and get the same result.

    ``false_alarm_rate`` is the false positive rate: the fraction of unique texts that get verified.
    ``fingerprints_per_owner`` bounds an owner's memory use. Neither affects the result.
    """
    flagged_df = flag_duplicate_candidates(
        docs, false_alarm_rate, fingerprints_per_owner
    )
    unique_df = flagged_df.filter(~col("suspect")).select(
        "row_key",
        col("row_key").alias("keeper"),
        lit(1).cast("long").alias("group_size"),
        lower(F.hex("digest")).alias("text_sha256"),
    )
    verified_df = _verify_candidates(docs, flagged_df).withColumn(
        "text_sha256", sha2("bytes", 256)
    )
    return unique_df.unionByName(verified_df.drop("bytes")).select(
        "row_key.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("row_key") == col("keeper")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    false_alarm_rate: float = 1 / 1024,
    fingerprints_per_owner: int = 1 << 21,
) -> DataFrame:
    """Keep exactly one row per ``exact_duplicates`` group, preserving all columns."""
    verified_df = _verify_candidates(
        docs, flag_duplicate_candidates(docs, false_alarm_rate, fingerprints_per_owner)
    )
    is_canonical = col("row_key") == col("keeper")
    return deduplicate_groups(
        docs, verified_df.filter("group_size > 1").withColumn("stays", is_canonical)
    )
