"""Near-duplicate detection using SimHash fingerprints.

See Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007. Fingerprints are
deduplicated before comparison, so a large group of identical documents costs a single entry.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from quayside.llm.batches import make_batched_udf, sanitize_text
from quayside.llm.groups import deduplicate_groups, row_key
from quayside.llm.hamming import BITS, find_hamming_edges
from quayside.operators.components import connected_components
from quayside.operators.joins import lookup_join
from quayside.storage.scratch import store

_SEED = 42


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the full text: the bitwise majority of its shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms one shingle. Null or blank text hashes to zero. Tied bits are 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return make_batched_udf(fingerprint_batch, "long")(sanitize_text(text))


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return ``row_key``, ``fingerprint`` and ``first`` (min group key, null for singletons)."""
    fingerprints = store(
        docs.select(
            row_key().alias("row_key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    ).rows
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(
            F.min("row_key").alias("own"), count("*").alias("copies")
        )
    ).rows
    components = connected_components(find_hamming_edges(distinct, radius))
    members = store(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .select(
            "fingerprint",
            "own",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    min_keys = members.rows.groupBy("component").agg(F.min("own").alias("first"))
    labels = lookup_join(members.rows, min_keys, ["component"]).select(
        "fingerprint", "first"
    )
    return lookup_join(fingerprints, members.same_size(labels), ["fingerprint"])


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance ``radius``.

    Returns ``doc_id``, the signed ``fingerprint`` and ``component_id`` for every row. The component
    id is the smallest id in the group, with nulls first. Null and blank texts have fingerprint
    zero and are grouped like any other text. Duplicate rows get the same result.
    """
    return _group_near_duplicates(docs, shingle_words, radius).select(
        "row_key.doc_id",
        "fingerprint",
        coalesce("first", "row_key")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row per group, choosing the smallest id and preserving all columns."""
    members = _group_near_duplicates(docs, shingle_words, radius).filter(
        col("first").isNotNull()
    )
    return deduplicate_groups(
        docs, members.withColumn("stays", col("row_key") == col("first"))
    )
