"""Deduplication helpers that keep one document per duplicate group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from quayside.llm.bloom import build_bloom_filter
from quayside.operators.joins import fits_broadcast
from quayside.storage.scratch import MaterializedResult, store


def row_key() -> Column:
    """Build a key that identifies a corpus row, even if its ``doc_id`` is null or not unique.

    Keys sort by ``doc_id`` first, with nulls first. Only rows with the same ID and text share one.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def filter_by_keys(
    docs: DataFrame, keys: MaterializedResult, how: str = "left_semi"
) -> DataFrame:
    """Keep the documents whose ``row_key`` is in ``keys``, or exclude them with ``left_anti``.

    A small key table is broadcast. For a large one, only a Bloom filter is broadcast: it resolves
    most non-matching documents map-side, so only possible matches are shuffled for the join.
    """
    keyed_docs = docs.select(row_key().alias("row_key"), struct("*").alias("document"))
    lookup_keys = keys.rows.select("row_key")
    if fits_broadcast(keys):
        return keyed_docs.join(broadcast(lookup_keys), "row_key", how).select(
            "document.*"
        )
    probed = build_bloom_filter(keys, "row_key").probe(keyed_docs, "row_key", "passes")
    # Keys are much smaller than documents, so use a shuffle hash join to avoid sorting documents.
    # Use an outer join because Spark would push a semi or anti join below the Bloom filter.
    key_flags = (
        lookup_keys.distinct().withColumn("listed", lit(True)).hint("shuffle_hash")
    )
    joined = probed.filter("passes").join(key_flags, "row_key", "left")
    filtered = joined.filter(coalesce("listed", lit(False)) == (how == "left_semi"))
    if how == "left_anti":
        filtered = filtered.drop("listed").unionByName(probed.filter(~col("passes")))
    return filtered.select("document.*")


def deduplicate_groups(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Drop all but one row from each duplicate group.

    ``members`` has a ``row_key`` and a ``stays`` flag for each row in a non-singleton group. If
    several rows share the retained key, the one whose remaining columns sort last as JSON is kept.
    """
    key_counts = store(members.groupBy("row_key", "stays").count())
    duplicate_keys = key_counts.rows.filter(~col("stays") | (col("count") > 1))
    unique_docs = filter_by_keys(
        docs, key_counts.same_size(duplicate_keys), "left_anti"
    )
    tied_keys = duplicate_keys.filter("stays")
    if tied_keys.isEmpty():
        return unique_docs
    document = struct("*")
    deduplicated_docs = (
        filter_by_keys(docs, store(tied_keys))
        .select(row_key().alias("row_key"), document.alias("document"))
        .groupBy("row_key")
        .agg(max_by("document", to_json("document")).alias("document"))
    )
    return unique_docs.union(deduplicated_docs.select("document.*"))
