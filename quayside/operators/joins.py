"""Joins that broadcast a table if its measured size is small enough and otherwise salt hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from quayside.operators.hot_keys import add_hot_key_column, sample_hot_keys
from quayside.storage.scratch import MaterializedResult, store

# Session setting: the broadcast threshold, compared with a table's measured size in bytes.
BROADCAST_BYTES_SETTING = "spark.quayside.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def fits_broadcast(table: MaterializedResult) -> bool:
    """Return whether a materialized result is small enough to broadcast."""
    limit = table.rows.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return table.n_bytes <= int(limit)


def estimate_subset_size(
    table: MaterializedResult, subset: DataFrame
) -> MaterializedResult:
    """Use the table's size as an upper bound if broadcastable; otherwise materialize ``subset``."""
    return table.same_size(subset) if fits_broadcast(table) else store(subset)


def distinct_keys(table: MaterializedResult, keys: Sequence[str]) -> DataFrame:
    """Return a table's keys for a semi or anti join, with a broadcast hint if it is small."""
    if fits_broadcast(table):
        return broadcast(table.rows.select(*keys))
    return table.rows.select(*keys).distinct().hint("merge")


def prefilter_by_keys(
    df: DataFrame, table: MaterializedResult, keys: Sequence[str]
) -> DataFrame:
    """Semi-join to ``table`` if broadcastable; otherwise return ``df`` as is to avoid a shuffle."""
    if not fits_broadcast(table):
        return df
    return df.join(distinct_keys(table, keys), list(keys), "left_semi")


def lookup_join(
    df: DataFrame,
    table: DataFrame | MaterializedResult,
    keys: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one or a few rows per key.

    ``how`` is ``left`` or ``inner``. A small table is broadcast to avoid shuffling ``df``; a large
    one is joined with ``salted_join``.
    """
    materialized = table if isinstance(table, MaterializedResult) else store(table)
    if fits_broadcast(materialized):
        return df.join(broadcast(materialized.rows), list(keys), how)
    return salted_join(df, materialized.rows, keys, how, sample_from)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join with salting to spread each hot key of ``df``, including null, across tasks.

    Only the table's hot-key rows are replicated. The salt is derived from the input partition id,
    so it also spreads identical rows and is deterministic across task retries.
    """
    samples = sample_hot_keys(df if sample_from is None else sample_from, keys)
    if not samples:
        return df.join(table.hint("merge"), list(keys), how)
    salt_counts = {key_hash: len(values) for key_hash, values in samples.items()}
    n_salts = coalesce(col("_width"), lit(1))
    salted = add_hot_key_column(df, keys, "_width", salt_counts).withColumn(
        "_salt", pmod(spark_partition_id(), n_salts)
    )
    replicated = add_hot_key_column(table, keys, "_width", salt_counts).withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_width")
        .join(replicated.drop("_width").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )
