"""Detection of hot keys: skewed keys with too many rows for a single task.

A small sample is taken in one pass, and a key that is sampled several times is considered hot. The
sample only affects partitioning, never the result. It has at most ``MAX_SAMPLES`` rows, which
bounds the size of everything derived from it that is collected or broadcast.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    lit,
    pmod,
    rand,
    row_number,
    struct,
    when,
    xxhash64,
)

# Session setting: the minimum number of input rows that each sampled row represents.
ROWS_PER_SAMPLE_SETTING = "spark.quayside.hotKeys.rowsPerDraw"
DEFAULT_ROWS_PER_SAMPLE = 20_000

MAX_SAMPLES = 32_768
_SAMPLES_PER_SHUFFLE_PARTITION = 16
_HOT_KEY_MIN_SAMPLES = 4

IS_HOT = "_is_hot"
RANGE_BUCKET = "_stretch"


def sample_hot_keys(
    df: DataFrame, keys: Sequence[str], value: Column | None = None
) -> dict[int, list[Any]]:
    """Return a mapping from each hot key's hash to the ``value`` of its sampled rows."""
    conf = df.sparkSession.conf
    rows_per_sample = int(
        conf.get(ROWS_PER_SAMPLE_SETTING, str(DEFAULT_ROWS_PER_SAMPLE))
    )
    n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    # Use one sampling bucket per shuffle partition so that parallelism scales with the cluster.
    n_buckets = min(n_partitions, MAX_SAMPLES // _SAMPLES_PER_SHUFFLE_PARTITION)
    bucket_window = Window.partitionBy(pmod(xxhash64("lot"), n_buckets)).orderBy("lot")
    samples = (
        df.select(xxhash64(*keys), lit(value), rand(0))
        .toDF("key_hash", "value", "lot")
        .filter(col("lot") < 1 / rows_per_sample)
        .withColumn("turn", row_number().over(bucket_window))
        .filter(col("turn") <= _SAMPLES_PER_SHUFFLE_PARTITION)
        .select("key_hash", "value")
    )
    values_by_hash = defaultdict(list)
    for key_hash, sampled_value in samples.collect():
        values_by_hash[key_hash].append(sampled_value)
    return {
        key: values
        for key, values in values_by_hash.items()
        if len(values) >= _HOT_KEY_MIN_SAMPLES
    }


def add_hot_key_column(
    df: DataFrame, keys: Sequence[str], name: str, values_by_hash: dict[int, Any]
) -> DataFrame:
    """Add a column with one value per hot key and null for all other keys."""
    table = pa.table(
        {
            "_hash": pa.array(list(values_by_hash), pa.int64()),
            name: list(values_by_hash.values()),
        }
    )
    hot_keys = broadcast(df.sparkSession.createDataFrame(table))
    return (
        df.withColumn("_hash", xxhash64(*keys))
        .join(hot_keys, "_hash", "left")
        .drop("_hash")
    )


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    sample_from: DataFrame | None = None,
) -> DataFrame | None:
    """Split each hot key into ascending range buckets by the non-null numeric ``order_col``.

    Adds ``IS_HOT`` and ``RANGE_BUCKET``, or returns None if no key is hot. Sampled values are the
    bucket boundaries, so buckets are similar in size for any distribution. Rows equal to a boundary
    get their own odd-numbered bucket, and rows between boundaries get an even-numbered one. All
    other keys use bucket 0. ``sample_from`` is an optional cheaper source of the same keys and
    values.
    """
    samples = sample_hot_keys(
        df if sample_from is None else sample_from, keys, col(order_col)
    )
    if not samples:
        return None
    boundaries = {key_hash: sorted(set(values)) for key_hash, values in samples.items()}
    n_below = col("_cuts_below")
    df = add_hot_key_column(df, keys, "_cuts", boundaries).withColumn(
        "_cuts_below", lit(0)
    )
    # Unroll the binary search into projections so that it stays in whole-stage codegen.
    for power in reversed(range(max(map(len, boundaries.values())).bit_length())):
        above_boundary = get("_cuts", n_below + (2**power - 1)) < col(order_col)
        df = df.withColumn(
            "_cuts_below", n_below + when(above_boundary, 2**power).otherwise(0)
        )
    on_boundary = get("_cuts", n_below).eqNullSafe(col(order_col))
    return df.withColumns(
        {
            IS_HOT: col("_cuts").isNotNull(),
            RANGE_BUCKET: 2 * n_below + on_boundary.cast("int"),
        }
    ).drop("_cuts", "_cuts_below")


def join_bucket_summaries(
    df: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each hot-key row to the summary of its range bucket.

    There are at most three buckets per sampled row, so the summaries are safe to broadcast.
    """
    join_key = struct(*keys, RANGE_BUCKET)
    keyed = summaries.withColumn("_place", join_key).drop(*keys, RANGE_BUCKET)
    return df.join(broadcast(keyed), join_key.eqNullSafe(col("_place")), "left").drop(
        "_place"
    )
