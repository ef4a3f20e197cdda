"""Feeding Python code with a bounded number of bytes at a time.

A row is never cut, so a task's memory depends on that bound and on its longest row alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from quayside.llm.arrays import lengths_to_offsets

MIB = 1024 * 1024
# What a row costs even if it is empty.
_ROW_BYTES = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prefer_small_batches(spark: SparkSession) -> None:
    """Have Spark hand rows to Python 4 MiB at a time, unless the session has chosen a size.

    Both sides hold several copies of a batch, which by default is 10,000 documents. The setting
    stays, since it counts when a result is computed. It affects no result.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * MIB)


def sanitize_text(text: Column | str) -> Column:
    """Read null as the empty text, and bytes that are not UTF-8 as U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def _row_sizes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), _ROW_BYTES)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += 4 * pc.list_value_length(column).fill_null(0).to_numpy()
        elif column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def rebatch(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut and join batches, so that each but the last just reaches ``n_bytes``."""
    parts, missing = [], n_bytes
    for batch in batches:
        offsets = lengths_to_offsets(_row_sizes(batch))
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + missing)), len(batch)
            )
            parts.append(batch.slice(start, stop - start))
            missing -= offsets[stop] - offsets[start]
            start = stop
            if missing <= 0:
                yield pa.concat_batches(parts)
                parts, missing = [], n_bytes
    if parts:
        yield pa.concat_batches(parts)


def make_batched_udf(
    compute: Callable[..., pa.Array], result_type: str, n_bytes: int = 5 * MIB
) -> Callable[..., Column]:
    """Make a Spark function of one that maps Arrow columns to a column, ``n_bytes`` at a time."""

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=list(map(str, range(len(columns))))
        )
        return pa.concat_arrays(
            [compute(*part.columns) for part in rebatch([batch], n_bytes)]
        )

    apply.__name__ = compute.__name__
    return arrow_udf(apply, result_type)
