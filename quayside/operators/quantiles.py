"""Exact order statistics per key. Spark's ``percentile`` buffers a key's values in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from quayside.functions.values import any_of, integer_divide
from quayside.operators.hot_keys import (
    IS_HOT,
    RANGE_BUCKET,
    join_bucket_summaries,
    split_hot_keys,
)

# Maps a key's value count to a 1-based rank in ascending order.
RankFunction = Callable[[Column], Column]


def count_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per key and distinct value, with its frequency in ``copies``."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("copies"))


def _with_cumulative_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sample_from: DataFrame | None,
) -> DataFrame:
    """Add the key's total count, ``n_values``, and the value's cumulative count, ``last_place``."""

    def cumulative_count(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.sum("copies").over(window.rowsBetween(Window.unboundedPreceding, 0))

    def total_count(*partition_cols: str) -> Column:
        return F.sum("copies").over(Window.partitionBy(*partition_cols))

    bucketed_df = split_hot_keys(counts_df, keys, value_col, sample_from)
    if bucketed_df is None:
        return counts_df.withColumns(
            {
                "last_place": cumulative_count(value_col, *keys),
                "n_values": total_count(*keys),
            }
        )

    offsets_df = (
        bucketed_df.filter(IS_HOT)
        .groupBy(*keys, RANGE_BUCKET)
        .agg(F.sum("copies").alias("copies"))
        .select(
            *keys,
            RANGE_BUCKET,
            (cumulative_count(RANGE_BUCKET, *keys) - col("copies")).alias("_offset"),
            total_count(*keys).alias("_in_key"),
        )
    )
    local_counts_df = bucketed_df.withColumns(
        {
            "_local": cumulative_count(value_col, *keys, RANGE_BUCKET),
            "_in_stretch": total_count(*keys, RANGE_BUCKET),
        }
    )
    return join_bucket_summaries(local_counts_df, offsets_df, keys).select(
        *counts_df.columns,
        (col("_local") + coalesce("_offset", lit(0))).alias("last_place"),
        coalesce("_in_key", "_in_stretch").alias("n_values"),
    )


def values_at_ranks(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, RankFunction],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return each key with ``n_values`` and the value at each of the named ``ranks``.

    ``counts_df`` is the output of ``count_values``, and its values must be finite numbers.
    """
    last_rank = col("last_place")
    rank_conditions = {
        name: rank_fn(col("n_values")).between(last_rank - col("copies") + 1, last_rank)
        for name, rank_fn in ranks.items()
    }
    return (
        _with_cumulative_counts(counts_df, keys, value_col, sample_from)
        .filter(any_of(rank_conditions.values()))
        .groupBy(*keys, "n_values")
        .agg(
            *(
                F.max(when(condition, col(value_col))).alias(name)
                for name, condition in rank_conditions.items()
            )
        )
    )


def medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``n_values``, ``lower_median`` and ``median`` per key. Values must be finite."""
    median_ranks = {
        "lower_median": lambda n: integer_divide(n + 1, 2),
        "upper_median": lambda n: integer_divide(n, 2) + 1,
    }
    bounds_df = values_at_ranks(
        count_values(df, keys, value_col), keys, value_col, median_ranks, sample_from=df
    )
    median = col("lower_median") / 2 + col("upper_median") / 2
    return bounds_df.select(*keys, "n_values", "lower_median", median.alias("median"))
