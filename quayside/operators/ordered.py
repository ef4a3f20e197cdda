"""Order-dependent operations per key that avoid sending a hot key to a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, spark_partition_id, struct, when

from quayside.operators.hot_keys import (
    IS_HOT,
    RANGE_BUCKET,
    join_bucket_summaries,
    split_hot_keys,
)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key with the ``order_cols`` values of its highest-ranked row.

    The columns are compared in order; null ranks lowest and NaN highest. Partial aggregation means
    each task shuffles only its local maximum per key.
    """
    max_df = df.groupBy(*keys).agg(F.max(struct(*order_cols)).alias("_winner"))
    return max_df.select(*keys, "_winner.*")


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], position: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Add the maximum of each of ``values`` over the key's rows at a strictly lower position.

    ``position`` must be a non-null integer. Null values are ignored. To find the latest preceding
    row, pass a struct whose first field is the position as the value.

    Hot keys are split into range buckets that are scanned in parallel. Each bucket is then combined
    with the maxima of the preceding buckets, taken from a small pre-aggregated summary.
    """
    positioned_df = df.withColumn("_position", position.cast("long"))

    def with_window_max(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy("_position")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return input_df.withColumns(
            {name: F.max(v).over(window) for name, v in values.items()}
        )

    bucketed_df = split_hot_keys(positioned_df, keys, "_position")
    if bucketed_df is None:
        return with_window_max(positioned_df, *keys).drop("_position")

    bucket_window = (
        Window.partitionBy(*keys)
        .orderBy(RANGE_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summary_df = (
        bucketed_df.filter(IS_HOT)
        .groupBy(*keys, RANGE_BUCKET)
        .agg(*(F.max(value).alias(name) for name, value in values.items()))
        .select(
            *keys,
            RANGE_BUCKET,
            *(F.max(name).over(bucket_window).alias(f"_{name}") for name in values),
        )
    )
    # Rows in an odd-numbered bucket share a position, so none precedes another and salting is safe.
    salt = when(col(RANGE_BUCKET) % 2 == 1, spark_partition_id()).otherwise(0)
    local_max_df = with_window_max(
        bucketed_df.withColumn("_salt", salt), *keys, RANGE_BUCKET, "_salt"
    )
    return join_bucket_summaries(local_max_df, summary_df, keys).select(
        *df.columns, *(greatest(name, f"_{name}").alias(name) for name in values)
    )


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_position: Column,
    right_position: Column,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its position.

    Positions must be non-null integers; negate both for a forward as-of join. Left rows with no
    match or a null key get nulls. Both sides are unioned into one ordered sequence per key, which
    avoids generating candidate row pairs.
    """
    value_cols = [name for name in right_df.columns if name not in keys]
    right_events_df = right_df.dropna(subset=list(keys)).select(
        *keys,
        (2 * right_position.cast("long")).alias("_turn"),
        struct(right_position.alias("_at"), *value_cols).alias("_fact"),
    )
    left_events_df = left_df.withColumn("_turn", 2 * left_position.cast("long") + 1)
    events_df = left_events_df.unionByName(right_events_df, allowMissingColumns=True)
    filled_df = with_preceding_max(
        events_df, keys, col("_turn"), {"_found": col("_fact")}
    )
    return filled_df.filter(col("_fact").isNull()).select(
        *left_df.columns, *(col("_found")[name].alias(name) for name in value_cols)
    )
