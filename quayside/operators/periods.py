"""Interval arithmetic on date periods with inclusive start and end dates.

Every operator first aggregates to one row per key and day. Window partitions are therefore bounded
by the number of calendar days, regardless of skew, and no period is exploded into daily rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    greatest,
    lit,
    posexplode,
    when,
)

from quayside.functions.values import integer_divide


def _preceding_days_window(keys: Sequence[str], date_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_previous_max_end(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Keep the longest period per key and start; add ``reach``, the max end of earlier periods."""
    longest_df = df.groupBy(*keys, start_col).agg(F.max(end_col).alias(end_col))
    return longest_df.withColumn(
        "reach", F.max(end_col).over(_preceding_days_window(keys, start_col))
    )


def _daily_changes(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Count the periods ``opened`` and the net ``change`` in active periods per key and ``day``."""
    events = posexplode(array(date_add(end_col, 1), start_col)).alias("opened", "day")
    return (
        df.select(*keys, events)
        .groupBy(*keys, "day")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum(2 * col("opened") - 1).alias("change"),
        )
    )


def gaps(df: DataFrame, keys: Sequence[str], start_col: str, end_col: str) -> DataFrame:
    """Return ``gap_start``, ``gap_end`` and ``gap_days`` for each gap between a key's periods."""
    return (
        _with_previous_max_end(df, keys, start_col, end_col)
        .select(
            *keys,
            date_add("reach", 1).alias("gap_start"),
            date_sub(start_col, 1).alias("gap_end"),
            (datediff(start_col, "reach") - 1).alias("gap_days"),
        )
        .filter(col("gap_days") > 0)
    )


def remove_overlaps(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Trim or drop periods so that a key covers the same days as before, each exactly once."""
    return (
        _with_previous_max_end(df, keys, start_col, end_col)
        .select(
            *keys, greatest(start_col, date_add("reach", 1)).alias(start_col), end_col
        )
        .filter(col(start_col) <= col(end_col))
    )


def count_active_periods(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return each key's active period count, ``n_running``, for every ``day`` it changes."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _daily_changes(df, keys, start_col, end_col)
        .filter(col("change") != 0)
        .select(
            *keys, "day", F.sum("change").over(cumulative_window).alias("n_running")
        )
    )


def count_conflicts(
    df: DataFrame, keys: Sequence[str], value_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Count the pairs of a key's periods that overlap but differ in ``value_col``.

    Returns ``n_periods``, ``n_conflicts`` and ``first_conflict`` per key. No self-join is needed: a
    new period overlaps every active one, so pair counts can be derived from daily counts.
    Conflicts are all overlaps minus those between periods with the same value.
    """

    def count_overlaps(*partition_cols: str) -> Column:
        opened = col("opened")
        previously_active = coalesce(
            F.sum("change").over(_preceding_days_window(partition_cols, "day")), lit(0)
        )
        still_active = previously_active + col("change") - opened
        return opened * still_active + integer_divide(opened * (opened - 1), 2)

    daily_by_value_df = _daily_changes(df, [*keys, value_col], start_col, end_col)
    daily_by_key_df = (
        daily_by_value_df.withColumn("agreeing", count_overlaps(*keys, value_col))
        .groupBy(*keys, "day")
        .agg(*(F.sum(name).alias(name) for name in ("opened", "change", "agreeing")))
    )
    return (
        daily_by_key_df.withColumn("conflicts", count_overlaps(*keys) - col("agreeing"))
        .groupBy(*keys)
        .agg(
            F.sum("opened").alias("n_periods"),
            F.sum("conflicts").alias("n_conflicts"),
            F.min(when(col("conflicts") > 0, col("day"))).alias("first_conflict"),
        )
    )
