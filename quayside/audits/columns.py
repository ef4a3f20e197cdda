"""Exact column-level profiling of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    grouping,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField

from quayside.functions.values import finite
from quayside.operators.shaping import quote, union_by_position

# Grouping sets copy each row once per column, so a wide table is profiled in several scans.
_COLUMNS_PER_SCAN = 16


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, distinct count, top frequency and min/max.

    Min and max cover only finite values for numeric columns, and are cast to string for the rest.
    """
    names = [quote(name) for name in df.columns]
    offsets = range(0, len(names), _COLUMNS_PER_SCAN)
    return union_by_position(
        *(
            _profile_column_batch(df.select(names[i : i + _COLUMNS_PER_SCAN]))
            for i in offsets
        )
    )


def _profile_column_batch(df: DataFrame) -> DataFrame:
    """Profile all columns in one scan, using grouping sets to count values in their native type."""
    columns = [col(quote(name)) for name in df.columns]
    value_counts_df = df.groupingSets([[column] for column in columns], *columns).agg(
        count("*").alias("_copies"), (grouping(columns[0]) == 0).alias("_is_first_set")
    )

    def aggregate_counts(agg_func, condition: Column) -> Column:
        return coalesce(agg_func(when(condition, col("_copies"))), lit(0))

    def build_profile(field: StructField, value: Column) -> Column:
        is_numeric = isinstance(field.dataType, NumericType)
        text = lit(None) if is_numeric else value
        number = finite(value.cast("double")) if is_numeric else lit(None)
        n_rows = aggregate_counts(F.sum, col("_is_first_set"))
        return struct(
            lit(field.name).alias("column_name"),
            n_rows.alias("n_rows"),
            (n_rows - aggregate_counts(F.sum, value.isNotNull())).alias("n_null"),
            count(value).alias("n_distinct"),
            aggregate_counts(F.max, value.isNotNull()).alias("top_count"),
            F.min(text).cast("string").alias("min_text"),
            F.max(text).cast("string").alias("max_text"),
            F.min(number).cast("double").alias("min_number"),
            F.max(number).cast("double").alias("max_number"),
        )

    profiles = array(*map(build_profile, df.schema, columns))
    return value_counts_df.agg(profiles.alias("profiles")).select(inline("profiles"))
