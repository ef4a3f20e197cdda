"""Approximate aggregations using sketches whose size does not grow with the lake."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    trunc,
    xxhash64,
)

from quayside.functions.values import is_finite, format_year_month, utc_date

# Number of intermediate groups for merging per-task frequent-item sketches before the final merge.
_MERGE_GROUPS = 256


def build_id_sketches(lake: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of product ids for each category and UTC load month.

    At the default precision, a sketch uses at most 16 KiB and has a standard error of 0.8%. Ids are
    hashed first because the sketch would otherwise ignore empty strings.
    """
    month = trunc(utc_date(col("written_at")), "month").alias("load_month")
    return (
        lake.filter(col("p_id").isNotNull())
        .groupBy("p_category", month)
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("p_id"), precision).alias("sketch"),
        )
        .withColumn("load_month", format_year_month(col("load_month")))
    )


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate each category's distinct ids per month and across ``all`` months from sketches.

    Sketches for the same month, such as those from separate loads, are merged.
    """
    months = explode(array("load_month", lit("all"))).alias("load_month")
    return (
        sketches.select("p_category", months, "n_rows", "sketch")
        .groupBy("p_category", "load_month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_ids"),
        )
    )


def estimate_percentiles(
    lake: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of each category's finite prices; each estimate is an observed price."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("p_price", quantiles, math.ceil(1 / rank_error))
    return (
        lake.filter(is_finite(col("p_price")))
        .groupBy("p_category")
        .agg(count("*").alias("n_prices"), estimates.alias("approx_price"))
        .withColumn("pct", lit(list(percentiles)))
        .select("p_category", "n_prices", inline(arrays_zip("pct", "approx_price")))
        .select("p_category", "pct", "n_prices", "approx_price")
    )


def estimate_frequent_ids(lake: DataFrame, support: float = 0.001) -> DataFrame:
    """Return every id with a relative frequency of at least ``support``, and none below half that.

    Frequent-item sketches are built in a single pass. A sketch tracking M ids has an error of at
    most 3.5 / M of the row count. That is under ``support / 5`` here, so a threshold of
    ``0.75 * support`` is safe.
    """
    max_tracked = lit(math.ceil(20 / support))
    top_k = lit(math.ceil(2 / support))
    merge_group = pmod(spark_partition_id(), lit(_MERGE_GROUPS))
    merged = (
        lake.filter(col("p_id").isNotNull())
        .select("p_id", merge_group.alias("group"))
        .groupBy("group")
        .agg(
            count("*").alias("n_rows"),
            call_function("approx_top_k_accumulate", col("p_id"), max_tracked).alias(
                "sketch"
            ),
        )
        .groupBy(lit(True))
        .agg(
            F.sum("n_rows").alias("n_total"),
            call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
                "sketch"
            ),
        )
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return merged.select(
        inline(estimates).alias("p_id", "approx_rows"), "n_total"
    ).filter(col("approx_rows") >= 0.75 * support * col("n_total"))
