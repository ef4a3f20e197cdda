"""Cluster prices into tiers with k-means, for all categories at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, least, lit, log, when

from quayside.functions.values import all_of, is_positive, integer_divide
from quayside.operators.joins import lookup_join
from quayside.operators.quantiles import RankFunction, count_values, values_at_ranks
from quayside.storage.scratch import truncate_lineage, store

# Distances within this tolerance count as a tie, which goes to the lower tier.
_TIE_TOLERANCE = 1e-9


def _tier_midpoint_rank(tier: int, n_tiers: int) -> RankFunction:
    """Return a function giving the midpoint rank of the tier's equal-frequency bin, rounded up."""
    return lambda n: integer_divide(n * (2 * tier - 1) + 2 * n_tiers - 1, 2 * n_tiers)


def _mean_log_price(condition: Column) -> Column:
    weight = when(condition, col("copies"))
    return F.sum(weight * col("log_price")) / F.sum(weight)


def cluster_prices(
    lake_df: DataFrame, n_tiers: int = 3, iterations: int = 10
) -> DataFrame:
    """Cluster each category's positive prices on a log scale and return per-tier statistics.

    Centroids are initialised at exact quantiles, so the result is deterministic. Categories whose
    initial centroids are not all distinct are dropped. The lake is aggregated to distinct prices
    once; each iteration joins them to the centroids and shuffles one row per category and task.
    """
    if n_tiers < 2:
        raise ValueError("There must be at least two tiers")
    valid_df = lake_df.filter(
        col("p_category").isNotNull() & is_positive(col("p_price"))
    )
    counts_df = count_values(valid_df, ["p_category"], "p_price")
    prices_df = store(counts_df.withColumn("log_price", log("p_price"))).rows
    centroid_cols = {tier: f"centre_{tier}" for tier in range(1, n_tiers + 1)}
    initial_ranks = {
        name: _tier_midpoint_rank(tier, n_tiers) for tier, name in centroid_cols.items()
    }
    order_checks = (
        col(centroid_cols[tier - 1]) < col(centroid_cols[tier])
        for tier in centroid_cols
        if tier > 1
    )
    centroids = store(
        values_at_ranks(prices_df, ["p_category"], "p_price", initial_ranks)
        .filter(all_of(order_checks))
        .select(
            "p_category", *(log(name).alias(name) for name in centroid_cols.values())
        )
    )

    distances = {
        tier: F.abs(col("log_price") - col(name))
        for tier, name in centroid_cols.items()
    }
    min_distance = least(*distances.values())
    nearest_tier = coalesce(
        *(
            when(d <= min_distance + _TIE_TOLERANCE, tier)
            for tier, d in distances.items()
        )
    )
    centroid_updates = [
        coalesce(_mean_log_price(col("tier") == tier), F.max(name)).alias(name)
        for tier, name in centroid_cols.items()
    ]

    def assign_tiers() -> DataFrame:
        return lookup_join(prices_df, centroids, ["p_category"], "inner").withColumn(
            "tier", nearest_tier
        )

    for _ in range(iterations - 1):
        centroids = centroids.same_size(
            truncate_lineage(
                assign_tiers().groupBy("p_category").agg(*centroid_updates)
            )
        )
    return (
        assign_tiers()
        .groupBy("p_category", "tier")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.min("p_price").alias("min_price"),
            F.max("p_price").alias("max_price"),
            exp(_mean_log_price(lit(True))).alias("centre_price"),
        )
    )
