"""Price reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    desc,
    exp,
    get,
    grouping_id,
    lag,
    lit,
    log,
    row_number,
    trunc,
    try_divide,
    when,
)

from quayside.functions.values import all_of, finite, is_finite, is_positive
from quayside.operators.joins import lookup_join
from quayside.operators.ordered import max_row_per_key
from quayside.operators.quantiles import medians

# Spark SQL over the ``products`` table: row count, total price and date range per category.
CATEGORY_REPORT = """
SELECT p_category,
       count(*) AS n_products,
       sum(p_price) FILTER (WHERE abs(p_price) < double('inf')) AS total_price,
       min(p_create_date) AS first_created,
       max(p_expiry_date) AS last_expiry
FROM products
GROUP BY p_category
"""

# Spark SQL over the ``products`` table: price statistics for records created from :first_day
# through :last_day. ``median()`` would buffer all of a category's prices in one task, so prices are
# counted in narrow buckets (``band``) and only buckets containing a median rank are sorted. The
# scan that counts the buckets also groups by id; those groups have a null band and supply totals.
PRICE_STATISTICS = """
WITH priced AS (
  SELECT p_category, p_id, p_price, floor(signum(p_price) * log1p(abs(p_price)) * 1024) AS band
  FROM products
  WHERE p_create_date BETWEEN :first_day AND :last_day AND abs(p_price) < double('inf')
), parts AS (
  SELECT p_category, band, p_id, count(*) AS n, min(p_price) AS low, max(p_price) AS high,
         sum(p_price) AS total
  FROM priced
  GROUP BY GROUPING SETS ((p_category, band), (p_category, p_id))
), bands AS (
  SELECT p_category, band, sum(n) AS n_in_band,
         sum(sum(n)) OVER (PARTITION BY p_category ORDER BY band NULLS LAST) - sum(n) AS n_below,
         max(if(band IS NULL, struct(
           sum(n) AS n_rows, count(p_id) AS n_ids, min(low) AS min_price, max(high) AS max_price,
           sum(total) / sum(n) AS avg_price
         ), NULL)) OVER (PARTITION BY p_category) AS totals
  FROM parts
  GROUP BY p_category, band
), prices AS (
  SELECT p_category, band, p_price, count(*) AS copies
  FROM priced
  GROUP BY p_category, band, p_price
), middle AS (
  SELECT p.p_category, p_price, totals,
         n_below + sum(copies) OVER (PARTITION BY p.p_category, p.band ORDER BY p_price) AS place
  FROM prices p
  JOIN bands b ON p.p_category <=> b.p_category AND p.band = b.band
  WHERE totals.n_rows / 2 BETWEEN n_below AND n_below + n_in_band
), medians AS (
  SELECT p_category, max(totals) AS totals,
         min(p_price) FILTER (WHERE place >= totals.n_rows / 2) / 2
           + min(p_price) FILTER (WHERE place > totals.n_rows / 2) / 2 AS median_price
  FROM middle
  GROUP BY p_category
)
SELECT p_category, totals.*, median_price FROM medians
"""

# Grain labels for a cube over category and month, indexed by Spark's grouping id.
_GRAINS = ["category_month", "category", "month", "total"]


def _all_not_null(*columns: str) -> Column:
    return all_of(col(name).isNotNull() for name in columns)


def _creation_month() -> Column:
    return trunc("p_create_date", "month").alias("create_month")


def monthly_rollup(lake: DataFrame) -> DataFrame:
    """Aggregate by category and creation month, with subtotals and a total labeled in ``grain``.

    Rows are pre-aggregated per product so that the cube has far fewer rows to expand.
    """
    price = finite(col("p_price"))
    per_product = lake.groupBy("p_category", _creation_month(), "p_id").agg(
        count("*").alias("rows"),
        count(price).alias("priced"),
        F.sum(price).alias("total"),
    )
    metrics = {
        "n_rows": F.sum("rows"),
        "n_ids": count_distinct("p_id"),
        "total_price": F.sum("total"),
        "avg_price": try_divide(F.sum("total"), F.sum("priced")),
    }
    grain = get(lit(_GRAINS), grouping_id().cast("int")).alias("grain")
    return (
        per_product.cube("p_category", "create_month")
        .agg(grain, *(metric.alias(name) for name, metric in metrics.items()))
        .select("grain", "p_category", "create_month", *metrics)
    )


def top_products_by_price(lake: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most expensive products in each category, ranked by latest price.

    Spark applies the limit within each task before the shuffle, avoiding a full sort per category.
    """
    latest = max_row_per_key(
        lake.filter(_all_not_null("p_id", "p_category") & is_finite(col("p_price"))),
        ["p_id"],
        ["p_create_date", "written_at", "p_price", "p_category", "p_name"],
    )
    rank_window = Window.partitionBy("p_category").orderBy(desc("p_price"), "p_id")
    rank = row_number().over(rank_window).alias("price_rank")
    ranked = latest.select("p_category", rank, "p_id", "p_name", "p_price")
    return ranked.filter(col("price_rank") <= top_n)


def outlying_prices(lake: DataFrame, factor: float = 8, min_rows: int = 5) -> DataFrame:
    """Return rows priced more than ``factor`` times above or below their product's lower median."""
    price = col("p_price")
    median = col("median_price")
    prices = lake.filter(_all_not_null("p_id") & is_positive(price)).select(
        "p_id", "written_at", price
    )
    median_prices = (
        medians(prices, ["p_id"], "p_price")
        .filter(col("n_values") >= min_rows)
        .select("p_id", col("lower_median").alias("median_price"))
    )
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        lookup_join(prices, median_prices, ["p_id"], "inner")
        .withColumns({"price_ratio": price / median, "direction": direction})
        .filter(_all_not_null("direction"))
    )


def chained_price_index(lake: DataFrame) -> DataFrame:
    """Compute a monthly chained price index for each category, with a base of 100.

    Each month's factor is the geometric mean of the median price ratios of products also sold in
    the previous month, so assortment changes do not affect the index. Each window partition holds
    one row per month.
    """
    keys = ["p_category", "p_id"]
    prices = lake.filter(
        _all_not_null(*keys, "p_create_date") & is_positive(col("p_price"))
    )
    monthly_medians = medians(
        prices.select(*keys, _creation_month(), "p_price"),
        [*keys, "create_month"],
        "p_price",
    )
    lag_window = Window.partitionBy(*keys).orderBy("create_month")
    is_adjacent = add_months(lag("create_month").over(lag_window), 1) == col(
        "create_month"
    )
    log_change = when(is_adjacent, log("median") - log(lag("median").over(lag_window)))
    cumulative_window = Window.partitionBy("p_category").orderBy("create_month")
    return (
        monthly_medians.withColumn("log_change", log_change)
        .filter(_all_not_null("log_change"))
        .groupBy("p_category", "create_month")
        .agg(count("*").alias("n_matched"), avg("log_change").alias("log_factor"))
        .withColumns(
            {
                "month_factor": exp("log_factor"),
                "price_index": 100 * exp(F.sum("log_factor").over(cumulative_window)),
            }
        )
        .drop("log_factor")
    )
