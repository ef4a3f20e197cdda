"""Queries that analyse the lake."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.sql_parts import VALID_PERIODS, PRICED_PRODUCTS
from quayside.plans.tables import read_lake
from quayside.reports import identity, prices, sketches, validity
from quayside.storage.scratch import create_scratch_folder
from quayside.storage.versioned import VersionedTable


def category_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate records, products and prices by category and creation month, with subtotals."""
    return prices.monthly_rollup(read_lake(spark, data_dir))


CATEGORY_MONTH_ROLLUP_SQL = """
SELECT ['category_month', 'category', 'month', 'total'][grouping(p_category, create_month) + 1]
         AS grain,
       p_category, create_month, count(*) AS n_rows, count(DISTINCT p_id) AS n_ids,
       sum(p_price) FILTER (isfinite(p_price)) AS total_price,
       avg(p_price) FILTER (isfinite(p_price)) AS avg_price
FROM (SELECT *, date_trunc('month', p_create_date)::DATE AS create_month FROM bronze_products)
GROUP BY CUBE (p_category, create_month)
HAVING n_rows > 0
"""


def top_priced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive products in each category, ranked by latest price."""
    return prices.top_products_by_price(read_lake(spark, data_dir))


TOP_PRICED_PRODUCTS_SQL = """
WITH latest AS (
  FROM bronze_products
  WHERE p_id IS NOT NULL AND p_category IS NOT NULL AND isfinite(p_price)
  QUALIFY row_number() OVER (
    PARTITION BY p_id
    ORDER BY p_create_date DESC, written_at DESC, p_price DESC, p_category DESC, p_name DESC
  ) = 1
)
SELECT p_category,
       (row_number() OVER (PARTITION BY p_category ORDER BY p_price DESC, p_id))::INT AS price_rank,
       p_id, p_name, p_price
FROM latest
QUALIFY price_rank <= 10
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag prices that differ from the product's median by more than a factor of eight."""
    return prices.outlying_prices(read_lake(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""
SELECT p_id, written_at, p_price, median_price, p_price / median_price AS price_ratio,
       if(p_price > median_price, 'high', 'low') AS direction
FROM {PRICED_PRODUCTS}
JOIN (
  SELECT p_id, list(p_price ORDER BY p_price)[(count(*) + 1) // 2] AS median_price
  FROM {PRICED_PRODUCTS}
  GROUP BY p_id
  HAVING count(*) >= 5
) USING (p_id)
WHERE p_price > 8 * median_price OR p_price < median_price / 8
"""


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained monthly price index per category from like-for-like products."""
    return prices.chained_price_index(read_lake(spark, data_dir))


CATEGORY_PRICE_INDEX_SQL = f"""
WITH monthly AS (
  SELECT p_category, p_id, date_trunc('month', p_create_date)::DATE AS create_month,
         median(p_price) AS price
  FROM {PRICED_PRODUCTS}
  GROUP BY ALL
), factors AS (
  SELECT this.p_category, this.create_month, count(*) AS n_matched,
         geomean(this.price / former.price) AS month_factor
  FROM monthly this
  JOIN monthly former ON this.p_category = former.p_category AND this.p_id = former.p_id
    AND this.create_month = former.create_month + INTERVAL 1 MONTH
  GROUP BY ALL
)
SELECT *, 100 * product(month_factor) OVER (PARTITION BY p_category ORDER BY create_month)
            AS price_index
FROM factors
"""


def expiring_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products available on 1 June 2025 that expire within 30 days."""
    return validity.find_expiring_products(
        read_lake(spark, data_dir), today=date(2025, 6, 1)
    )


EXPIRING_PRODUCTS_SQL = f"""
SELECT p_id, max(p_expiry_date) AS last_expiry,
       (max(p_expiry_date) - DATE '2025-06-01')::INT AS days_left,
       min(p_price) FILTER (on_sale AND isfinite(p_price)) AS lowest_price
FROM (SELECT *, DATE '2025-06-01' BETWEEN p_create_date AND p_expiry_date AS on_sale FROM {VALID_PERIODS})
GROUP BY p_id
HAVING bool_or(on_sale) AND days_left <= 30
"""


def valid_products_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct available products per category on each date the count changes."""
    return validity.assortment_timeline(read_lake(spark, data_dir))


def _availability_events_sql(*keys: str) -> str:
    """Return SQL for each ``day`` a product becomes available (``step`` 1) or unavailable (-1)."""
    join_condition = " AND ".join(
        f"a.{key} IS NOT DISTINCT FROM b.{key}" for key in keys
    )
    return f"""(
    WITH spans AS (SELECT DISTINCT {", ".join(keys)}, p_create_date, p_expiry_date FROM {VALID_PERIODS})
    SELECT DISTINCT {", ".join(keys)}, day, step
    FROM (
      SELECT *, p_create_date AS day, p_create_date - 1 AS day_off, 1 AS step FROM spans
      UNION ALL
      SELECT *, p_expiry_date + 1, p_expiry_date + 1, -1 FROM spans
    ) a
    ANTI JOIN spans b ON {join_condition} AND day_off BETWEEN b.p_create_date AND b.p_expiry_date
    )"""


VALID_PRODUCTS_TIMELINE_SQL = f"""
SELECT p_category, day AS from_day,
       (sum(sum(step)) OVER (PARTITION BY p_category ORDER BY day))::BIGINT AS n_valid
FROM {_availability_events_sql("p_category", "p_id")}
GROUP BY p_category, day
HAVING sum(step) <> 0
"""


def validity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps between each product's validity periods."""
    return validity.find_validity_gaps(read_lake(spark, data_dir))


VALIDITY_GAPS_SQL = f"""
SELECT p_id, day AS gap_start, lead(day) OVER (PARTITION BY p_id ORDER BY day) - 1 AS gap_end,
       (gap_end - gap_start + 1)::INT AS gap_days
FROM {_availability_events_sql("p_id")}
QUALIFY step = -1 AND gap_end IS NOT NULL
"""


def overlapping_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offer pairs per product with overlapping validity periods and different prices."""
    return validity.count_conflicting_offers(read_lake(spark, data_dir))


OVERLAPPING_PRICE_CONFLICTS_SQL = f"""
WITH offers AS (
  SELECT *, count(*) OVER (PARTITION BY p_id) AS n_offers
  FROM (SELECT DISTINCT p_id, p_price, p_create_date, p_expiry_date FROM {VALID_PERIODS})
  WHERE isfinite(p_price)
)
SELECT a.p_id, a.n_offers, count(*) AS n_conflicts,
       min(greatest(a.p_create_date, b.p_create_date)) AS first_conflict
FROM offers a
JOIN offers b ON a.p_id = b.p_id AND a.p_price < b.p_price
  AND a.p_create_date <= b.p_expiry_date AND b.p_create_date <= a.p_expiry_date
GROUP BY ALL
"""


def shelf_life_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's shelf-life distribution and how many records arrived expired."""
    return validity.shelf_life_distribution(read_lake(spark, data_dir))


SHELF_LIFE_PROFILE_SQL = """
SELECT p_category,
       CASE WHEN span IS NULL THEN 'unknown' WHEN span < 0 THEN 'reversed'
            WHEN span <= 30 THEN 'month' WHEN span <= 182 THEN 'half_year'
            WHEN span <= 365 THEN 'year' ELSE 'longer' END AS band,
       count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY p_category) AS category_share,
       avg(span) AS avg_days,
       count(*) FILTER (p_expiry_date < (written_at AT TIME ZONE 'UTC')::DATE)
         AS n_expired_on_arrival
FROM (SELECT *, p_expiry_date - p_create_date AS span FROM bronze_products)
GROUP BY p_category, band
"""


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an ID sketch per category and load month, then estimate distinct product counts."""
    sketch_table = VersionedTable(spark, create_scratch_folder(spark, "sketches"))
    sketch_table.write(sketches.build_id_sketches(read_lake(spark, data_dir)))
    return sketches.estimate_distinct_ids(sketch_table.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six price percentiles per category in bounded memory."""
    return sketches.estimate_percentiles(read_lake(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which IDs account for at least 0.1% of the lake's rows, in bounded memory."""
    return sketches.estimate_frequent_ids(read_lake(spark, data_dir))


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of product names with an edit distance of one."""
    return identity.find_misspelled_names(read_lake(spark, data_dir))


SIMILAR_PRODUCT_NAMES_SQL = """
WITH names AS (
  SELECT lower(trim(p_name, ' ')) AS name, count(*) AS n_rows
  FROM bronze_products WHERE name <> '' GROUP BY ALL
), shortened AS (
  SELECT name, place, name[:place - 1] || name[place + 1:] AS rest
  FROM (SELECT name, unnest(range(1, length(name) + 1)) AS place FROM names)
), pairs AS (
  SELECT a.name AS name_a, b.name AS name_b
  FROM shortened a JOIN shortened b USING (place, rest) WHERE a.name < b.name
  UNION
  SELECT least(name, rest), greatest(name, rest) FROM shortened
)
SELECT name_a, name_b, a.n_rows AS n_rows_a, b.n_rows AS n_rows_b
FROM pairs JOIN names a ON a.name = name_a JOIN names b ON b.name = name_b
"""


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IDs that refer to the same product across relistings and renames."""
    return identity.build_identity_groups(read_lake(spark, data_dir))


PRODUCT_IDENTITY_GROUPS_SQL = r"""
WITH RECURSIVE sightings AS (
  SELECT p_id, nullif(lower(trim(p_name, ' ')), '') AS name, count(*) AS n
  FROM bronze_products WHERE regexp_full_match(p_id, 'Pr\d+') GROUP BY ALL
), links AS (
  SELECT DISTINCT a.p_id AS source, b.p_id AS target
  FROM sightings a JOIN sightings b USING (name) WHERE a.n > 1 AND b.n > 1
), reached AS (
  SELECT p_id, p_id AS member FROM sightings
  UNION
  SELECT p_id, target FROM reached JOIN links ON member = source
)
SELECT p_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY p_id
"""
