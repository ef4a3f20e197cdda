"""Maintenance queries for the lake and its derived tables."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from quayside.functions.values import utc_date
from quayside.lake.cleaning import fill_from_earlier, standardize
from quayside.lake.current import CurrentProducts, get_changes_since
from quayside.lake.history import PriceHistory
from quayside.lake.loading import append_to_lake
from quayside.lake.maintenance import (
    TieredLake,
    compact,
    creation_month,
    deduplicate_records,
)
from quayside.operators.layout import one_task_per_file
from quayside.plans.ingestion import lake_validation_metrics
from quayside.plans.sql_parts import FIELDS, RECORDS
from quayside.plans.tables import (
    LAKE_SCHEMA,
    create_job_folders,
    landing,
    create_temp_database,
    read_lake,
)
from quayside.products import PRODUCT_COLUMNS
from quayside.session import defaults, small_file_settings
from quayside.storage.scratch import create_scratch_folder
from quayside.storage.versioned import VersionedTable
from quayside.streaming.sinks import DRAIN

_ROWS_PER_DAILY_FILE = 1_000_000


def _write_daily_files(rows: DataFrame) -> str:
    """Simulate daily appends by writing rows to one folder, with each file covering one UTC day."""
    lake_path = create_scratch_folder(rows.sparkSession, "lake")
    with_day = rows.withColumn("day", utc_date(col("written_at")))
    append_to_lake(
        one_task_per_file(with_day, "day", _ROWS_PER_DAILY_FILE).drop("day"), lake_path
    )
    return lake_path


def lake_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact daily files into creation-month partitions and return per-partition metrics."""
    target = f"{create_scratch_folder(spark, 'compacted')}/table"
    with defaults(spark, small_file_settings(spark)):
        compact(
            spark,
            _write_daily_files(read_lake(spark, data_dir)),
            target,
            creation_month(),
        )
        table = spark.read.schema(
            f"{LAKE_SCHEMA.toDDL()}, create_month string"
        ).parquet(target)
    n_files = count_distinct("_metadata.file_name").alias("n_files")
    return table.groupBy("create_month").agg(*lake_validation_metrics(), n_files)


# The expected file count assumes that each partition fits in a single file.
LAKE_COMPACT_SQL = """
SELECT coalesce(left(p_create_date::VARCHAR, 7), 'unknown') AS create_month, count(*) AS n_rows,
       count(DISTINCT p_id) AS n_ids, sum(p_price) FILTER (isfinite(p_price)) AS total_price,
       1::BIGINT AS n_files
FROM bronze_products
GROUP BY ALL
"""


def lake_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the deduplicated lake as a table, with an occurrence count for each record."""
    table = VersionedTable(spark, create_scratch_folder(spark, "distinct"))
    table.write(deduplicate_records(read_lake(spark, data_dir), PRODUCT_COLUMNS))
    return table.read()


LAKE_DEDUP_SQL = f"""
SELECT {FIELDS}, count(*) AS n_copies,
       min(written_at) AS first_written, max(written_at) AS last_written
FROM bronze_products
GROUP BY ALL
"""


def lake_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and register a copy of the lake with standardized ids, names and categories."""
    table = VersionedTable(spark, create_scratch_folder(spark, "standardized"))
    table.write(standardize(read_lake(spark, data_dir)))
    database = create_temp_database(spark)
    database.register("standardized_products", *table.locations())
    return database.table("standardized_products")


LAKE_STANDARDIZE_SQL = r"""
WITH tidy AS (
  SELECT nullif(trim(regexp_replace(
           nfc_normalize(COLUMNS('p_id|p_name|p_category')), '[\t-\r ]+', ' ', 'g'), ' '), ''),
         * EXCLUDE (p_id, p_name, p_category)
  FROM bronze_products
)
SELECT * EXCLUDE (n) REPLACE (
  regexp_replace(p_id, '^[pP][rR](\d+)$', 'Pr\1') AS p_id,
  first_value(p_category) OVER (PARTITION BY lower(p_category) ORDER BY n DESC, p_category)
    AS p_category
)
FROM (SELECT *, count(*) OVER (PARTITION BY p_category) AS n FROM tidy)
"""


def fill_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing names, categories and prices from each product's earlier records."""
    return fill_from_earlier(read_lake(spark, data_dir))


FILL_MISSING_FIELDS_SQL = """
WITH filled AS (
  SELECT *,
         coalesce(p_name, (max({t: written_at, v: p_name})
           FILTER (p_id IS NOT NULL AND p_name IS NOT NULL) OVER earlier).v) AS name,
         coalesce(p_category, (max({t: written_at, v: p_category})
           FILTER (p_id IS NOT NULL AND p_category IS NOT NULL) OVER earlier).v) AS category,
         coalesce(p_price, (max({t: written_at, v: p_price})
           FILTER (p_id IS NOT NULL AND p_price IS NOT NULL) OVER earlier).v) AS price
  FROM bronze_products
  WINDOW earlier AS (PARTITION BY p_id ORDER BY written_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT p_id, name AS p_name, category AS p_category, price AS p_price,
       p_create_date, p_expiry_date, written_at,
       (name IS DISTINCT FROM filled.p_name)::INT
         + (category IS DISTINCT FROM filled.p_category)::INT
         + (price IS DISTINCT FROM filled.p_price)::INT AS n_filled
FROM filled
"""


def lake_archive_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive records that expired before June 2025 and summarize all rows by tier and category."""
    lake = TieredLake(spark, create_scratch_folder(spark, "tiers"))
    lake.append(read_lake(spark, data_dir))
    lake.archive_expired(before=date(2025, 6, 1))
    by_tier_and_category = lake.read().groupBy("store_name", "p_category")
    return by_tier_and_category.agg(
        count("*").alias("n_rows"),
        F.min("p_expiry_date").alias("first_expiry"),
        F.max("p_expiry_date").alias("last_expiry"),
    )


LAKE_ARCHIVE_EXPIRED_SQL = """
SELECT if(p_expiry_date < DATE '2025-06-01', 'archive', 'live') AS store_name, p_category,
       count(*) AS n_rows, min(p_expiry_date) AS first_expiry, max(p_expiry_date) AS last_expiry
FROM bronze_products
GROUP BY ALL
"""


def current_products_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current products table from the lake, then stream upserts from the feeds."""
    path, checkpoint = create_job_folders(spark)
    current = CurrentProducts(spark, path)
    current.build(read_lake(spark, data_dir))
    current.follow(landing(data_dir), checkpoint, DRAIN).awaitTermination()
    return current.read()


IS_CURRENT = """
p_id IS NOT NULL AND row_number() OVER (
  PARTITION BY p_id
  ORDER BY p_create_date DESC, seen_at DESC, p_price DESC, p_expiry_date DESC, p_name DESC,
           p_category DESC
) = 1
"""
CURRENT_PRODUCTS_UPSERT_SQL = f"""
FROM (
  SELECT {FIELDS}, written_at AS seen_at FROM bronze_products
  UNION ALL
  SELECT {FIELDS}, landed_at FROM {RECORDS}
)
QUALIFY {IS_CURRENT}
"""


def lake_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added or changed since 2025-01-01 UTC."""
    return get_changes_since(
        read_lake(spark, data_dir), datetime(2025, 1, 1, tzinfo=timezone.utc)
    )


LAKE_SNAPSHOT_DIFF_SQL = f"""
WITH seen AS (SELECT *, written_at AS seen_at FROM bronze_products)
SELECT p_id, if(o.seen_at IS NULL, 'added', 'changed') AS change_kind,
       CASE WHEN o.seen_at IS NOT NULL THEN concat_ws(',',
         if(o.p_name IS DISTINCT FROM n.p_name, 'p_name', NULL),
         if(o.p_category IS DISTINCT FROM n.p_category, 'p_category', NULL),
         if(o.p_price IS DISTINCT FROM n.p_price, 'p_price', NULL),
         if(o.p_expiry_date IS DISTINCT FROM n.p_expiry_date, 'p_expiry_date', NULL)
       ) END AS changed_fields,
       o.p_price AS old_price, n.p_price AS new_price
FROM (FROM seen QUALIFY {IS_CURRENT}) n
LEFT JOIN (FROM seen WHERE seen_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' QUALIFY {IS_CURRENT}) o
  USING (p_id)
WHERE changed_fields IS DISTINCT FROM ''
"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 price history from rows written before March 2025, then merge later rows."""
    lake = read_lake(spark, data_dir)
    is_before_cutoff = col("written_at") < datetime(2025, 3, 1, tzinfo=timezone.utc)
    history = PriceHistory(spark, create_scratch_folder(spark, "history"))
    history.build(lake.filter(is_before_cutoff))
    history.merge(lake.filter(~is_before_cutoff))
    return history.read()


PRODUCT_PRICE_HISTORY_SQL = """
WITH daily AS (
  SELECT p_id, p_create_date AS valid_from, last(p_price ORDER BY written_at, p_price) AS p_price
  FROM bronze_products
  WHERE p_id IS NOT NULL AND p_create_date IS NOT NULL AND isfinite(p_price)
  GROUP BY ALL
), changes AS (
  FROM daily
  QUALIFY p_price IS DISTINCT FROM lag(p_price) OVER (PARTITION BY p_id ORDER BY valid_from)
)
SELECT p_id, (row_number() OVER by_date)::INT AS version_no, p_price, valid_from,
       lead(valid_from) OVER by_date AS valid_until
FROM changes
WINDOW by_date AS (PARTITION BY p_id ORDER BY valid_from)
"""
