"""Queries that join, correct and migrate the maintained tables."""

from __future__ import annotations

from datetime import date, datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.lake.current import CurrentProducts
from quayside.lake.history import PriceHistory
from quayside.lake.loading import LineageTable
from quayside.lake.maintenance import TieredLake
from quayside.lake.relocation import move_to_store
from quayside.lake.withdrawal import roll_back_files
from quayside.plans.ingestion import INGEST_WITH_QUARANTINE_SQL
from quayside.plans.sql_parts import FIELDS, LANDED_DAY, RECORDS
from quayside.plans.tables import landing, create_temp_database, read_lake
from quayside.plans.upkeep import (
    CURRENT_PRODUCTS_UPSERT_SQL,
    IS_CURRENT,
    PRODUCT_PRICE_HISTORY_SQL,
)
from quayside.session import run_concurrently
from quayside.storage.scratch import create_scratch_folder
from quayside.streaming.sinks import DRAIN

# Spark SQL: join each current product to its price history, lineage and archive aggregates.
_PRODUCT_DOSSIERS = """
SELECT p_id, p_price, seen_at, coalesce(n_versions, 0) AS n_versions, history_price,
       coalesce(n_feed_records, 0) AS n_feed_records, coalesce(n_archived, 0) AS n_archived
FROM current_products
LEFT JOIN (
  SELECT p_id, count(*) AS n_versions, max_by(p_price, version_no) AS history_price
  FROM price_history GROUP BY p_id
) USING (p_id)
LEFT JOIN (SELECT p_id, count(*) AS n_feed_records FROM lineage GROUP BY p_id) USING (p_id)
LEFT JOIN (
  SELECT p_id, count(*) AS n_archived FROM tiers WHERE store_name = 'archive' GROUP BY p_id
) USING (p_id)
"""


def catalog_maintained_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four maintained tables, update each, and join their latest rows in SQL."""
    lake_df = read_lake(spark, data_dir)
    feeds = landing(data_dir)
    root = create_scratch_folder(spark, "tables")
    is_initial_load = col("written_at") < datetime(2025, 3, 1, tzinfo=timezone.utc)
    current = CurrentProducts(spark, f"{root}/current_products")
    history = PriceHistory(spark, f"{root}/price_history")
    lineage = LineageTable(spark, f"{root}/lineage")
    tiers = TieredLake(spark, f"{root}/tiers")

    def build_tiers() -> None:
        tiers.append(lake_df)
        tiers.archive_expired(before=date(2025, 1, 1))

    run_concurrently(
        spark,
        lambda: current.build(lake_df),
        lambda: history.build(lake_df.filter(is_initial_load)),
        lambda: lineage.load(feeds.files(spark)),
        build_tiers,
    )

    database = create_temp_database(spark)
    for name in ("current_products", "price_history", "lineage", "tiers"):
        database.register(name, f"{root}/{name}")
        database.table(name).count()

    run_concurrently(
        spark,
        lambda: current.follow(feeds, f"{root}/checkpoint", DRAIN).awaitTermination(),
        lambda: history.merge(lake_df.filter(~is_initial_load)),
        lambda: lineage.reload(feeds.files(spark), [date(2025, 6, 16)]),
        lambda: tiers.archive_expired(before=date(2025, 6, 1)),
    )
    return database.sql(_PRODUCT_DOSSIERS)


CATALOG_MAINTAINED_TABLES_SQL = f"""
WITH history AS ({PRODUCT_PRICE_HISTORY_SQL}), records AS (FROM {RECORDS})
SELECT p_id, p_price, seen_at,
       (SELECT count(*) FROM history h WHERE h.p_id = c.p_id) AS n_versions,
       (SELECT h.p_price FROM history h WHERE h.p_id = c.p_id AND valid_until IS NULL)
         AS history_price,
       (SELECT count(*) FROM records r WHERE r.p_id = c.p_id) AS n_feed_records,
       (SELECT count(*) FROM bronze_products b
        WHERE b.p_id = c.p_id AND b.p_expiry_date < DATE '2025-06-01') AS n_archived
FROM ({CURRENT_PRODUCTS_UPSERT_SQL}) c
"""


def withdraw_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feeds, then roll back files from sender "north" landed on or after 16 June 2025."""
    lake_df = read_lake(spark, data_dir)
    feeds = landing(data_dir)
    root = create_scratch_folder(spark, "tables")
    lineage = LineageTable(spark, f"{root}/lineage")
    current = CurrentProducts(spark, f"{root}/now")
    lineage.load(feeds.files(spark))
    current.build(lake_df)
    current.follow(feeds, f"{root}/checkpoint", DRAIN).awaitTermination()
    cutoff = datetime(2025, 6, 16, tzinfo=timezone.utc)
    rollback_condition = col("file_name").startswith("north_") & (
        col("landed_at") >= cutoff
    )
    return roll_back_files(rollback_condition, lineage, current, lake_df)


WITHDRAW_DELIVERY_SQL = f"""
WITH records AS (
  SELECT *, file_name ^@ 'north_' AND {LANDED_DAY} >= DATE '2025-06-16' AS faulty FROM {RECORDS}
), corrected AS (
  FROM (
    SELECT {FIELDS}, written_at AS seen_at FROM bronze_products
    UNION ALL
    SELECT {FIELDS}, landed_at FROM records WHERE NOT faulty
  )
  QUALIFY {IS_CURRENT}
)
SELECT p_id, n_withdrawn, n_kept,
       CASE WHEN corrected.seen_at IS NULL THEN 'deleted'
            WHEN corrected IS DISTINCT FROM former THEN 'reverted'
            ELSE 'unchanged' END AS outcome,
       corrected.* EXCLUDE (p_id)
FROM (
  SELECT p_id, count(*) FILTER (faulty) AS n_withdrawn, count(*) FILTER (NOT faulty) AS n_kept
  FROM records GROUP BY p_id HAVING n_withdrawn > 0
)
JOIN ({CURRENT_PRODUCTS_UPSERT_SQL}) former USING (p_id)
LEFT JOIN corrected USING (p_id)
"""

# Spark SQL: per-category aggregates for the lake and quarantine tables.
_HOLDINGS = """
SELECT table_name, p_category, count(*) AS n_rows, count(DISTINCT p_id) AS n_ids,
       sum(p_price) FILTER (WHERE abs(p_price) < double('inf')) AS total_price
FROM (
  SELECT 'lake' AS table_name, p_id, p_category, p_price FROM lake
  UNION ALL
  SELECT 'quarantine', p_id, p_category, p_price FROM quarantine
)
GROUP BY table_name, p_category
"""


def mount_viewfs(spark: SparkSession, folder: str) -> str:
    """Mount a folder for this session only and return its ``viewfs://`` URI."""
    mount_table = f"store{uuid4().hex}"
    spark.conf.set(f"fs.viewfs.mounttable.{mount_table}.link./mount", folder)
    return f"viewfs://{mount_table}/mount"


def lake_move_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the lake to storage with a different URI scheme, then ingest and query it there."""
    database = create_temp_database(spark)
    store_uri = mount_viewfs(spark, create_scratch_folder(spark, "store"))
    move_to_store(read_lake(spark, data_dir), landing(data_dir), store_uri, database)
    return database.sql(_HOLDINGS)


LAKE_MOVE_TO_STORE_SQL = f"""
SELECT if(verdict <> 'ok', 'quarantine', 'lake') AS table_name, p_category, count(*) AS n_rows,
       count(DISTINCT p_id) AS n_ids, sum(p_price) FILTER (isfinite(p_price)) AS total_price
FROM (FROM bronze_products UNION ALL BY NAME FROM ({INGEST_WITH_QUARANTINE_SQL}))
GROUP BY ALL
"""
