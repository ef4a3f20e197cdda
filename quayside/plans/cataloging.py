"""Queries that register a lake in the catalog and run SQL against it."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct
from pyspark.sql.types import StringType, StructField, StructType

from quayside.audits.columns import profile_columns
from quayside.lake.flow import ingest_and_query
from quayside.lake.loading import append_to_lake
from quayside.plans.sql_parts import RECORDS, json_items
from quayside.plans.tables import (
    feed_files,
    create_job_folders,
    landing,
    create_temp_database,
    read_lake,
    table_path,
)
from quayside.products import PRODUCT_COLUMNS, PRODUCTS
from quayside.reports.prices import CATEGORY_REPORT, PRICE_STATISTICS
from quayside.sources.decoding import decode
from quayside.storage.catalog import LakeDatabase
from quayside.storage.scratch import store, create_scratch_folder


def _register_lake(spark: SparkSession, data_dir: str) -> LakeDatabase:
    """Register the data directory's lake in place as the ``products`` table."""
    database = create_temp_database(spark)
    database.register("products", table_path(data_dir, "bronze_products"))
    return database


def _register_lake_copy(spark: SparkSession, data_dir: str) -> tuple[LakeDatabase, str]:
    """Copy the lake's records to a scratch lake that is safe to append to, and register it."""
    database = create_temp_database(spark)
    lake_path = create_scratch_folder(spark, "lake")
    append_to_lake(read_lake(spark, data_dir).select(*PRODUCT_COLUMNS), lake_path)
    database.register("products", lake_path)
    return database, lake_path


def ingest_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed files into a lake, register it, and run a SQL report per category."""
    lake_path, checkpoint_path = create_job_folders(spark)
    return ingest_and_query(
        landing(data_dir),
        lake_path,
        checkpoint_path,
        create_temp_database(spark),
        "products",
        CATEGORY_REPORT,
    )


INGEST_CATALOG_REPORT_SQL = f"""
SELECT p_category, count(*) AS n_products, sum(p_price) FILTER (isfinite(p_price)) AS total_price,
       min(p_create_date) AS first_created, max(p_expiry_date) AS last_expiry
FROM {RECORDS}
GROUP BY ALL
"""


def catalog_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a lake and list the catalog table's columns with their non-null counts."""
    database, _ = _register_lake_copy(spark, data_dir)
    column_stats = [
        struct(
            lit(ordinal).alias("column_no"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count(name).alias("n_filled"),
        )
        for ordinal, (name, data_type) in enumerate(
            database.columns("products").items(), 1
        )
    ]
    return (
        database.table("products")
        .agg(array(column_stats).alias("all"))
        .select(inline("all"))
    )


CATALOG_REGISTER_SQL = f"""
SELECT unnest([1, 2, 3, 4, 5, 6]) AS column_no,
       unnest({PRODUCTS.columns}) AS column_name,
       unnest(['string', 'string', 'string', 'double', 'date', 'date']) AS data_type,
       unnest([count(p_id), count(p_name), count(p_category), count(p_price),
               count(p_create_date), count(p_expiry_date)]) AS n_filled
FROM bronze_products
"""


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a registered lake's rows per category before and after the feeds are appended."""
    database, lake_path = _register_lake_copy(spark, data_dir)
    query = "SELECT p_category, count(*) AS n FROM products GROUP BY p_category"
    before_df = store(database.sql(query).toDF("known_category", "n_before")).rows
    append_to_lake(
        landing(data_dir).records(spark, PRODUCTS).select(*PRODUCT_COLUMNS), lake_path
    )
    after_df = database.sql(query).toDF("p_category", "n_after")
    joined_df = after_df.join(
        before_df, col("p_category").eqNullSafe(col("known_category")), "left"
    )
    return joined_df.select(
        "p_category", coalesce("n_before", lit(0)).alias("n_before"), "n_after"
    )


CATALOG_REFRESH_SQL = f"""
SELECT p_category, count(written_at) AS n_before, count(*) AS n_after
FROM (FROM bronze_products UNION ALL BY NAME FROM {RECORDS})
GROUP BY ALL
"""


def catalog_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append JSON records that add a ``currency`` column, then count across old and new files."""
    database, lake_path = _register_lake_copy(spark, data_dir)
    evolved_spec = replace(
        PRODUCTS,
        schema=StructType([*PRODUCTS.schema, StructField("currency", StringType())]),
    )
    records_df = decode(feed_files(spark, data_dir, "json"), "json", evolved_spec)
    append_to_lake(records_df.select(*evolved_spec.columns), lake_path)
    database.register("products", lake_path)
    return database.sql(
        "SELECT p_category, currency, count(*) AS n_rows FROM products GROUP BY ALL"
    )


CATALOG_SCHEMA_CHANGE_SQL = f"""
SELECT p_category, currency, count(*) AS n_rows
FROM (
  SELECT p_category, NULL AS currency FROM bronze_products
  UNION ALL
  SELECT item->>'p_category', item->>'currency' FROM {json_items("json_files")}
)
GROUP BY ALL
"""


def lake_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized SQL query on the lake for 2025 price statistics per category."""
    params = {"first_day": date(2025, 1, 1), "last_day": date(2025, 12, 31)}
    return _register_lake(spark, data_dir).sql(PRICE_STATISTICS, params)


LAKE_PRICE_STATISTICS_SQL = """
SELECT p_category, count(*) AS n_rows, count(DISTINCT p_id) AS n_ids, min(p_price) AS min_price,
       max(p_price) AS max_price, avg(p_price) AS avg_price, median(p_price) AS median_price
FROM bronze_products
WHERE year(p_create_date) = 2025 AND isfinite(p_price)
GROUP BY ALL
"""


def catalog_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the record columns of the cataloged lake: nulls, distinct values, range and skew."""
    return profile_columns(
        _register_lake(spark, data_dir).table("products").drop("written_at")
    )


def _column_profile_sql(name: str) -> str:
    text_expr = "NULL" if name == "p_price" else name
    numeric_expr = (
        "if(isfinite(p_price), p_price, NULL)" if name == "p_price" else "NULL"
    )
    return f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
           count(DISTINCT {name}) AS n_distinct,
           (SELECT coalesce(max(n), 0)
            FROM (SELECT count({name}) AS n FROM bronze_products GROUP BY {name})) AS top_count,
           min({text_expr})::VARCHAR AS min_text, max({text_expr})::VARCHAR AS max_text,
           min({numeric_expr})::DOUBLE AS min_number, max({numeric_expr})::DOUBLE AS max_number
    FROM bronze_products
    """


CATALOG_COLUMN_STATS_SQL = "UNION ALL".join(map(_column_profile_sql, PRODUCT_COLUMNS))
