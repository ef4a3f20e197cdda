"""Queries that train a model on the tables and apply it."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.learning import free_form, names
from quayside.learning.tiers import cluster_prices
from quayside.plans.sql_parts import PRICED_PRODUCTS
from quayside.plans.tables import feed_folder, read_lake
from quayside.session import repartition_small_scan
from quayside.sources.landing import read_documents
from quayside.storage.scratch import store, create_scratch_folder
from quayside.storage.versioned import VersionedTable

# Names first seen at or after this timestamp are held out of training.
TEST_FROM = datetime(2025, 3, 1, tzinfo=timezone.utc)


def _save_and_reload(model: DataFrame) -> DataFrame:
    spark = model.sparkSession
    path = create_scratch_folder(spark, "model")
    VersionedTable(spark, path).write(model)
    return VersionedTable(spark, path).read()


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the older product names and predict a category for every name."""
    examples_df = store(
        names.build_category_examples(read_lake(spark, data_dir), TEST_FROM)
    ).rows
    model = names.train_category_model(
        examples_df.filter(col("data_split") == names.TRAIN)
    )
    return names.predict_categories(examples_df, _save_and_reload(model))


_SPLIT = f"""
CASE WHEN known IS NULL THEN 'unlabelled'
     WHEN first_written >= TIMESTAMPTZ '{TEST_FROM}' THEN 'test' ELSE 'train' END AS data_split
"""
KNOWN_CATEGORIES_SQL = f"""
SELECT p_name, known AS known_category, {_SPLIT}
FROM (
  SELECT p_name, nullif(lower(trim(p_category, ' ')), '') AS known, count(*) AS n,
         min(min(written_at)) OVER (PARTITION BY p_name) AS first_written
  FROM bronze_products WHERE trim(p_name, ' ') <> '' GROUP BY p_name, known
)
QUALIFY row_number() OVER (PARTITION BY p_name ORDER BY known IS NULL, n DESC, known) = 1
"""


def predict_missing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the older product names and predict a price for every name."""
    examples_df = store(
        names.build_price_examples(read_lake(spark, data_dir), TEST_FROM)
    ).rows
    model = names.train_price_model(
        examples_df.filter(col("data_split") == names.TRAIN)
    )
    return names.predict_prices(examples_df, _save_and_reload(model))


KNOWN_PRICES_SQL = f"""
SELECT p_name, known AS known_price, {_SPLIT}
FROM (
  SELECT p_name, median(p_price) FILTER (isfinite(p_price) AND p_price > 0) AS known,
         min(written_at) AS first_written
  FROM bronze_products WHERE trim(p_name, ' ') <> '' GROUP BY p_name
)
"""


def extract_free_form_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's six fields, falling back to a model trained on labelled documents."""
    documents_df = read_documents(spark, feed_folder(data_dir, "text"))
    model = free_form.train_field_model(
        repartition_small_scan(documents_df.select("file_text"))
    )
    return free_form.extract_fields_with_fallback(documents_df, _save_and_reload(model))


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each category's prices into budget, mid-range and premium tiers."""
    return cluster_prices(read_lake(spark, data_dir))


_NEAREST = """
list_position([abs(x - c) <= list_min([abs(x - o) FOR o IN centres]) + 1e-9 FOR c IN centres], true)
"""
PRICE_TIERS_SQL = f"""
WITH RECURSIVE logs AS (
  SELECT p_category, p_price, ln(p_price) AS x FROM {PRICED_PRODUCTS}
), steps AS (
  SELECT p_category, 1 AS step, [xs[(k * len(xs) + 5) // 6] FOR k IN [1, 3, 5]] AS centres
  FROM (SELECT p_category, list(x ORDER BY x) AS xs FROM logs GROUP BY ALL)
  WHERE list_unique(centres) = 3
  UNION ALL
  SELECT p_category, step + 1, [coalesce(avg(x) FILTER (tier = 1), centres[1]),
                                coalesce(avg(x) FILTER (tier = 2), centres[2]),
                                coalesce(avg(x) FILTER (tier = 3), centres[3])]
  FROM (SELECT *, {_NEAREST} AS tier FROM steps JOIN logs USING (p_category) WHERE step < 10)
  GROUP BY p_category, step, centres
)
SELECT p_category, {_NEAREST} AS tier, count(*) AS n_rows, min(p_price) AS min_price,
       max(p_price) AS max_price, exp(avg(x)) AS centre_price
FROM steps JOIN logs USING (p_category)
WHERE step = 10
GROUP BY ALL
"""
