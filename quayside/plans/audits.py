"""Queries that audit the landing directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.audits import arrivals, formats, records
from quayside.plans.sql_parts import (
    CSV_LINES,
    DOCUMENTS,
    FIELDS,
    FILES,
    IS_VISIBLE,
    LANDED_DAY,
    RECORDS,
    VALIDITY_PATTERN,
    csv_cells,
    json_items,
    parse_date,
)
from quayside.plans.tables import feed_files, landing, read_lake
from quayside.products import PRODUCTS

_DECLARED = PRODUCTS.feed_schema.fieldNames()


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and bytes per feed and day, with counts of hidden, empty and small files."""
    return arrivals.inventory(landing(data_dir).files(spark))


LANDING_INVENTORY_SQL = f"""
SELECT feed, {LANDED_DAY} AS landed_day, count(*) AS n_files,
       count(*) FILTER (NOT {IS_VISIBLE}) AS n_hidden,
       count(*) FILTER (file_text = '') AS n_empty,
       count(*) FILTER (strlen(file_text) < 1024) AS n_small,
       sum(strlen(file_text))::BIGINT AS total_bytes, max(strlen(file_text)) AS max_bytes
FROM {FILES}
GROUP BY ALL
"""


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files that were resent under a new name and would be loaded twice."""
    return arrivals.find_duplicate_files(landing(data_dir).files(spark))


RESENT_FILES_SQL = f"""
SELECT feed, file_name, first_value(file_name) OVER copies AS original_name,
       (epoch_us(landed_at) - epoch_us(min(landed_at) OVER copies)) // 1000000 AS delay_seconds
FROM {FILES}
WHERE {IS_VISIBLE} AND file_text <> ''
WINDOW copies AS (PARTITION BY feed, file_text ORDER BY landed_at, file_name)
QUALIFY file_name <> original_name
"""


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving files that a stream with a one-week ``maxFileAge`` could skip."""
    return arrivals.find_late(landing(data_dir).files(spark))


LATE_FILES_SQL = f"""
SELECT feed, file_name, max(modified_at) OVER earlier AS newest_seen,
       (epoch_us(newest_seen) - epoch_us(modified_at)) // 1000000 AS behind_seconds
FROM {FILES}
WHERE {IS_VISIBLE}
WINDOW earlier AS (PARTITION BY feed ORDER BY landed_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
QUALIFY epoch_us(newest_seen) - epoch_us(modified_at) > 604800000000
"""


def json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key and type in the JSON feed, and whether the schema declares the key."""
    return formats.discover_json_keys(feed_files(spark, data_dir, "json"), _DECLARED)


JSON_SCHEMA_DISCOVERY_SQL = f"""
WITH RECURSIVE members AS (
  SELECT file_name, landed_at, NULL::VARCHAR AS key_path, item FROM {json_items("json_files")}
  UNION ALL
  SELECT file_name, landed_at, concat_ws('.', key_path, member.key), member.value
  FROM (FROM members WHERE json_type(item) = 'OBJECT') parent, json_each(parent.item) member
)
SELECT key_path,
       CASE WHEN json_type(item) = 'VARCHAR' THEN 'string'
            WHEN json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(coalesce(json_type(item), 'null')) END AS json_type,
       count(*) AS n_values, count(DISTINCT file_name) AS n_files, min(landed_at) AS first_landed,
       key_path IN {_DECLARED} AS is_declared
FROM members
WHERE key_path IS NOT NULL
GROUP BY ALL
"""


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List CSV header variants, with the number of records that positional mapping could affect."""
    return formats.profile_csv_headers(feed_files(spark, data_dir, "csv"), _DECLARED)


CSV_HEADER_DRIFT_SQL = f"""
WITH headers AS (
  SELECT landed_at, lines[1] AS head, {csv_cells("lines[1]")} AS cells, len(lines) - 1 AS n,
         CASE WHEN cells = {_DECLARED} THEN 'declared'
              WHEN list_sort(cells) = {sorted(_DECLARED)} THEN 'reordered'
              WHEN cells[:6] = {_DECLARED} THEN 'wider'
              WHEN regexp_matches(lower(head), '{"|".join(_DECLARED)}') THEN 'altered'
              ELSE 'absent' END AS verdict
  FROM (SELECT landed_at, {CSV_LINES} AS lines FROM csv_files WHERE {IS_VISIBLE})
  WHERE len(lines) > 0
)
SELECT if(verdict = 'absent', NULL, head) AS header_line, verdict, count(*) AS n_files,
       sum(n)::BIGINT AS n_records, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM headers
GROUP BY ALL
"""


def text_label_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels found in text documents, to identify fields that the extractors miss."""
    return formats.discover_labels(feed_files(spark, data_dir, "text"))


TEXT_LABEL_DISCOVERY_SQL = rf"""
SELECT trim(split_part(line, ':', 1), ' ') AS label_text,
       count(*) AS n_lines, count(DISTINCT file_name) AS n_files,
       count(*) FILTER (trim(line[strpos(line, ':') + 1:], ' ') = '') AS n_empty
FROM (SELECT file_name, unnest(regexp_split_to_array(file_text, '[\r\n]')) AS line FROM {DOCUMENTS})
WHERE contains(line, ':') AND regexp_matches(label_text, '^\pL') AND length(label_text) <= 30
GROUP BY ALL
"""


def strict_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid dates that would fail strict ingestion, so that they can be fixed."""
    return formats.find_invalid_dates(feed_files(spark, data_dir, "text"))


STRICT_DATE_CHECK_SQL = f"""
FROM (
  SELECT file_name,
         regexp_extract(file_text, {VALIDITY_PATTERN}, 1) AS p_create_date,
         regexp_extract(file_text, {VALIDITY_PATTERN}, 2) AS p_expiry_date
  FROM {DOCUMENTS}
) UNPIVOT (bad_date FOR field_name IN (p_create_date, p_expiry_date))
WHERE bad_date <> '' AND {parse_date("bad_date")} IS NULL
"""


def feed_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values after reading or extraction, per feed, day and field."""
    return records.field_completeness(
        landing(data_dir).records(spark, PRODUCTS), PRODUCTS.schema
    )


FEED_FIELD_COMPLETENESS_SQL = f"""
SELECT feed, landed_day, field_name, count(*) AS n_records, count(*) - count(given) AS n_null,
       count(*) FILTER (trim(given, ' ') = '') AS n_blank,
       count(*) FILTER (trim(given, ' ') <> '') / count(*) AS filled_share
FROM (SELECT feed, {LANDED_DAY} AS landed_day, COLUMNS('^p_')::VARCHAR FROM {RECORDS})
UNPIVOT INCLUDE NULLS (given FOR field_name IN ({FIELDS}))
GROUP BY ALL
"""


def cross_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (product ID, create date) keys that appear in multiple feeds with conflicting values."""
    return records.find_feed_conflicts(landing(data_dir).records(spark, PRODUCTS))


CROSS_FEED_CONFLICTS_SQL = f"""
SELECT p_id, p_create_date, count(DISTINCT feed)::INT AS n_feeds, count(*) AS n_records,
       count(DISTINCT nullif(trim(p_name, ' '), '')) AS n_names,
       count(DISTINCT nullif(trim(p_category, ' '), '')) AS n_categories,
       count(DISTINCT floor(p_price)) FILTER (isfinite(p_price)) AS n_prices,
       count(DISTINCT p_expiry_date) AS n_expiries
FROM {RECORDS}
WHERE p_id IS NOT NULL AND p_create_date IS NOT NULL
GROUP BY ALL
HAVING n_feeds > 1 AND greatest(n_names, n_categories, n_prices, n_expiries) > 1
"""


def reconcile_feeds_with_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify landed records as already in the lake, revised or new before loading them."""
    landed_df = landing(data_dir).records(spark, PRODUCTS)
    return records.reconcile(landed_df, read_lake(spark, data_dir))


RECONCILE_FEEDS_WITH_LAKE_SQL = f"""
SELECT *, CASE WHEN n_in_lake > 0 THEN 'present'
               WHEN p_id IN (SELECT p_id FROM bronze_products) THEN 'revised'
               ELSE 'new' END AS verdict
FROM (
  SELECT {FIELDS}, count(feed) AS n_in_feeds, count(written_at) AS n_in_lake
  FROM (FROM {RECORDS} UNION ALL BY NAME FROM bronze_products)
  GROUP BY ALL
)
WHERE n_in_feeds > 0
"""
