"""Queries that recover records that standard ingestion drops or parses incorrectly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.lake.documents import DocumentTable
from quayside.lake.loading import append_to_lake
from quayside.plans.extraction import PARSE_DOCUMENTS_SQL
from quayside.plans.sql_parts import (
    CONTENT,
    CSV_FIELDS,
    CSV_LINES,
    DOCUMENT_FIELDS,
    FIELDS,
    FILES,
    IS_VISIBLE,
    JSON_FIELDS,
    WHITESPACE_PATTERN,
    csv_cells,
    csv_rows,
    json_items,
)
from quayside.plans.tables import feed_files, landing, read_table
from quayside.products import FULL_PRICE_PRODUCTS, NAME_LABEL, PRODUCTS
from quayside.sources.repair import (
    read_csv_by_header,
    later_json_lines,
    read_misfiled,
    read_repaired,
    split_documents,
)
from quayside.storage.scratch import create_scratch_folder


def _read_file_texts(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return feed_files(spark, data_dir, feed).select("file_name", "file_text")


def recover_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the JSON Lines records that ingestion drops: all but the first in each file."""
    return later_json_lines(_read_file_texts(spark, data_dir, "json"), PRODUCTS)


RECOVER_JSON_LINES_SQL = rf"""
WITH lines AS (
  SELECT file_name, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_no
  FROM (SELECT file_name, split({CONTENT}, chr(10)) AS parts FROM json_files WHERE {IS_VISIBLE})
), objects AS (
  SELECT *, CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT' THEN line::JSON END AS item
  FROM lines
  WHERE regexp_matches(line, '[^ \t\r]')
)
SELECT file_name, line_no, {JSON_FIELDS}, item IS NULL AS broken
FROM objects
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
QUALIFY row_number() OVER in_file > 1 AND first_value(item) OVER in_file IS NOT NULL
"""


def csv_bind_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each CSV file with its own delimiter, mapping columns by header instead of position."""
    return read_csv_by_header(_read_file_texts(spark, data_dir, "csv"), PRODUCTS)


CSV_BIND_BY_HEADER_SQL = f"""
WITH lines AS (
  SELECT file_name, parts[1] AS head, unnest(parts) AS line, generate_subscripts(parts, 1) AS n,
         head LIKE '%;%' AND head NOT LIKE '%,%' AS semicolons
  FROM (SELECT file_name, {CSV_LINES} AS parts FROM csv_files WHERE {IS_VISIBLE})
), named AS (
  SELECT *, if(semicolons, {csv_cells("line", ";")}, {csv_cells("line")}) AS given,
         [replace(lower(trim(name, ' ')), 'p_created_date', 'p_create_date')
          FOR name IN if(semicolons, {csv_cells("head", ";")}, {csv_cells("head")})] AS names
  FROM lines
), placed AS (
  SELECT *, [list_position(names, field) FOR field IN {PRODUCTS.columns}] AS places,
         list_count(places) > 0 AS has_header
  FROM named
)
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY n))::INT AS record_no,
       {CSV_FIELDS}
FROM (SELECT *, if(has_header, [given[place] FOR place IN places], given) AS cells FROM placed)
WHERE NOT (has_header AND line = head)
"""


def split_multi_product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every product in the text files, including files with multiple products."""
    return split_documents(
        _read_file_texts(spark, data_dir, "text"), PRODUCTS, NAME_LABEL
    )


_BLOCKS = f"""(
WITH lines AS (
  SELECT file_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS n
  FROM (SELECT file_name, split(file_text, chr(10)) AS parts FROM text_files WHERE {IS_VISIBLE})
), marked AS (
  SELECT *, NOT blank AND lag(blank) OVER in_file AND lead(line) OVER in_file ^@ 'Product:' AS opens
  FROM (SELECT *, regexp_full_match(line, '{WHITESPACE_PATTERN}*') AS blank FROM lines)
  WINDOW in_file AS (PARTITION BY file_name ORDER BY n)
), blocks AS (
  SELECT file_name, block, string_agg(line, chr(10) ORDER BY n) AS file_text
  FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY file_name ORDER BY n) AS block FROM marked
  )
  GROUP BY ALL
  HAVING NOT bool_and(blank)
)
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY block))::INT AS block_no,
       file_text
FROM blocks
)"""
SPLIT_MULTI_PRODUCT_DOCUMENTS_SQL = (
    f"SELECT file_name, block_no, {DOCUMENT_FIELDS} FROM {_BLOCKS}"
)


def reroute_misfiled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that landed in the wrong feed folder and parse them in their detected format."""
    return read_misfiled(landing(data_dir).files(spark), PRODUCTS, NAME_LABEL)


_MARKED_FILES = rf"""(
SELECT feed, file_name, file_text,
       CASE WHEN regexp_matches({CONTENT}, '^{WHITESPACE_PATTERN}*[{{\[]') THEN 'json'
            WHEN regexp_matches({CONTENT}, '^{WHITESPACE_PATTERN}*[pP]_[iI][dD],') THEN 'csv'
            WHEN contains(file_text, 'Product:') THEN 'text'
            ELSE feed END AS real_format
FROM {FILES}
WHERE {IS_VISIBLE}
)"""
REROUTE_MISFILED_FILES_SQL = f"""
WITH misfiled AS (FROM {_MARKED_FILES} WHERE real_format <> feed)
SELECT feed, file_name, real_format, 1 AS record_no, {DOCUMENT_FIELDS}
FROM misfiled WHERE real_format = 'text'
UNION ALL
SELECT feed, file_name, real_format, record_no, {JSON_FIELDS}
FROM {json_items("(FROM misfiled WHERE real_format = 'json')")}
UNION ALL
SELECT feed, file_name, real_format, record_no, {CSV_FIELDS}
FROM {csv_rows("(FROM misfiled WHERE real_format = 'csv')")}
"""


def backfill_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all feeds into a new lake, applying every repair to minimise data loss."""
    repaired_df = read_repaired(
        landing(data_dir).files(spark), FULL_PRICE_PRODUCTS, NAME_LABEL
    )
    lake_path = create_scratch_folder(spark, "lake")
    append_to_lake(repaired_df, lake_path)
    return spark.read.schema(repaired_df.schema).parquet(lake_path)


# CTEs redefine the three file tables by detected format, prefixing each file name with its feed.
BACKFILL_REPAIRED_SQL = rf"""
WITH marked AS (SELECT * REPLACE (feed || '/' || file_name AS file_name) FROM {_MARKED_FILES})
SELECT split_part(path, '/', 1) AS feed, path[strpos(path, '/') + 1:] AS file_name, {FIELDS},
       broken
FROM (
  WITH text_files AS (FROM marked WHERE real_format = 'text'),
       json_files AS (FROM marked WHERE real_format = 'json'),
       csv_files AS (FROM marked WHERE real_format = 'csv')
  SELECT file_name AS path, {FIELDS}, false AS broken FROM (
    SELECT * REPLACE (try_cast(replace(regexp_extract(
      file_text, 'Costs{WHITESPACE_PATTERN}*Rs\.{WHITESPACE_PATTERN}*(-?\d+(,\d+)*(\.\d+)?)', 1), ',', '') AS DOUBLE
    ) AS p_price)
    FROM (SELECT file_name, file_text, {DOCUMENT_FIELDS} FROM {_BLOCKS})
  )
  UNION ALL SELECT file_name, {JSON_FIELDS}, item IS NULL FROM {json_items("json_files")}
  UNION ALL SELECT file_name, {FIELDS}, broken FROM ({RECOVER_JSON_LINES_SQL})
  UNION ALL SELECT file_name, {FIELDS}, false FROM ({CSV_BIND_BY_HEADER_SQL})
)
"""


def merge_rewritten_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rewritten text files into a table with one record per file and report the changes."""
    table = DocumentTable(spark, create_scratch_folder(spark, "documents"))
    initial_version = table.build(feed_files(spark, data_dir, "text"))
    table.merge(read_table(spark, data_dir, "text_rewrites"))
    return table.compared_with(initial_version)


MERGE_REWRITTEN_FILES_SQL = f"""
WITH saves AS (
  SELECT file_name, file_text, rewritten_at FROM text_rewrites
  UNION ALL
  SELECT file_name, file_text, NULL FROM text_files
), last_saves AS (
  FROM saves
  QUALIFY row_number() OVER (
    PARTITION BY file_name ORDER BY rewritten_at DESC NULLS LAST, file_text DESC
  ) = 1
)
SELECT file_name, {FIELDS},
       CASE WHEN former IS NULL THEN 'inserted'
            WHEN former IS DISTINCT FROM struct_pack({FIELDS}) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (SELECT file_name, {DOCUMENT_FIELDS} FROM last_saves WHERE {IS_VISIBLE} AND file_text <> '')
LEFT JOIN (SELECT file_name, struct_pack({FIELDS}) AS former FROM ({PARSE_DOCUMENTS_SQL}))
  USING (file_name)
"""
