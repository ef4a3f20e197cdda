"""DuckDB SQL fragments shared by the ``_SQL`` constants of several queries."""

from __future__ import annotations

from quayside.products import PRODUCT_COLUMNS

FIELDS = ", ".join(PRODUCT_COLUMNS)
WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
DATE_PATTERN = r"(\d{4}-\d\d-\d\d)"
VALIDITY_PATTERN = f"'Best From{WHITESPACE_PATTERN}*{DATE_PATTERN}{WHITESPACE_PATTERN}*to{WHITESPACE_PATTERN}*{DATE_PATTERN}'"

IS_VISIBLE = "left(file_name, 1) NOT IN ('_', '.')"
CONTENT = r"regexp_replace(file_text, '^\x{FEFF}', '')"
LANDED_DAY = "(landed_at AT TIME ZONE 'UTC')::DATE"
CSV_LINES = rf"""
[line FOR line IN regexp_split_to_array({CONTENT}, '[\r\n]') IF regexp_matches(line, '[^\t-\r ]')]
"""

VALID_PERIODS = (
    "(FROM bronze_products WHERE p_id IS NOT NULL AND p_create_date <= p_expiry_date)"
)
PRICED_PRODUCTS = "(FROM bronze_products WHERE isfinite(p_price) AND p_price > 0)"
DOCUMENTS = f"(FROM text_files WHERE {IS_VISIBLE} AND file_text <> '')"
FILES = """(
SELECT 'text' AS feed, * FROM text_files
UNION ALL SELECT 'json', * FROM json_files
UNION ALL SELECT 'csv', * FROM csv_files
)"""


def parse_date(expr: str) -> str:
    """Return SQL that parses a string as a date in years 1 to 9999, or null if invalid."""
    is_well_formed = f"regexp_full_match({expr}, '{DATE_PATTERN}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_well_formed} THEN try_cast({expr} AS DATE) END"


def line_after_label(label: str) -> str:
    """Return SQL for the trimmed line that follows a label in ``file_text``."""
    line = rf"nullif(regexp_extract(file_text, '{label}{WHITESPACE_PATTERN}*([^\n]+)', 1), '')"
    return f"regexp_replace({line}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def json_items(relation: str) -> str:
    """Return SQL that explodes JSON files into rows with ``item`` and ``record_no``.

    A top-level JSON value is only parsed if nothing else follows it on the same line.
    """
    return rf"""(
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INT AS record_no
    FROM (
      SELECT * EXCLUDE (file_text),
             coalesce(try_cast({CONTENT} AS JSON),
                      try_cast(regexp_extract({CONTENT}, '^\s*[^\n]*') AS JSON)) AS whole,
             if(json_type(whole) = 'ARRAY', json_extract(whole, '$[*]'), [whole]) AS items
      FROM {relation}
      WHERE {IS_VISIBLE} AND NOT regexp_full_match({CONTENT}, '{WHITESPACE_PATTERN}*')
    ))"""


def csv_cells(line: str, separator: str = ",") -> str:
    """Return SQL that splits a CSV line into unquoted fields, converting empty ones to null."""
    cells = f"""regexp_extract_all('{separator}' || {line},
                                   '{separator}("[^"]*"|[^{separator}]*)', 1)"""
    return (
        rf"""[nullif(regexp_replace(cell, '^"(.*)"$', '\1'), '') FOR cell IN {cells}]"""
    )


def csv_rows(relation: str) -> str:
    """Return SQL for the ``cells`` and ``record_no`` of each data line in CSV files."""
    return f"""(
    SELECT *, {csv_cells("line")} AS cells
    FROM (
      SELECT * EXCLUDE (lines), unnest(lines) AS line,
             generate_subscripts(lines, 1)::INT AS record_no
      FROM (SELECT * EXCLUDE (file_text), {CSV_LINES}[2:] AS lines FROM {relation} WHERE {IS_VISIBLE})
    ))"""


DOCUMENT_FIELDS = rf"""
nullif(regexp_extract(file_text, '^{WHITESPACE_PATTERN}*([\pL\pN_]+)', 1), '') AS p_id,
{line_after_label("Product:")} AS p_name,
{line_after_label("Category:")} AS p_category,
try_cast(regexp_extract(file_text, 'Costs{WHITESPACE_PATTERN}*Rs\.(\d+)', 1) AS DOUBLE) AS p_price,
{parse_date(f"regexp_extract(file_text, {VALIDITY_PATTERN}, 1)")} AS p_create_date,
{parse_date(f"regexp_extract(file_text, {VALIDITY_PATTERN}, 2)")} AS p_expiry_date
"""
JSON_FIELDS = f"""
(item->>'p_id') AS p_id, (item->>'p_name') AS p_name, (item->>'p_category') AS p_category,
CASE WHEN json_type(item, 'p_price') <> 'VARCHAR' THEN try_cast(item->>'p_price' AS DOUBLE) END
  AS p_price,
{parse_date("(item->>'p_created_date')")} AS p_create_date,
{parse_date("(item->>'p_expiry_date')")} AS p_expiry_date
"""
CSV_FIELDS = f"""
cells[1] AS p_id, cells[2] AS p_name, cells[3] AS p_category,
try_cast(cells[4] AS DOUBLE) AS p_price,
{parse_date("trim(cells[5])")} AS p_create_date,
{parse_date("trim(cells[6])")} AS p_expiry_date
"""
RECORDS = f"""(
SELECT 'text' AS feed, file_name, landed_at, 1 AS record_no, {DOCUMENT_FIELDS} FROM {DOCUMENTS}
UNION ALL
SELECT 'json', file_name, landed_at, record_no, {JSON_FIELDS} FROM {json_items("json_files")}
UNION ALL
SELECT 'csv', file_name, landed_at, record_no, {CSV_FIELDS} FROM {csv_rows("csv_files")}
)"""
