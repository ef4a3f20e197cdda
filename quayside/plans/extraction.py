"""Queries that extract fields from text documents and render records back into documents."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_count

from quayside import products
from quayside.audits.formats import compare_price_parsing
from quayside.functions import text
from quayside.functions.extractors import (
    DECIMAL_NUMBER,
    GROUPED_NUMBER,
    date_range,
    labeled_number,
    labeled_text,
)
from quayside.functions.python import python_extractor
from quayside.operators.shaping import Extractors, apply_extractors, flatten_structs
from quayside.plans.sql_parts import (
    DATE_PATTERN,
    DOCUMENT_FIELDS,
    DOCUMENTS,
    WHITESPACE_PATTERN,
    line_after_label,
    parse_date,
)
from quayside.plans.tables import feed_files, feed_folder, read_lake, read_table
from quayside.sources.generator import generate_products
from quayside.sources.landing import read_documents


def _extract(spark: SparkSession, data_dir: str, extractors: Extractors) -> DataFrame:
    documents_df = read_documents(spark, feed_folder(data_dir, "text"))
    parsed_df = apply_extractors(
        documents_df.select("file_name", "file_text"), extractors
    )
    return parsed_df.drop("file_text")


def parse_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ID, name, category, price and validity dates from every text document."""
    return _extract(spark, data_dir, products.PRODUCTS.extractors)


PARSE_DOCUMENTS_SQL = f"SELECT file_name, {DOCUMENT_FIELDS} FROM {DOCUMENTS}"


def extract_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product ID from the start of each document."""
    return _extract(spark, data_dir, {"p_id": products.extract_id})


EXTRACT_ID_SQL = f"SELECT file_name, p_id FROM ({PARSE_DOCUMENTS_SQL})"


def extract_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product name from each document."""
    return _extract(spark, data_dir, {"p_name": products.extract_name})


EXTRACT_NAME_SQL = f"SELECT file_name, p_name FROM ({PARSE_DOCUMENTS_SQL})"


def extract_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the category from each document."""
    return _extract(spark, data_dir, {"p_category": products.extract_category})


EXTRACT_CATEGORY_SQL = f"SELECT file_name, p_category FROM ({PARSE_DOCUMENTS_SQL})"


def extract_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the price from each document, parsing only its leading digits."""
    return _extract(spark, data_dir, {"p_price": products.extract_price})


EXTRACT_PRICE_SQL = f"SELECT file_name, p_price FROM ({PARSE_DOCUMENTS_SQL})"


def extract_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the validity start and end dates from each document."""
    return _extract(
        spark, data_dir, {products.VALIDITY_COLUMNS: products.extract_validity}
    )


EXTRACT_DATE_RANGE_SQL = f"""
SELECT file_name, p_create_date, p_expiry_date FROM ({PARSE_DOCUMENTS_SQL})
"""


def extract_custom_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract brand, net weight and offer period using only their labels and value types."""
    extractors = {
        "brand": labeled_text("Brand:", empty_as_null=True),
        "net_weight": labeled_number("Net Wt. (g):", DECIMAL_NUMBER),
        ("offer_start", "offer_end"): date_range("Offer From", "until"),
    }
    return _extract(spark, data_dir, extractors)


_OFFER = f"'Offer From{WHITESPACE_PATTERN}*{DATE_PATTERN}{WHITESPACE_PATTERN}*until{WHITESPACE_PATTERN}*{DATE_PATTERN}'"
EXTRACT_CUSTOM_LABELS_SQL = rf"""
SELECT file_name,
       nullif({line_after_label("Brand:")}, '') AS brand,
       try_cast(regexp_extract(file_text, 'Net Wt\. \(g\):{WHITESPACE_PATTERN}*(\d+(\.\d+)?)', 1) AS DOUBLE)
         AS net_weight,
       {parse_date(f"regexp_extract(file_text, {_OFFER}, 1)")} AS offer_start,
       {parse_date(f"regexp_extract(file_text, {_OFFER}, 2)")} AS offer_end
FROM {DOCUMENTS}
"""


def extract_full_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse prices with sign, digit grouping and decimals, and flag those ingestion misreads."""
    return compare_price_parsing(feed_files(spark, data_dir, "text"), GROUPED_NUMBER)


EXTRACT_FULL_PRICES_SQL = rf"""
SELECT file_name, p_price,
       try_cast(replace(written, ',', '') AS DOUBLE) AS full_price,
       p_price IS DISTINCT FROM full_price AS misread
FROM (
  SELECT file_name, {DOCUMENT_FIELDS},
         regexp_extract(file_text, 'Costs{WHITESPACE_PATTERN}*Rs\.{WHITESPACE_PATTERN}*(-?\d+(,\d+)*(\.\d+)?)', 1) AS written
  FROM {DOCUMENTS}
)
"""


def replace_cr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace carriage returns with spaces in every text file and count the replacements."""
    return feed_files(spark, data_dir, "text").select(
        "file_name",
        text.replace_cr(col("file_text")).alias("clean_text"),
        regexp_count("file_text", lit("\r")).alias("n_replaced"),
    )


REPLACE_CR_SQL = """
SELECT file_name,
       replace(file_text, chr(13), ' ') AS clean_text,
       (strlen(file_text) - strlen(replace(file_text, chr(13), '')))::INT AS n_replaced
FROM text_files
"""

_BARCODE = re.compile(r"Barcode: *([0-9]+)")


def read_barcode(document: str) -> str | None:
    """Return the digits after ``Barcode:``."""
    match = _BARCODE.search(document)
    return match[1] if match else None


def has_valid_barcode(document: str) -> bool | None:
    """Return whether a document's barcode is an EAN-13 with a valid check digit."""
    barcode = read_barcode(document)
    if barcode is None:
        return None
    checksum = sum(map(int, barcode[::2])) + 3 * sum(map(int, barcode[1::2]))
    return len(barcode) == 13 and checksum % 10 == 0


def custom_scalar_extractor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and validate barcodes with two Python extractors."""
    extractors = {
        "barcode": python_extractor(read_barcode, "string"),
        "barcode_ok": python_extractor(has_valid_barcode, "boolean"),
    }
    return _extract(spark, data_dir, extractors)


CUSTOM_SCALAR_EXTRACTOR_SQL = rf"""
SELECT file_name, barcode,
       CASE WHEN length(barcode) = 13
            THEN list_sum([barcode[i]::INT * (3 - i % 2 * 2) FOR i IN range(1, 14)]) % 10 = 0
            WHEN barcode IS NOT NULL THEN false END AS barcode_ok
FROM (
  SELECT file_name, nullif(regexp_extract(file_text, 'Barcode: *(\d+)', 1), '') AS barcode
  FROM {DOCUMENTS}
)
"""

_MILLIMETRES = {"mm": 1.0, "cm": 10.0, "in": 25.4}
_SIDE = r" *([0-9]+(?:\.[0-9]+)?) *"
_SIZE = re.compile(f"Size:{_SIDE}x{_SIDE}x{_SIDE}({'|'.join(_MILLIMETRES)})")


def read_size(document: str) -> tuple[float, ...] | None:
    """Return the three dimensions after ``Size:`` in millimetres."""
    match = _SIZE.search(document)
    if match is None:
        return None
    *dimensions, unit = match.groups()
    return tuple(float(dim) * _MILLIMETRES[unit] for dim in dimensions)


def custom_struct_extractor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract package dimensions with one Python extractor that returns a three-field struct."""
    extractor = python_extractor(
        read_size, "struct<length: double, width: double, height: double>"
    )
    aliases = {f"size_{dim}": f"{dim}_mm" for dim in ("length", "width", "height")}
    return flatten_structs(_extract(spark, data_dir, {"size": extractor}), aliases)


CUSTOM_STRUCT_EXTRACTOR_SQL = f"""
SELECT file_name,
       try_cast(size.l AS DOUBLE) * factor AS length_mm,
       try_cast(size.w AS DOUBLE) * factor AS width_mm,
       try_cast(size.h AS DOUBLE) * factor AS height_mm
FROM (
  SELECT file_name,
         regexp_extract(file_text, '{_SIZE.pattern}', ['l', 'w', 'h', 'unit']) AS size,
         CASE size['unit'] WHEN 'mm' THEN 1 WHEN 'cm' THEN 10 WHEN 'in' THEN 25.4 END AS factor
  FROM {DOCUMENTS}
)
"""


def render_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each lake record as a document and flag whether it round-trips through the parser."""
    rendered_df = products.render_products(read_lake(spark, data_dir))
    return rendered_df.select("p_id", "doc_text", "survives")


RENDER_DOCUMENTS_SQL = f"""
WITH rendered AS (
  SELECT struct_pack(p_id, p_name, p_category, p_price, p_create_date, p_expiry_date) AS original,
         concat_ws(
           chr(10), p_id, 'Product: ' || p_name, '', 'Category: ' || p_category, '',
           'Costs Rs.' || CASE WHEN abs(p_price) < 1e15 THEN trunc(p_price)::BIGINT END, '',
           'Best From ' || p_create_date || ' to ' || p_expiry_date
         ) AS file_text
  FROM bronze_products
)
SELECT original.p_id, file_text AS doc_text,
       original IS NOT DISTINCT FROM
         struct_pack(p_id, p_name, p_category, p_price, p_create_date, p_expiry_date) AS survives
FROM (SELECT *, {DOCUMENT_FIELDS} FROM rendered)
"""


def generate_text_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one synthetic product document per file in the text feed, using ``name_choices``."""
    file_count = feed_files(spark, data_dir, "text").count()
    vocabulary_df = read_table(spark, data_dir, "name_choices")
    return generate_products(
        vocabulary_df, file_count, seed=42, base_day=date(2025, 7, 1)
    )
