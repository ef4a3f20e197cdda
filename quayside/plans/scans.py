"""Queries that read and normalise a single type of source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length
from pyspark.sql.types import StructType

from quayside.operators.shaping import (
    conform_to_schema,
    flatten_structs,
    union_by_position,
)
from quayside.plans.sql_parts import (
    CSV_FIELDS,
    DOCUMENTS,
    JSON_FIELDS,
    csv_rows,
    json_items,
)
from quayside.plans.tables import materialize_stream, feed_folder, read_lake, read_table
from quayside.products import PRODUCTS
from quayside.sources.landing import read_csv, read_documents, read_json


def scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the text folder as one row per file, with its raw content and size in bytes."""
    documents_df = read_documents(spark, feed_folder(data_dir, "text"), streaming=True)
    size_bytes = octet_length("file_text").cast("long").alias("n_bytes")
    return materialize_stream(documents_df.select("file_name", "file_text", size_bytes))


SCAN_TEXT_SQL = (
    f"SELECT file_name, file_text, strlen(file_text) AS n_bytes FROM {DOCUMENTS}"
)


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON folder into typed records, mapping keys to columns by name."""
    records_df = read_json(
        spark, feed_folder(data_dir, "json"), PRODUCTS.feed_schema, streaming=True
    )
    return materialize_stream(records_df.drop("landed_at"))


SCAN_JSON_SQL = f"""
SELECT * RENAME (p_create_date AS p_created_date)
FROM (SELECT file_name, {JSON_FIELDS} FROM {json_items("json_files")})
"""


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV folder into typed records, mapping fields to columns by position."""
    records_df = read_csv(
        spark, feed_folder(data_dir, "csv"), PRODUCTS.feed_schema, streaming=True
    )
    return materialize_stream(records_df.drop("landed_at"))


SCAN_CSV_SQL = f"""
SELECT * RENAME (p_create_date AS p_created_date)
FROM (SELECT file_name, {CSV_FIELDS} FROM {csv_rows("csv_files")})
"""


def flatten_nested_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each JSON record's nested supplier struct into top-level columns."""
    schema = StructType.fromDDL(
        "p_id string, supplier struct<name: string, address: struct<city: string, zone: bigint>>"
    )
    records_df = read_json(spark, feed_folder(data_dir, "json"), schema)
    return flatten_structs(records_df.drop("landed_at"))


FLATTEN_NESTED_JSON_SQL = f"""
SELECT file_name,
       (item->>'p_id') AS p_id,
       (item->>'$.supplier.name') AS supplier_name,
       (item->>'$.supplier.address.city') AS supplier_address_city,
       try_cast(item->>'$.supplier.address.zone' AS BIGINT) AS supplier_address_zone
FROM {json_items("json_files")}
"""


def conform_foreign_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the parts catalogue ``part`` to the lake's schema and union it with the lake."""
    column_mapping = {
        "p_id": "p_partkey",
        "p_category": "p_type",
        "p_price": "p_retailprice",
    }
    return union_by_position(
        conform_to_schema(
            read_table(spark, data_dir, "part"), PRODUCTS.schema, column_mapping
        ),
        conform_to_schema(read_lake(spark, data_dir), PRODUCTS.schema),
    )


CONFORM_FOREIGN_TABLE_SQL = """
SELECT * EXCLUDE (written_at) FROM bronze_products
UNION ALL
SELECT p_partkey::VARCHAR, p_name, p_type, p_retailprice, NULL, NULL FROM part
"""
