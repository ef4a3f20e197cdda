"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

from __future__ import annotations

import inspect
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quayside.plans.listing import discover_queries

# Queries whose reference SQL constant does not follow the <QUERY_NAME>_SQL convention.
_SQL_NAMES = {
    "ingest_feeds": "FEED_RECORDS_SQL",
    "union_sources": "FEED_RECORDS_SQL",
    "lake_sql": "LAKE_PRICE_STATISTICS_SQL",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a data directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        floats = [value for value in row if isinstance(value, float)]
        float_mask = [isinstance(value, float) for value in row]
        return (
            non_floats,
            float_mask,
            [(1, 0) if math.isnan(n) else (0, n) for n in floats],
        )

    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that schema and rows match the SQL result, ignoring row order and float rounding."""
    actual = result_df.toArrow()
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert _schema_signature(actual) == _schema_signature(
        expected
    ), f"{actual.schema}\n\n{expected.schema}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL defined in a named query's module, or None if there is none."""
    module = inspect.getmodule(discover_queries()[name])
    return getattr(module, _SQL_NAMES.get(name, f"{name.upper()}_SQL"), None)


def check_query(spark: SparkSession, name: str, data_dir: str) -> None:
    """Run a named query and assert that its result matches its reference SQL."""
    assert_matches_sql(
        discover_queries()[name](spark, data_dir), get_reference_sql(name), data_dir
    )
