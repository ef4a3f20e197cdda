"""End-to-end pipeline: ingest landed files, register the lake in the catalog and query it."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from quayside.products import PRODUCTS
from quayside.records import RecordSpec
from quayside.sources.landing import Landing
from quayside.storage.catalog import LakeDatabase
from quayside.streaming.ingest import ingest
from quayside.streaming.sinks import DRAIN


def ingest_and_query(
    landing: Landing,
    lake_path: str,
    checkpoint: str,
    database: LakeDatabase,
    table_name: str,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
    *,
    spec: RecordSpec = PRODUCTS,
) -> DataFrame:
    """Incrementally ingest new files, register the lake as a table, and run a SQL query."""
    ingest(
        database.spark, landing, lake_path, checkpoint, DRAIN, spec=spec
    ).awaitTermination()
    database.register(table_name, lake_path)
    return database.sql(sql, parameters)
