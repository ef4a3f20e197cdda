"""Migrate a lake to other storage, such as an object store, and resume ingestion there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, to_json, xxhash64

from quayside.products import PRODUCT_COLUMNS, product_rejection_rules
from quayside.sources.landing import Landing
from quayside.storage.catalog import LakeDatabase
from quayside.storage.versioned import VersionedTable
from quayside.streaming.ingest import ingest_validated
from quayside.streaming.sinks import DRAIN, VersionedLake


def _checksum(rows: DataFrame) -> Row:
    """Return a row count and order-independent checksum. JSON encoding preserves null positions."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38, 0)")
    return rows.agg(count("*").alias("n_rows"), F.sum(row_hash).alias("digest")).first()


def copy_and_verify(rows: DataFrame, table: VersionedTable) -> None:
    """Initialize a table with a copy of ``rows``, publishing it only if the checksums match."""
    expected = _checksum(rows)

    def verify_checksum(copied_rows: DataFrame) -> None:
        if (actual := _checksum(copied_rows)) != expected:
            raise RuntimeError(
                f"The copy at {table.path} has {actual}, but should have {expected}"
            )

    table.publish(None, rows, lambda _: True, {}, verify_checksum)


def move_to_store(
    source_lake: DataFrame, landing: Landing, store: str, database: LakeDatabase
) -> None:
    """Copy a lake to the URI ``store``, ingest new files there, and register the resulting tables.

    The tables are ``lake`` and ``quarantine``. The store is accessed with the session's Hadoop
    configuration and need not support atomic directory renames. The source lake is not modified.
    Safe to rerun after a failure or for new files: the lake is copied once, each file loaded once.
    """
    spark = database.spark
    lake, quarantine = (
        VersionedLake(spark, f"{store}/{name}") for name in ("lake", "quarantine")
    )
    if lake.table.current() is None:
        null_lineage_columns = (
            lit(None).cast("string").alias(name) for name in ("feed", "file_name")
        )
        copy_and_verify(
            source_lake.select(*null_lineage_columns, *PRODUCT_COLUMNS), lake.table
        )
    ingest_validated(
        spark,
        landing,
        lake,
        quarantine,
        f"{store}/checkpoint",
        product_rejection_rules(),
        DRAIN,
    ).awaitTermination()
    database.register("lake", lake.path)
    database.register("quarantine", quarantine.path)
