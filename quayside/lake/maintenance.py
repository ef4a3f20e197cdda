"""Compaction, deduplication and archiving of an append-only lake."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from quayside.functions.values import format_year_month
from quayside.operators.layout import one_task_per_file
from quayside.storage.filesystem import FileSystem, ManagedFolder
from quayside.storage.versioned import VersionedTable


def creation_month() -> Column:
    """Return the ``create_month`` partition column: ``yyyy-MM``, or ``unknown`` for null dates."""
    return coalesce(format_year_month(col("p_create_date")), lit("unknown")).alias(
        "create_month"
    )


def compact(
    spark: SparkSession,
    lake: str,
    target: str,
    partition: Column,
    target_file_bytes: int = 128 * 1024 * 1024,
    min_rows_per_file: int = 100_000,
) -> None:
    """Compact a lake of small files into a new table, partitioned by a named, non-null column.

    The file count per partition is estimated from the lake's average row size, so large partitions
    are written in parallel and small ones as a single file. Output is staged in a hidden directory
    and renamed to ``target`` only if the row counts match. The source lake is not modified.
    """
    fs = FileSystem(spark, target)
    if fs.exists(target):
        raise FileExistsError(target)
    source = spark.read.option("mergeSchema", True).parquet(lake)
    (partition_column,) = source.select(partition).columns
    rows = source.withColumn(partition_column, partition)
    expected_count = source.count()
    target_rows_per_file = (
        expected_count * target_file_bytes // FileSystem(spark, lake).size(lake)
    )
    repartitioned = one_task_per_file(
        rows, partition_column, max(target_rows_per_file, min_rows_per_file)
    )

    staging_dir = ManagedFolder(
        spark, fs.qualify(target).rpartition("/")[0], "_compacting-"
    )
    try:
        repartitioned.write.partitionBy(partition_column).parquet(
            f"{staging_dir.path}/table"
        )
        written_count = (
            spark.read.schema(rows.schema).parquet(f"{staging_dir.path}/table").count()
        )
        if written_count != expected_count:
            raise RuntimeError(
                f"Compaction wrote {written_count} rows, but the lake has {expected_count}"
            )
        fs.rename(f"{staging_dir.path}/table", target)
    finally:
        staging_dir.remove()


def deduplicate_records(lake: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns``, adding each record's count and first and last write times."""
    return lake.groupBy(*columns).agg(
        count("*").alias("n_copies"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )


class TieredLake:
    """A lake with live and archive tiers, both partitioned by expiry year.

    The tiers are partitions of one versioned table, so rows move between them atomically. An
    interrupted move leaves the table unchanged, and repeating a completed one is a no-op.
    Archiving needs no shuffle, regardless of how many rows expire in one year.
    """

    LIVE = "live"
    ARCHIVE = "archive"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, path, partition_by=["store_name", "expiry_year"]
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows to the live tier."""
        live_rows = rows.withColumns(
            {"store_name": lit(self.LIVE), "expiry_year": F.year("p_expiry_date")}
        )
        self.table.write(live_rows, replacing=lambda _: False)

    def archive_expired(self, before: date) -> None:
        """Archive rows that expired before the given date, pruning partitions that cannot match."""
        max_expiry_year = (
            before.year - 1 if (before.month, before.day) == (1, 1) else before.year
        )

        def may_contain_expired(partition: Mapping[str, str | None]) -> bool:
            year = partition["expiry_year"]
            is_live = partition["store_name"] == self.LIVE
            return is_live and year is not None and int(year) <= max_expiry_year

        store_name = when(col("p_expiry_date") < before, self.ARCHIVE).otherwise(
            self.LIVE
        )
        self.table.rewrite(
            may_contain_expired, lambda rows: rows.withColumn("store_name", store_name)
        )

    def read(self, store_name: str | None = None) -> DataFrame:
        """Read one tier, or both by default, with ``store_name`` as a column."""
        rows = self.table.read(
            lambda partition: store_name in (None, partition["store_name"])
        )
        return rows.drop("expiry_year")
