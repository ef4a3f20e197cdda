"""Load a backlog of files in a single batch run."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.functions.values import utc_date
from quayside.operators.shaping import union_by_position
from quayside.products import PRODUCTS
from quayside.records import RecordSpec
from quayside.sources.decoding import FEEDS, decode
from quayside.storage.filesystem import FileSystem
from quayside.storage.versioned import VersionedTable
from quayside.streaming.sinks import COMMIT_LOG


def append_to_lake(records: DataFrame, lake_path: str) -> None:
    """Append records to a Parquet lake as new files.

    A lake written by a stream is rejected, because its readers ignore files not in the commit log.
    """
    if FileSystem(records.sparkSession, lake_path).exists(f"{lake_path}/{COMMIT_LOG}"):
        raise ValueError(
            f"{lake_path} is written by a stream; land the files for that stream instead"
        )
    records.write.mode("append").parquet(lake_path)


def records_with_lineage(files: DataFrame, spec: RecordSpec = PRODUCTS) -> DataFrame:
    """Decode files from all feeds, adding each record's source file, position and landing time."""
    dated_files = files.withColumn("landed_day", utc_date(col("landed_at")))
    records = union_by_position(
        *(decode(dated_files.filter(col("feed") == feed), feed, spec) for feed in FEEDS)
    )
    lineage_columns = ("feed", "file_name", "record_no", "landed_at", "landed_day")
    return records.select(*lineage_columns, *spec.columns)


def _landing_date_filter(days: Collection[date]) -> Column:
    """Build a filter for files landed on ``days``. The range enables Parquet predicate pushdown."""
    start, end = (
        datetime.combine(day, time(), timezone.utc)
        for day in (min(days), max(days) + timedelta(1))
    )
    landed_at = col("landed_at")
    return (landed_at >= start) & (landed_at < end) & utc_date(landed_at).isin(*days)


class LineageTable:
    """A stored table of ``records_with_lineage`` output, partitioned by landing day."""

    def __init__(
        self, spark: SparkSession, path: str, spec: RecordSpec = PRODUCTS
    ) -> None:
        self.table = VersionedTable(spark, path, partition_by=["landed_day"])
        self._spec = spec

    def load(self, files: DataFrame) -> None:
        """Overwrite the table with the records from ``files``."""
        self.table.write(self._by_day(files))

    def reload(self, files: DataFrame, days: Collection[date]) -> None:
        """Reload the files landed on ``days``, overwriting only those partitions."""
        partition_values = {day.isoformat() for day in days}
        self.table.write(
            self._by_day(files.filter(_landing_date_filter(days))),
            replacing=lambda partition: partition["landed_day"] in partition_values,
        )

    def remove(self, condition: Column) -> None:
        """Delete the records matching ``condition``, rewriting only the affected partitions."""
        days = (
            self.read()
            .filter(condition)
            .select(col("landed_day").cast("string"))
            .distinct()
        )
        if partition_values := {day for (day,) in days.collect()}:
            self.table.rewrite(
                lambda partition: partition["landed_day"] in partition_values,
                lambda records: records.filter(~condition.eqNullSafe(True)),
            )

    def read(self) -> DataFrame:
        """Read the table."""
        return self.table.read()

    def _by_day(self, files: DataFrame) -> DataFrame:
        """Decode and rebalance by landing day to avoid small files and split skewed partitions."""
        return records_with_lineage(files, self._spec).hint("rebalance", "landed_day")
