"""Streaming aggregates that monitor the feeds and the lake, published as tables.

All of them use partial aggregation before the shuffle, so a skewed feed or category sends its
reducer only a few rows per task. Replaying a batch after a crash does not double-count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length, session_window
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.values import all_of, any_of, finite
from quayside.operators.shaping import union_by_position
from quayside.products import PRODUCTS
from quayside.records import RecordSpec
from quayside.session import defaults
from quayside.sources.landing import Landing
from quayside.storage.keyed import KeyedTable
from quayside.storage.versioned import VersionedTable
from quayside.streaming.sinks import (
    DEFAULT_TRIGGER,
    validate_checkpoint,
    for_each_batch,
)

_MERGE_SESSIONS_IN_TASKS = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)

_WINDOW_KEY = ["feed", "window_start"]
_INCOMPLETE_SHARE_SQL = (
    "SELECT *, n_incomplete / n_records AS incomplete_share FROM {rows}"
)


def _publish_snapshots(
    summary_df: DataFrame, table: VersionedTable, checkpoint: str, trigger: str
) -> StreamingQuery:
    def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        table.write(batch_df, batch=batch_id)

    return for_each_batch(summary_df, write_snapshot, checkpoint, trigger, "complete")


def follow_category_totals(
    lake_rows: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain per-category totals over a stream of lake rows. Late rows are never dropped."""
    price = finite(col("p_price"))
    totals_df = lake_rows.groupBy("p_category").agg(
        count("*").alias("n_rows"),
        count(price).alias("n_priced"),
        F.sum(price).alias("total_price"),
        F.max(price).alias("max_price"),
        F.max("written_at").alias("last_written"),
    )
    return _publish_snapshots(totals_df, table, checkpoint, trigger)


def file_sizes(files_df: DataFrame) -> DataFrame:
    """Select each file's feed, landing time and size in bytes for ``follow_deliveries``."""
    return files_df.select(
        "feed", "landed_at", octet_length("file_text").alias("n_bytes")
    )


def follow_deliveries(
    sizes: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    *,
    longest_pause: str = "30 minutes",
) -> StreamingQuery:
    """Sessionize a ``file_sizes`` stream into deliveries, split at gaps above ``longest_pause``.

    The table includes deliveries that are still open. A feed can start at most one delivery per
    session gap, 48 a day by default, so all are retained regardless of the number of files.
    """
    deliveries_df = (
        sizes.groupBy("feed", session_window("landed_at", longest_pause))
        .agg(
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            count("*").alias("n_files"),
            F.sum("n_bytes").alias("total_bytes"),
        )
        .drop("session_window")
    )
    with defaults(sizes.sparkSession, {_MERGE_SESSIONS_IN_TASKS: "true"}):
        return _publish_snapshots(deliveries_df, table, checkpoint, trigger)


def open_health_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``follow_parse_health``."""
    return KeyedTable(spark, path, _WINDOW_KEY, shown_as=_INCOMPLETE_SHARE_SQL)


def _merge_counts(*tables: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in tables[0].drop(*_WINDOW_KEY).columns
    )
    return union_by_position(*tables).groupBy(*_WINDOW_KEY).agg(*sum_exprs)


def follow_parse_health(
    spark: SparkSession,
    landing: Landing,
    table: KeyedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    *,
    spec: RecordSpec = PRODUCTS,
    window: str = "6 hours",
    slide: str = "1 hour",
) -> StreamingQuery:
    """Count total, incomplete and unreadable records per feed over sliding ``landed_at`` windows.

    Each batch upserts its counts into the table together with its batch ID. The query keeps no
    window state, so it never waits for a feed and late records are always counted.
    """
    validate_checkpoint(
        spark, table.versions.path, checkpoint, table.versions.has_batch
    )
    is_null = [col(name).isNull() for name in spec.columns]
    records_df = landing.records(spark, spec, streaming=True).select(
        "feed",
        "landed_at",
        any_of(is_null).alias("incomplete"),
        all_of(is_null).alias("unreadable"),
    )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        windowed_df = batch_df.withColumn(
            "window_start", F.window("landed_at", window, slide)["start"]
        )
        counts_df = windowed_df.groupBy(*_WINDOW_KEY).agg(
            count("*").alias("n_records"),
            count_if("incomplete").alias("n_incomplete"),
            count_if("unreadable").alias("n_unreadable"),
        )
        if not table.versions.has_batch(batch_id):
            table.upsert(counts_df, _merge_counts, batch=batch_id)

    return for_each_batch(records_df, upsert_counts, checkpoint, trigger)
