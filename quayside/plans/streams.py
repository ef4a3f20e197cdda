"""Queries that run a stateful streaming job to completion.

For time-dependent jobs, the input table is replayed in slices and the job is restarted after the
first slice, so every result also verifies that state persists across micro-batches and restarts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.sql_parts import FIELDS, FILES, LANDED_DAY, PRICED_PRODUCTS, RECORDS
from quayside.plans.tables import (
    feed_folder,
    create_job_folders,
    landing,
    read_lake,
    stream_settings,
    table_path,
)
from quayside.products import PRODUCTS
from quayside.session import core_count, defaults
from quayside.sources.decoding import FEEDS
from quayside.sources.replay import LandingReplay, Replay
from quayside.storage.filesystem import FileSystem
from quayside.storage.versioned import VersionedTable
from quayside.streaming import monitors
from quayside.streaming.alerts import alert_on_price_jumps
from quayside.streaming.confirmation import ConfirmationLedger
from quayside.streaming.enrichment import enrich_from_lake
from quayside.streaming.ingest import ingest_distinct
from quayside.streaming.sinks import DRAIN, BatchLake, process_available_input

_SLICE_BYTES_PER_CORE = 128 * 1024 * 1024
_REPLAY_TRIGGER = "50 milliseconds"


def _n_slices(spark: SparkSession, *paths: str) -> int:
    """Choose a slice count (at least 2) so batch size scales with cluster size, not table size."""
    n_bytes = sum(FileSystem(spark, path).size(path) for path in paths)
    return max(2, math.ceil(n_bytes / (_SLICE_BYTES_PER_CORE * core_count(spark))))


def _count_feed_slices(spark: SparkSession, data_dir: str) -> int:
    return _n_slices(spark, *(feed_folder(data_dir, feed).path for feed in FEEDS))


def _replay_feeds(spark: SparkSession, data_dir: str) -> LandingReplay:
    return LandingReplay(
        landing(data_dir).files(spark), _count_feed_slices(spark, data_dir)
    )


def _replay_lake(spark: SparkSession, data_dir: str, *columns: str) -> Replay:
    n_slices = _n_slices(spark, table_path(data_dir, "bronze_products"))
    return Replay(
        read_lake(spark, data_dir).select(*columns, "written_at"),
        "written_at",
        n_slices,
    )


def _run_replay(
    spark: SparkSession, replay: Replay, start: Callable[[str], StreamingQuery]
) -> None:
    """Process the first replay slice, then restart the query and process the rest in one run."""
    slices = iter(replay)
    with defaults(spark, stream_settings(spark)):
        next(slices)
        start(DRAIN).awaitTermination()
        query = start(_REPLAY_TRIGGER)
        try:
            for _ in slices:
                process_available_input(query)
        finally:
            query.stop()


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feeds, deduplicating records within each arrival day."""
    replay = _replay_feeds(spark, data_dir)
    path, checkpoint = create_job_folders(spark)
    lake = BatchLake(spark, path)
    start_query = partial(ingest_distinct, spark, replay.landing, lake, checkpoint)
    _run_replay(spark, replay, start_query)
    return lake.read()


STREAM_DEDUP_RECORDS_SQL = (
    f"SELECT DISTINCT {LANDED_DAY} AS landed_day, {FIELDS} FROM {RECORDS}"
)


def stream_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lake and maintain running totals per category in a summary table."""
    replay = _replay_lake(spark, data_dir, "p_category", "p_price")
    path, checkpoint = create_job_folders(spark)
    table = VersionedTable(spark, path)
    start_query = partial(
        monitors.follow_category_totals, replay.stream(), table, checkpoint
    )
    _run_replay(spark, replay, start_query)
    return table.read()


STREAM_CATEGORY_TOTALS_SQL = """
SELECT p_category, count(*) AS n_rows, count(price) AS n_priced, sum(price) AS total_price,
       max(price) AS max_price, max(written_at) AS last_written
FROM (SELECT *, if(isfinite(p_price), p_price, NULL) AS price FROM bronze_products)
GROUP BY ALL
"""


def stream_parse_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each feed's volume and incomplete record rate over sliding six-hour windows."""
    replay = _replay_feeds(spark, data_dir)
    path, checkpoint = create_job_folders(spark)
    table = monitors.open_health_table(spark, path)
    start_query = partial(
        monitors.follow_parse_health, spark, replay.landing, table, checkpoint
    )
    _run_replay(spark, replay, start_query)
    return table.read()


STREAM_PARSE_HEALTH_SQL = f"""
SELECT feed, to_timestamp(floor(epoch(landed_at) / 3600 - hours_back) * 3600) AS window_start,
       count(*) AS n_records,
       count(*) FILTER (n_given < 6) AS n_incomplete,
       count(*) FILTER (n_given = 0) AS n_unreadable,
       count(*) FILTER (n_given < 6) / count(*) AS incomplete_share
FROM (
  SELECT feed, landed_at, unnest(range(6)) AS hours_back,
         list_count([p_id, p_name, p_category]) + list_count([p_price])
           + list_count([p_create_date, p_expiry_date]) AS n_given
  FROM {RECORDS}
)
GROUP BY ALL
"""


def stream_delivery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each feed's file arrivals into deliveries, using a 30-minute inactivity gap."""
    file_sizes = monitors.file_sizes(landing(data_dir).files(spark))
    replay = Replay(file_sizes, "landed_at", _count_feed_slices(spark, data_dir))
    path, checkpoint = create_job_folders(spark)
    table = VersionedTable(spark, path)
    start_query = partial(
        monitors.follow_deliveries, replay.stream(), table, checkpoint
    )
    _run_replay(spark, replay, start_query)
    return table.read()


STREAM_DELIVERY_SESSIONS_SQL = f"""
WITH paced AS (
  SELECT *, epoch_us(landed_at) - epoch_us(lag(landed_at) OVER by_time) AS pause
  FROM {FILES}
  WINDOW by_time AS (PARTITION BY feed ORDER BY landed_at)
), numbered AS (
  SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY feed ORDER BY landed_at) AS n
  FROM paced
)
SELECT feed, min(landed_at) AS first_landed, max(landed_at) AS last_landed, count(*) AS n_files,
       sum(strlen(file_text))::BIGINT AS total_bytes
FROM numbered
GROUP BY feed, n
"""


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lake and emit an alert whenever a price changes by more than 25%."""
    replay = _replay_lake(spark, data_dir, "p_id", "p_price")
    path, checkpoint = create_job_folders(spark)
    alerts = BatchLake(spark, path)
    start_query = partial(alert_on_price_jumps, replay.stream(), alerts, checkpoint)
    _run_replay(spark, replay, start_query)
    return alerts.read()


STREAM_PRICE_ALERTS_SQL = f"""
SELECT *, lag(p_price) OVER by_time AS previous_price, lag(written_at) OVER by_time AS previous_at
FROM (
  SELECT p_id, written_at, max(p_price) AS p_price FROM {PRICED_PRODUCTS} WHERE p_id IS NOT NULL GROUP BY ALL
)
WINDOW by_time AS (PARTITION BY p_id ORDER BY written_at)
QUALIFY p_price > previous_price * 1.25 OR p_price < previous_price * 0.75
"""


def stream_enrich_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming record with a known-id flag and its as-of price from the lake."""
    records = landing(data_dir).records(spark, PRODUCTS, streaming=True)
    incoming = records.select("feed", "file_name", "p_id", "p_price", "p_create_date")
    path, checkpoint = create_job_folders(spark)
    sink = BatchLake(spark, path)
    query = enrich_from_lake(
        incoming, read_lake(spark, data_dir), sink, checkpoint, DRAIN
    )
    query.awaitTermination()
    return sink.read()


STREAM_ENRICH_FROM_LAKE_SQL = f"""
SELECT feed, file_name, r.p_id, p_price, p_create_date,
       (r.p_id IN (SELECT p_id FROM bronze_products)) IS TRUE AS known_id, lake_price, lake_date
FROM {RECORDS} r
ASOF LEFT JOIN (
  SELECT p_id, p_create_date AS lake_date, last(p_price ORDER BY written_at, p_price) AS lake_price
  FROM bronze_products
  WHERE isfinite(p_price)
  GROUP BY ALL
) l ON r.p_id = l.p_id AND p_create_date >= lake_date
"""


def stream_cross_feed_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a JSON or CSV record confirms each text document within a day."""
    replay = _replay_feeds(spark, data_dir)
    path, checkpoint = create_job_folders(spark)
    ledger = ConfirmationLedger(spark, path)
    _run_replay(spark, replay, partial(ledger.follow, replay.landing, checkpoint))
    return ledger.read()


STREAM_CROSS_FEED_MATCH_SQL = f"""
WITH records AS (FROM {RECORDS} WHERE p_id IS NOT NULL AND p_create_date IS NOT NULL)
SELECT d.file_name, d.p_id, d.p_create_date, d.landed_at, min(c.landed_at) AS confirmed_at
FROM (FROM records WHERE feed = 'text') d
LEFT JOIN (FROM records WHERE feed <> 'text') c
  ON c.p_id = d.p_id AND c.p_create_date = d.p_create_date
  AND epoch_us(c.landed_at) BETWEEN epoch_us(d.landed_at) AND epoch_us(d.landed_at) + 86400000000
GROUP BY ALL
"""
