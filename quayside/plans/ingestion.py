"""Queries that ingest all three feeds in continuous, resumed, validated and batch modes."""

from __future__ import annotations

from datetime import date, datetime, timezone
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, length, lit

from quayside.functions.values import finite, utc_date
from quayside.lake.loading import LineageTable
from quayside.operators.ordered import max_row_per_key
from quayside.operators.shaping import union_by_position
from quayside.plans.sql_parts import FIELDS, LANDED_DAY, RECORDS
from quayside.plans.tables import (
    create_job_folders,
    landing,
    read_table,
    stream_settings,
)
from quayside.products import PRODUCT_COLUMNS, PRODUCTS, product_rejection_rules
from quayside.session import defaults
from quayside.sources.replay import LandingReplay
from quayside.storage.scratch import store, create_scratch_folder
from quayside.streaming.ingest import ACCEPTED, ingest, ingest_validated, preview
from quayside.streaming.sinks import DRAIN, BatchLake, process_available_input


def lake_validation_metrics() -> list[Column]:
    """Return the aggregates used to validate a lake: row count, distinct IDs and total price."""
    return [
        count("*").alias("n_rows"),
        count_distinct("p_id").alias("n_ids"),
        F.sum(finite(col("p_price"))).alias("total_price"),
    ]


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available input from the three feeds into a new lake and return its rows."""
    lake_path, checkpoint_path = create_job_folders(spark)
    ingest(
        spark, landing(data_dir), lake_path, checkpoint_path, DRAIN
    ).awaitTermination()
    return spark.read.schema(PRODUCTS.schema).parquet(lake_path)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the union of the three feeds directly from the landing zone, without ingesting."""
    return landing(data_dir).records(spark, PRODUCTS).select(*PRODUCT_COLUMNS)


FEED_RECORDS_SQL = f"SELECT {FIELDS} FROM {RECORDS}"


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feeds into a lake partitioned by feed, adding each record's landing date."""
    lake_path, checkpoint_path = create_job_folders(spark)
    lineage_columns = {"landed_day": utc_date(col("landed_at")), "feed": col("feed")}
    feeds = landing(data_dir)
    query = ingest(
        spark,
        feeds,
        lake_path,
        checkpoint_path,
        DRAIN,
        extra_columns=lineage_columns,
        partition_by=["feed"],
    )
    query.awaitTermination()
    schema = f"{PRODUCTS.schema.toDDL()}, landed_day date, feed string"
    return spark.read.schema(schema).parquet(lake_path)


SINK_PARQUET_SQL = f"SELECT {FIELDS}, {LANDED_DAY} AS landed_day, feed FROM {RECORDS}"


def ingest_live_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one streaming query over three waves of files and record lake metrics after each."""
    wave_cutoffs = [datetime(2025, 6, day, tzinfo=timezone.utc) for day in (11, 21)]
    replay = LandingReplay(landing(data_dir).files(spark), wave_cutoffs)
    lake_path, checkpoint_path = create_job_folders(spark)
    wave_metrics = []
    query = ingest(
        spark, replay.landing, lake_path, checkpoint_path, "100 milliseconds"
    )
    try:
        for wave in replay:
            process_available_input(query)
            lake_df = spark.read.schema(PRODUCTS.schema).parquet(lake_path)
            wave_metrics.append(
                store(
                    lake_df.agg(lit(wave).alias("wave"), *lake_validation_metrics())
                ).rows
            )
    finally:
        query.stop()
    return union_by_position(*wave_metrics)


INGEST_LIVE_ARRIVALS_SQL = f"""
SELECT wave, count(feed) AS n_rows, count(DISTINCT p_id) AS n_ids,
       sum(p_price) FILTER (isfinite(p_price)) AS total_price
FROM (VALUES (1, DATE '2025-06-11'), (2, DATE '2025-06-21'), (3, DATE 'infinity')) t(wave, next_day)
LEFT JOIN {RECORDS} ON {LANDED_DAY} < next_day
GROUP BY wave
"""


def _get_overwritten_documents(
    documents: DataFrame, rewrites_df: DataFrame
) -> DataFrame:
    """Return the documents that were overwritten, each with its latest text."""
    latest_rewrites_df = max_row_per_key(
        rewrites_df, ["file_name"], ["rewritten_at", "file_text"]
    )
    updates_df = latest_rewrites_df.withColumnRenamed("rewritten_at", "modified_at")
    return documents.drop("modified_at", "file_text").join(updates_df, "file_name")


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingestion from its checkpoint twice, tagging each record with its ``run_no``.

    Before the second run, already ingested text files are overwritten and the remaining files
    arrive. The third run has no new input. Every file must be ingested exactly once.
    """
    restart_time = datetime(2025, 6, 16, tzinfo=timezone.utc)
    files_df = landing(data_dir).files(spark)
    ingested_df = files_df.filter(
        (col("feed") == "text") & (col("landed_at") < restart_time)
    )
    overwritten_df = _get_overwritten_documents(
        ingested_df, read_table(spark, data_dir, "text_rewrites")
    )
    schedule_df = files_df.withColumn("due_at", col("landed_at")).unionByName(
        overwritten_df.withColumn("due_at", lit(restart_time))
    )
    replay = LandingReplay(
        schedule_df, [restart_time], time="due_at", overwritten=["text"]
    )
    feeds = replay.landing
    lake_path, checkpoint_path = create_job_folders(spark)

    with defaults(spark, stream_settings(spark)):
        for run_no in chain(replay, [3]):
            run_columns = {"run_no": lit(run_no)}
            ingest(
                spark,
                feeds,
                lake_path,
                checkpoint_path,
                DRAIN,
                extra_columns=run_columns,
            ).awaitTermination()
    return spark.read.schema(f"{PRODUCTS.schema.toDDL()}, run_no int").parquet(
        lake_path
    )


INGEST_RESUME_SQL = f"""
SELECT {FIELDS}, if({LANDED_DAY} < DATE '2025-06-16', 1, 2) AS run_no FROM {RECORDS}
"""


def ingest_to_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print each micro-batch of the combined feeds and aggregate metrics over all records."""
    metrics_paths = []

    def write_batch_metrics(batch_df: DataFrame, _: int) -> None:
        metrics_df = batch_df.agg(
            count("*").alias("n_records"),
            count("p_id").alias("n_with_id"),
            F.min("p_id").alias("min_id"),
            F.max("p_id").alias("max_id"),
            F.max(length("p_name")).alias("longest_name"),
        )
        metrics_paths.append(store(metrics_df).folder.path)

    preview(
        spark, landing(data_dir), DRAIN, on_batch=write_batch_metrics
    ).awaitTermination()
    schema = (
        "n_records long, n_with_id long, min_id string, max_id string, longest_name int"
    )
    batch_metrics_df = spark.read.schema(schema).parquet(*metrics_paths)
    return batch_metrics_df.agg(
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("n_records", "n_with_id")
        ),
        F.min("min_id").alias("min_id"),
        F.max("max_id").alias("max_id"),
        F.max("longest_name").alias("longest_name"),
    )


INGEST_TO_CONSOLE_SQL = f"""
SELECT count(*) AS n_records, count(p_id) AS n_with_id, min(p_id) AS min_id, max(p_id) AS max_id,
       max(length(p_name))::INT AS longest_name
FROM {RECORDS}
"""


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid records to a lake, quarantine invalid ones, and return the union of both."""
    root, checkpoint_path = create_job_folders(spark)
    lake = BatchLake(spark, f"{root}/lake")
    quarantine = BatchLake(spark, f"{root}/quarantine")
    ingest_validated(
        spark,
        landing(data_dir),
        lake,
        quarantine,
        checkpoint_path,
        product_rejection_rules(),
        DRAIN,
    ).awaitTermination()
    return union_by_position(
        quarantine.read(), lake.read().withColumn("verdict", lit(ACCEPTED))
    )


INGEST_WITH_QUARANTINE_SQL = rf"""
SELECT feed, file_name, {FIELDS},
       CASE WHEN coalesce(p_id, p_name, p_category) IS NULL AND p_price IS NULL
                 AND coalesce(p_create_date, p_expiry_date) IS NULL THEN 'unreadable'
            WHEN regexp_full_match(p_id, 'Pr\d+') IS NOT TRUE THEN 'bad_id'
            WHEN coalesce(trim(p_name, ' '), '') = '' THEN 'no_name'
            WHEN coalesce(trim(p_category, ' '), '') = '' THEN 'no_category'
            WHEN (isfinite(p_price) AND p_price > 0) IS NOT TRUE THEN 'bad_price'
            WHEN p_create_date IS NULL OR p_expiry_date IS NULL THEN 'no_dates'
            WHEN p_expiry_date < p_create_date THEN 'reversed_dates'
            ELSE 'ok' END AS verdict
FROM {RECORDS}
"""


def backfill_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all feeds in one batch with record-level lineage, then reload a single day."""
    files_df = landing(data_dir).files(spark)
    table = LineageTable(spark, create_scratch_folder(spark, "lineage"))
    table.load(files_df)
    table.reload(files_df, [date(2025, 6, 16)])
    return table.read().drop("landed_at")


BACKFILL_WITH_LINEAGE_SQL = f"""
SELECT feed, file_name, record_no, {LANDED_DAY} AS landed_day, {FIELDS} FROM {RECORDS}
"""
