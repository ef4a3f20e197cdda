"""Streaming ingestion of three landing folders into a single stream of typed records."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    lit,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.values import utc_date
from quayside.operators.shaping import first_match
from quayside.products import PRODUCTS
from quayside.records import RecordSpec
from quayside.session import LARGE_STATE_SETTINGS, defaults
from quayside.sources.landing import Folder, Landing, read_files
from quayside.storage.scratch import stored_briefly, create_scratch_folder
from quayside.streaming.sinks import (
    DEFAULT_TRIGGER,
    BatchLake,
    batch_watermark,
    for_each_batch,
    write_lake,
)

ACCEPTED = "ok"

# Watermark delay: how long a day's state is retained after the fastest feed moves past that day.
DEFAULT_LATENESS = "1 hour"


def ingest(
    spark: SparkSession,
    landing: Landing,
    lake: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    *,
    spec: RecordSpec = PRODUCTS,
    extra_columns: Mapping[str, Column] | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append the records of all existing and new files to a Parquet lake exactly once.

    Records are not filtered or deduplicated. Files are identified by feed and name, so an
    overwritten file is not reloaded. This requires a shuffle only for packed folders without
    ``unique_names``. ``extra_columns`` may reference the record's fields, ``feed``, ``file_name``
    and ``landed_at``.
    """
    extra_exprs = (expr.alias(name) for name, expr in (extra_columns or {}).items())
    records_df = landing.records(spark, spec, streaming=True).select(
        *spec.columns, *extra_exprs
    )
    with defaults(spark, LARGE_STATE_SETTINGS):
        return write_lake(records_df, lake, checkpoint, trigger, partition_by)


def preview(
    spark: SparkSession,
    landing: Landing,
    trigger: str = DEFAULT_TRIGGER,
    *,
    spec: RecordSpec = PRODUCTS,
    n_rows: int = 20,
    on_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Print the first rows of each micro-batch, untruncated, without writing to a lake.

    Spark's console sink collects each entire batch to the driver; this fetches only the displayed
    rows. ``on_batch`` is then called with the full batch and its batch ID.
    """

    def show_batch(batch_df: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}")
        batch_df.show(n_rows, truncate=False)
        if on_batch:
            on_batch(batch_df, batch_id)

    records_df = landing.records(spark, spec, streaming=True).select(*spec.columns)
    return for_each_batch(
        records_df, show_batch, create_scratch_folder(spark, "preview"), trigger
    )


def ingest_validated(
    spark: SparkSession,
    landing: Landing,
    lake: BatchLake,
    quarantine: BatchLake,
    checkpoint: str,
    rejection_rules: Mapping[str, Column],
    trigger: str = DEFAULT_TRIGGER,
    *,
    spec: RecordSpec = PRODUCTS,
) -> StreamingQuery:
    """Append valid records to a lake and quarantine the rest, both with feed and file name.

    ``rejection_rules`` maps rule names to conditions that reject a record. The first matching rule
    is stored in the quarantine's ``verdict`` column. Each batch is parsed only once.
    """
    lake.resume(checkpoint)
    quarantine.resume(checkpoint)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            lake.append(
                batch_df.filter(col("verdict") == ACCEPTED).drop("verdict"), batch_id
            )
            quarantine.append(batch_df.filter(col("verdict") != ACCEPTED), batch_id)
        finally:
            batch_df.unpersist()

    validated_df = landing.records(spark, spec, streaming=True).select(
        "feed",
        "file_name",
        *spec.columns,
        first_match(rejection_rules, ACCEPTED).alias("verdict"),
    )
    with defaults(spark, LARGE_STATE_SETTINGS):
        return for_each_batch(validated_df, route_batch, checkpoint, trigger)


def ingest_distinct(
    spark: SparkSession,
    landing: Landing,
    lake: BatchLake,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    *,
    spec: RecordSpec = PRODUCTS,
    lateness: str = DEFAULT_LATENESS,
) -> StreamingQuery:
    """Append records to a lake, deduplicated across all feeds within each UTC ``landed_day``.

    ``dropDuplicates`` would shuffle all duplicates of a record to one task. An aggregation instead
    combines them before the shuffle and tracks the first and last batch containing the record. The
    record is new if these are the same batch.

    A day's state expires once any feed is ``lateness`` past it, so an idle feed does not stall the
    watermark. Late records for an expired day bypass the aggregation and are deduplicated against
    the lake itself. This is slower, but no record is lost or duplicated.
    """
    lake.resume(checkpoint)
    records_df = landing.records(spark, spec, streaming=True).withWatermark(
        "landed_at", lateness
    )
    deduplicated_df = (
        records_df.withColumn("_batch_time", current_timestamp())
        .groupBy(window("landed_at", "1 day"), *spec.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .select(
            utc_date(col("window.start")).alias("landed_day"), *spec.columns, "_is_new"
        )
    )
    passthrough_df = records_df.select(
        utc_date(col("landed_at")), *spec.columns, lit(False)
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        day = col("landed_day")
        record = struct("*").alias("record")
        is_late = day < batch_watermark(spark, checkpoint, batch_id).date()
        candidates_df = batch_df.filter(col("_is_new") != is_late).drop("_is_new")
        with stored_briefly(
            candidates_df, late_days=collect_set(when(is_late, day))
        ) as staged:
            new_df, late_days = (
                staged.rows.filter(~is_late),
                staged.figures["late_days"],
            )
            if late_days:
                late_df = staged.rows.filter(is_late).select(record).distinct()
                if batch_id:
                    existing_df = lake.read().filter(day.isin(late_days)).select(record)
                    late_df = late_df.join(existing_df, "record", "left_anti")
                new_df = new_df.union(late_df.select("record.*"))
            lake.append(new_df, batch_id)

    combined_df = deduplicated_df.union(passthrough_df)
    with defaults(spark, LARGE_STATE_SETTINGS):
        return for_each_batch(combined_df, append_batch, checkpoint, trigger, "update")


def pack(
    spark: SparkSession,
    folder: Folder | str,
    packed_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Compact individual files into a packed Parquet folder, so that each is opened only once."""
    return write_lake(
        read_files(spark, folder, streaming=True), packed_path, checkpoint, trigger
    )
