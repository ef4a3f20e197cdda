"""Streaming sinks that write each micro-batch exactly once, including across restarts.

A ``trigger`` is either the processing-time interval at which a query polls for new input until it
is stopped, or ``DRAIN`` to process all available input and terminate.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside.storage.filesystem import FileSystem, ManagedFolder
from quayside.storage.versioned import VersionedTable

DEFAULT_TRIGGER = "5 seconds"
DRAIN = "drain"

# The directory in which Spark's file sink logs its committed files.
COMMIT_LOG = "_spark_metadata"


class CheckpointMismatch(RuntimeError):
    """An output does not match the given checkpoint; resuming would lose or duplicate rows."""

    def __init__(self, output: str, checkpoint: str) -> None:
        super().__init__(
            f"{output} and the checkpoint {checkpoint} do not belong together. "
            "Use the checkpoint that wrote this output, or start both afresh."
        )


def _last_batch_id(spark: SparkSession, log_dir: str) -> int:
    """Return the latest batch ID in a checkpoint or sink log, or -1 if there is none."""
    batch_ids = (
        name.removesuffix(".compact")
        for name in FileSystem(spark, log_dir).names(log_dir)
    )
    return max(
        (int(batch_id) for batch_id in batch_ids if batch_id.isdigit()), default=-1
    )


def last_commit_time(spark: SparkSession, lake: str) -> datetime | None:
    """Return when ``write_lake`` last committed a batch to a lake, or None if it never did."""
    fs = FileSystem(spark, lake)
    log_dir = f"{lake}/{COMMIT_LOG}"
    entry = f"{log_dir}/{_last_batch_id(spark, log_dir)}"
    return next(
        map(fs.modified_at, filter(fs.exists, (entry, f"{entry}.compact"))), None
    )


def _read_checkpoint_progress(spark: SparkSession, checkpoint: str) -> tuple[int, int]:
    """Return the IDs of a checkpoint's last committed batch and last started batch."""
    return _last_batch_id(spark, f"{checkpoint}/commits"), _last_batch_id(
        spark, f"{checkpoint}/offsets"
    )


def validate_checkpoint(
    spark: SparkSession, output: str, checkpoint: str, has_batch: Callable[[int], bool]
) -> None:
    """Raise ``CheckpointMismatch`` if an output is ahead of or behind its checkpoint."""
    last_committed, last_started = _read_checkpoint_progress(spark, checkpoint)
    if has_batch(last_started + 1) or (
        last_committed >= 0 and not has_batch(last_committed)
    ):
        raise CheckpointMismatch(output, checkpoint)


def batch_watermark(spark: SparkSession, checkpoint: str, batch_id: int) -> datetime:
    """Read a batch's watermark from the checkpoint's offset log."""
    entry = FileSystem(spark, checkpoint).read_text(f"{checkpoint}/offsets/{batch_id}")
    watermark_ms = json.loads(entry.splitlines()[1])["batchWatermarkMs"]
    return datetime.fromtimestamp(watermark_ms / 1000, timezone.utc)


def _start_query(
    writer: DataStreamWriter, checkpoint: str, trigger: str
) -> StreamingQuery:
    trigger_options = (
        {"availableNow": True} if trigger == DRAIN else {"processingTime": trigger}
    )
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**trigger_options)
        .start()
    )


def write_lake(
    stream_df: DataFrame,
    lake: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet lake. Readers of the directory see only committed batches.

    Rejects two misconfigurations that Spark allows. With a new checkpoint on an existing lake,
    Spark would skip as many batches as the lake already has. In a directory containing other
    files, its commit log would hide those files from all readers.
    """
    spark = stream_df.sparkSession
    fs = FileSystem(spark, lake)
    log_dir = f"{lake}/{COMMIT_LOG}"
    last_committed, last_started = _read_checkpoint_progress(spark, checkpoint)
    has_untracked_files = not fs.exists(log_dir) and fs.names(lake)
    if (
        has_untracked_files
        or not last_committed <= _last_batch_id(spark, log_dir) <= last_started
    ):
        raise CheckpointMismatch(lake, checkpoint)
    writer = (
        stream_df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", lake)
    )
    return _start_query(writer.partitionBy(*partition_by), checkpoint, trigger)


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each batch and its ID. The last batch is replayed after a crash."""
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(handler)
    return _start_query(writer, checkpoint, trigger)


def process_available_input(query: StreamingQuery) -> None:
    """Block until a running query has committed all currently available input."""
    # The first wait can return early due to a directory listing that began before this call.
    query.processAllAvailable()
    query.processAllAvailable()


class BatchLake:
    """A Parquet lake for ``for_each_batch`` jobs, with one ``batch=<id>`` partition per batch.

    Each batch is written to a hidden staging directory and renamed once complete. Existing batches
    are skipped. Requires a file system with atomic directory renames.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark, path)

    def resume(self, checkpoint: str) -> None:
        """Validate that the lake is consistent with the checkpoint."""
        validate_checkpoint(self.spark, self.path, checkpoint, self.has)

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed to the lake."""
        return self._files.exists(f"{self.path}/batch={batch_id}")

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if an earlier attempt committed it.

        The DataFrame is evaluated either way, because evaluation commits the streaming state.
        """
        staging_dir = ManagedFolder(self.spark, self.path, "_draft-")
        try:
            batch_df.write.mode("append").parquet(staging_dir.path)
            if not self.has(batch_id):
                self._files.rename(staging_dir.path, f"{self.path}/batch={batch_id}")
        finally:
            staging_dir.remove()

    def read(self) -> DataFrame:
        """Read the lake without the ``batch`` partition column."""
        return self.spark.read.parquet(self.path).drop("batch")


class VersionedLake(BatchLake):
    """A ``BatchLake`` for storage without atomic directory renames, such as object stores.

    Each commit writes one small manifest listing all batches so far, so this suits a small number
    of large batches. Read it through ``read`` or the catalog, not as a plain directory.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.table = VersionedTable(spark, path)

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed to the lake."""
        return self.table.has_batch(batch_id)

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently. The DataFrame is evaluated even if already committed."""
        if self.has(batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.write(batch_df, replacing=lambda _: False, batch=batch_id)

    def read(self) -> DataFrame:
        """Read the lake."""
        return self.table.read()
