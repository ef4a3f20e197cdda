"""Match text documents to the JSON or CSV records that confirm them, as files arrive.

A stream-stream join would pair every document for a hot product key with every confirmation, and
its watermark would either stall on an idle feed or drop that feed's backlog. Instead, records are
partitioned by landing date, and each micro-batch joins only the relevant products and dates.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.values import micros_between, utc_date
from quayside.operators.joins import lookup_join
from quayside.operators.ordered import as_of_join
from quayside.products import PRODUCTS
from quayside.sources.landing import Landing
from quayside.storage.filesystem import FileSystem, escape_glob
from quayside.storage.scratch import stored_briefly
from quayside.streaming.sinks import DEFAULT_TRIGGER, for_each_batch

_JOIN_KEYS = ["p_id", "p_create_date"]
_DOCUMENT_COLUMNS = ["file_name", *_JOIN_KEYS, "landed_at"]
# Rows with a null file_name are confirmations.
_LEDGER_SCHEMA = """
    file_name string, p_id string, p_create_date date, landed_at timestamp, confirmed_at timestamp
"""


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def confirm_documents(records_df: DataFrame, max_delay: timedelta) -> DataFrame:
    """Return each document with the time of the next confirmation that shares its join keys.

    Documents have a ``file_name``; confirmations do not. ``confirmed_at`` is null if no
    confirmation landed within ``max_delay``.
    """
    is_document = col("file_name").isNotNull()
    joined_df = as_of_join(
        records_df.filter(is_document),
        records_df.filter(~is_document).select(
            *_JOIN_KEYS, col("landed_at").alias("confirmed_at")
        ),
        _JOIN_KEYS,
        -unix_micros("landed_at"),
        -unix_micros("confirmed_at"),
    )
    is_on_time = micros_between(
        col("landed_at"), col("confirmed_at")
    ) <= _to_microseconds(max_delay)
    return joined_df.withColumn("confirmed_at", when(is_on_time, col("confirmed_at")))


class ConfirmationLedger:
    """Tracks the confirmation time of every text document with a product ID and creation date.

    The job keeps no in-memory state between batches. It skips date partitions outside the match
    window of the arriving files, even if some feeds are idle. A late file causes its partitions to
    be read again, so arrival order never affects the result. The ledger is append-only and reads
    use each document's earliest confirmation, so replaying a batch after a crash is safe.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_delay: timedelta = timedelta(hours=24)
    ) -> None:
        self.spark = spark
        self.path = path
        self._within = max_delay
        self._files = FileSystem(spark, path)

    def follow(
        self, landing: Landing, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start a streaming query that updates the ledger from the text, JSON and CSV feeds."""
        records_df = landing.records(self.spark, PRODUCTS, streaming=True)
        document_name = when(col("feed") == "text", col("file_name")).alias("file_name")
        stream_df = records_df.select(document_name, *_JOIN_KEYS, "landed_at")
        return for_each_batch(
            stream_df, lambda batch_df, _: self._take(batch_df), checkpoint, trigger
        )

    def read(self) -> DataFrame:
        """Return all documents with their earliest confirmation. Recent results are provisional."""
        documents_df = self._entries([self.path]).filter(col("file_name").isNotNull())
        return documents_df.groupBy(*_DOCUMENT_COLUMNS).agg(
            F.min("confirmed_at").alias("confirmed_at")
        )

    def within_reach(self, days: Iterable[date]) -> DataFrame:
        """Read the ledger partitions within the match window of the given UTC landing dates."""
        max_offset = -(-self._within // timedelta(days=1))
        window_days = {
            day + timedelta(offset)
            for day in days
            for offset in range(-max_offset, max_offset + 1)
        }
        partition_paths = (
            f"{self.path}/landed_day={day}" for day in sorted(window_days)
        )
        return self._entries(filter(self._files.exists, partition_paths))

    def _entries(self, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*map(escape_glob, paths))

    def _take(self, batch_df: DataFrame) -> None:
        landed_at = col("landed_at")
        is_document = col("file_name").isNotNull()
        metrics = {
            "days": collect_set(utc_date(landed_at)),
            "first": F.min(unix_micros(landed_at)),
        }
        with stored_briefly(
            batch_df.dropna(subset=_JOIN_KEYS).distinct(), **metrics
        ) as batch:
            existing_df = self.within_reach(batch.figures["days"])
            combined_df = batch.rows.withColumn("is_new", lit(True))
            combined_df = combined_df.unionByName(existing_df, allowMissingColumns=True)

            # Rows up to a product's last confirmation before this batch are final, so skip them.
            is_before_batch = unix_micros(landed_at) < lit(batch.figures["first"])
            last_confirmed_at = F.max(
                when(~is_document & is_before_batch, landed_at)
            ).alias("settled_until")
            products_df = combined_df.groupBy(*_JOIN_KEYS).agg(
                last_confirmed_at, F.max("is_new").alias("arrived")
            )
            with stored_briefly(products_df.filter("arrived")) as batch_products:
                pending_df = lookup_join(
                    combined_df, batch_products, _JOIN_KEYS, "inner"
                ).filter(coalesce(landed_at > col("settled_until"), lit(True)))
                self._file(batch.rows.filter(~is_document), pending_df)

    def _file(self, confirmations_df: DataFrame, pending_df: DataFrame) -> None:
        """Append the new records and any pending documents that are now confirmed."""
        matched_df = confirm_documents(
            pending_df.select(*_DOCUMENT_COLUMNS, "is_new"), self._within
        )
        changed_df = matched_df.filter(
            col("is_new") | col("confirmed_at").isNotNull()
        ).drop("is_new")
        entries_df = changed_df.distinct().unionByName(
            confirmations_df, allowMissingColumns=True
        )
        output_df = entries_df.withColumn("landed_day", utc_date(col("landed_at")))
        output_df.hint("rebalance", "landed_day").write.parquet(
            self.path, "append", "landed_day"
        )
