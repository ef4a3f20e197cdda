"""Audits of the files in the landing folders. Each takes the output of ``Landing.files``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    octet_length,
    sha2,
    struct,
    unhex,
    unix_micros,
)

from quayside.functions.values import micros_between, seconds_between, utc_date
from quayside.operators.joins import lookup_join
from quayside.operators.ordered import with_preceding_max
from quayside.sources.decoding import is_hidden, filter_readable_files
from quayside.sources.landing import require_packed
from quayside.storage.scratch import store


def inventory(files: DataFrame, small_bytes: int = 1024) -> DataFrame:
    """Count files and bytes per feed and UTC day, with counts of hidden, empty and small files."""
    require_packed(files, "Spark lists no hidden or empty files of a loose one")
    size = octet_length("file_text").cast("long")
    return files.groupBy("feed", utc_date(col("landed_at")).alias("landed_day")).agg(
        count("*").alias("n_files"),
        count_if(is_hidden()).alias("n_hidden"),
        count_if(size == 0).alias("n_empty"),
        count_if(size < small_bytes).alias("n_small"),
        F.sum(size).alias("total_bytes"),
        F.max(size).alias("max_bytes"),
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """List files whose content duplicates an earlier file in the same feed, with the original.

    Each file is read once and hashed with SHA-256, so file contents are never shuffled.
    """
    digest = unhex(sha2("file_text", 256)).alias("digest")
    digests_df = store(
        filter_readable_files(files).select("feed", digest, "landed_at", "file_name")
    ).rows
    originals_df = (
        digests_df.groupBy("feed", "digest")
        .agg(
            F.min(struct("landed_at", "file_name")).alias("original"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
    )
    return (
        lookup_join(digests_df, originals_df, ["feed", "digest"], "inner")
        .filter(col("file_name") != col("original.file_name"))
        .select(
            "feed",
            "file_name",
            col("original.file_name").alias("original_name"),
            seconds_between(col("original.landed_at"), col("landed_at")).alias(
                "delay_seconds"
            ),
        )
    )


def find_late(files: DataFrame, memory: timedelta = timedelta(days=7)) -> DataFrame:
    """List late-arriving files, modified more than ``memory`` before the newest earlier arrival.

    A file stream with Spark's default ``maxFileAge`` of seven days could skip these files.
    """
    require_packed(files, "a loose one does not tell when its files landed")
    running_max_df = with_preceding_max(
        files.filter(~is_hidden()).select(
            "feed", "file_name", "landed_at", "modified_at"
        ),
        ["feed"],
        unix_micros("landed_at"),
        {"newest_seen": col("modified_at")},
    )
    interval = (col("modified_at"), col("newest_seen"))
    return running_max_df.filter(
        micros_between(*interval) > memory // timedelta(microseconds=1)
    ).select(
        "feed",
        "file_name",
        "newest_seen",
        seconds_between(*interval).alias("behind_seconds"),
    )
