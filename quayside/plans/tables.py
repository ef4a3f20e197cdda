"""Access to the tables in a data directory, each stored as ``<name>.parquet``.

``bronze_products`` is the lake, populated by previous loads. ``text_files``, ``json_files`` and
``csv_files`` are the three landing folders in packed form, and ``text_rewrites`` logs the text
files that were overwritten in place.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType

from quayside.products import PRODUCTS
from quayside.session import core_count
from quayside.sources.decoding import FEEDS
from quayside.sources.landing import Folder, Landing, read_files
from quayside.storage.catalog import LakeDatabase
from quayside.storage.scratch import create_scratch_folder
from quayside.streaming.sinks import DRAIN, write_lake

LAKE_SCHEMA = StructType([*PRODUCTS.schema, StructField("written_at", TimestampType())])


def table_path(data_dir: str, name: str) -> str:
    """Return the storage path of a table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake: the six product columns and ``written_at``."""
    return spark.read.schema(LAKE_SCHEMA).parquet(
        table_path(data_dir, "bronze_products")
    )


def feed_folder(data_dir: str, feed: str) -> Folder:
    """Return the landing folder for a feed."""
    return Folder(table_path(data_dir, f"{feed}_files"), packed=True, unique_names=True)


def feed_files(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed's files, including hidden and empty files."""
    return read_files(spark, feed_folder(data_dir, feed))


def landing(data_dir: str) -> Landing:
    """Return the landing folders for all feeds."""
    return Landing(*(feed_folder(data_dir, feed) for feed in FEEDS))


def create_job_folders(spark: SparkSession) -> tuple[str, str]:
    """Return new output and checkpoint paths for a streaming job."""
    root = create_scratch_folder(spark, "job")
    return f"{root}/output", f"{root}/checkpoint"


def create_temp_database(spark: SparkSession) -> LakeDatabase:
    """Create a uniquely named database, isolated from other runs."""
    return LakeDatabase(
        spark, f"quayside_{uuid4().hex}", create_scratch_folder(spark, "database")
    )


def materialize_stream(stream: DataFrame) -> DataFrame:
    """Write all available stream input to a new lake and read it back as a batch DataFrame."""
    lake_path, checkpoint = create_job_folders(stream.sparkSession)
    write_lake(stream, lake_path, checkpoint, DRAIN).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(lake_path)


def stream_settings(spark: SparkSession) -> dict[str, object]:
    """Return Spark settings for a stateful job that consumes a replay.

    Streaming shuffles are not resized at runtime, so the partition count is set to the core count.
    State is evicted when the next input arrives instead of in a separate no-data micro-batch.
    """
    return {
        "spark.sql.shuffle.partitions": core_count(spark),
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
