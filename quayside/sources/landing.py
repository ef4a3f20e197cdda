"""Batch and streaming readers for landing folders.

A *loose* folder holds the source files as delivered. A *packed* folder holds Parquet files with
one row per source file (``FILE_SCHEMA``). Both yield the same records. A product document is only
about a hundred bytes, so listing and opening loose files costs far more than parsing them. To
avoid this small-files overhead, large feeds should be packed once, on arrival.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, decode, lit, url_decode
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from quayside.operators.shaping import union_by_position
from quayside.records import RecordSpec
from quayside.sources import decoding
from quayside.sources.decoding import FEEDS, Options
from quayside.storage.filesystem import FileSystem, escape_glob

FILE_SCHEMA = (
    "file_name string, landed_at timestamp, modified_at timestamp, file_text string"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FILE_TIME = "_metadata.file_modification_time"

# By default, Spark ignores new files that are over a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"

# Unicode noncharacters as separator and quote make Spark's CSV reader return data lines unsplit.
_WHOLE_LINE_OPTIONS = {
    "sep": "\uffff\ufffe\uffff",
    "quote": "\ufdd0",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Column metadata key on ``landed_at`` that flags files listed from a loose folder.
_LOOSE = "loose"


@dataclass(frozen=True)
class Folder:
    """A landing folder at any filesystem URI.

    Attributes:
        packed: Whether the folder holds Parquet files with one row per source file.
        max_files_per_batch: Maximum number of physical files a stream reads per micro-batch.
        unique_names: Whether file names in this packed folder are unique, as ``pack`` guarantees.
            Otherwise a stream deduplicates by file name, which requires a shuffle and state.
        decompress: Whether to decompress loose files such as ``*.gz`` when reading them whole, as
            the JSON and CSV readers always do. This makes opening files several times slower.
    """

    path: str
    packed: bool = False
    max_files_per_batch: int | None = None
    unique_names: bool = False
    decompress: bool = False

    def reader(
        self, spark: SparkSession, streaming: bool
    ) -> DataFrameReader | DataStreamReader:
        """Return a batch reader, or a streaming reader that accepts new files of any age."""
        if not streaming:
            return spark.read
        reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader


def _as_folder(folder: Folder | str) -> Folder:
    return folder if isinstance(folder, Folder) else Folder(str(folder))


def to_stream_source_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, as streaming sources only accept folders and globs."""
    if not FileSystem(spark, path).is_file(path):
        return path
    folder, slash, name = path.rpartition("/")
    return f"{escape_glob(folder)}{slash}{{{escape_glob(name)}}}"


def _loose_file_metadata(streaming: bool) -> list[Column]:
    """Return a loose file's ``file_name``, decoded from Spark's URL encoding, and ``landed_at``.

    A file's modification time can be weeks old on arrival, so a watermark would treat it as late
    data. Streaming reads therefore use the micro-batch timestamp as ``landed_at``.
    """
    encoded_name = F.replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    landed_at = current_timestamp() if streaming else col(_FILE_TIME)
    tagged_landed_at = landed_at.alias(
        "landed_at", metadata={} if streaming else {_LOOSE: True}
    )
    return [url_decode(encoded_name).alias("file_name"), tagged_landed_at]


def require_packed(files: DataFrame, reason: str) -> None:
    """Raise ValueError for loose-folder input, where it would produce incorrect results."""
    if files.schema["landed_at"].metadata.get(_LOOSE):
        raise ValueError(f"A packed folder is needed: {reason}")


def read_files(
    spark: SparkSession,
    folder: Folder | str,
    options: Options | None = None,
    *,
    streaming: bool = False,
) -> DataFrame:
    """Return one ``FILE_SCHEMA`` row per file, with its full, unmodified text.

    Spark skips hidden and empty files in a loose folder; ``options`` may filter it further.
    """
    folder = _as_folder(folder)
    reader = folder.reader(spark, streaming)
    if folder.packed:
        path = to_stream_source_path(spark, folder.path) if streaming else folder.path
        files = reader.schema(FILE_SCHEMA).parquet(path)
        needs_dedup = streaming and not folder.unique_names
        return files.dropDuplicates(["file_name"]) if needs_dedup else files
    reader = reader.options(**options or {})
    if folder.decompress:
        files = reader.text(folder.path, wholetext=True)
        text = col("value")
    else:
        files = (
            reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(folder.path)
        )
        text = col("content").cast("string")
    modified_at = col(_FILE_TIME).alias("modified_at")
    return files.select(
        *_loose_file_metadata(streaming), modified_at, text.alias("file_text")
    )


def read_documents(
    spark: SparkSession, folder: Folder | str, *, streaming: bool = False
) -> DataFrame:
    """Return one row per text file that is neither hidden nor empty."""
    return decoding.filter_readable_files(
        read_files(spark, folder, streaming=streaming)
    )


def read_json(
    spark: SparkSession,
    folder: Folder | str,
    schema: StructType,
    options: Options | None = None,
    *,
    streaming: bool = False,
) -> DataFrame:
    """Return ``file_name``, ``landed_at`` and the fields of each record in multi-line JSON."""
    folder = _as_folder(folder)
    options = decoding.json_options(options)
    files = read_files(
        spark, replace(folder, decompress=True), options, streaming=streaming
    )
    if (encoding := options.pop("encoding", None)) and not folder.packed:
        files = files.withColumn(
            "file_text", decode(col("file_text").cast("binary"), encoding)
        )
    return decoding.decode_json(files, schema, options).drop("modified_at", "record_no")


def read_csv(
    spark: SparkSession,
    folder: Folder | str,
    schema: StructType,
    options: Options | None = None,
    *,
    streaming: bool = False,
) -> DataFrame:
    """Return ``file_name``, ``landed_at`` and the fields of each line in CSV files with a header.

    Large loose files are split across multiple tasks.
    """
    folder = _as_folder(folder)
    if folder.packed:
        files = read_files(spark, folder, streaming=streaming)
        return decoding.decode_csv(files, schema, options).drop(
            "modified_at", "record_no"
        )
    reader = folder.reader(spark, streaming).options(**decoding.csv_options(options))
    metadata_cols = _loose_file_metadata(streaming)
    if dialect := decoding.csv_dialect(options):
        lines = (
            reader.options(**_WHOLE_LINE_OPTIONS)
            .schema("_line string")
            .csv(folder.path)
        )
        return decoding.parse_cells(
            lines.select(*metadata_cols, "_line"), "_line", schema, dialect
        )
    return (
        reader.schema(schema)
        .csv(folder.path)
        .select(*metadata_cols, *decoding.record_fields(schema))
    )


def _union_feeds(feed_dfs: Iterable[DataFrame]) -> DataFrame:
    tagged = (
        df.select(lit(feed).alias("feed"), "*") for feed, df in zip(FEEDS, feed_dfs)
    )
    return union_by_position(*tagged)


@dataclass(frozen=True)
class Landing:
    """The landing folders of the three feeds. A plain path is treated as a loose folder."""

    text: Folder | str
    json: Folder | str
    csv: Folder | str

    def files(self, spark: SparkSession, *, streaming: bool = False) -> DataFrame:
        """Return the files of all feeds, each tagged with its ``feed``."""
        folders = [_as_folder(folder) for folder in (self.text, self.json, self.csv)]
        files = _union_feeds(
            read_files(spark, folder, streaming=streaming) for folder in folders
        )
        all_packed = all(folder.packed for folder in folders)
        return files if all_packed else files.withMetadata("landed_at", {_LOOSE: True})

    def records(
        self, spark: SparkSession, spec: RecordSpec, *, streaming: bool = False
    ) -> DataFrame:
        """Return ``feed``, ``file_name``, ``landed_at`` and the lake's columns for every record."""
        documents = read_files(spark, self.text, streaming=streaming)
        feed_dfs = [
            decoding.decode_text(documents, spec).drop("modified_at", "record_no"),
            read_json(
                spark,
                self.json,
                spec.feed_schema,
                spec.json_options,
                streaming=streaming,
            ),
            read_csv(
                spark, self.csv, spec.feed_schema, spec.csv_options, streaming=streaming
            ),
        ]
        return _union_feeds(feed_dfs)
