"""Write rows as individually named loose files, which Spark's built-in writers cannot do."""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds

from quayside.functions.python import make_serializable
from quayside.storage.filesystem import FileSystem

_UNSAFE_CHARACTER = re.compile(r"[^A-Za-z0-9._-]")
_MAX_NAME_LENGTH = 200

# Suffixes that make Spark skip a file or treat it as a checksum or compressed data.
_RESERVED_SUFFIX = re.compile(
    r"(?i)\.(_COPYING_|crc|bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
)


def sanitize_file_name(name: str) -> str:
    """Return a file name that prevents path traversal and is valid for any filesystem and reader.

    Safe names are returned unchanged. Other names have unsafe characters replaced, are truncated,
    and get a hash suffix to avoid collisions. Sanitizing never changes whether a file is hidden.
    """
    sanitized = _UNSAFE_CHARACTER.sub("-", name)[:_MAX_NAME_LENGTH]
    if sanitized == name and name.strip(".") and not _RESERVED_SUFFIX.search(name):
        return name
    return f"{sanitized}-{hashlib.sha256(name.encode()).hexdigest()[:32]}"


def _resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), uri.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _write_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(uri)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    is_local = isinstance(fs, arrow_fs.LocalFileSystem)
    n_written = 0
    for batch in batches:
        for name, content, mtime in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            target_path = f"{folder}/{sanitize_file_name(name)}"
            if fs.get_file_info(target_path).type != arrow_fs.FileType.NotFound:
                with fs.open_input_file(target_path) as existing_file:
                    if existing_file.read() != content:
                        raise FileExistsError(
                            f"{target_path} exists with another content"
                        )
                continue
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            if is_local and mtime is not None:
                os.utime(temp_path, (mtime, mtime))
            fs.move(temp_path, target_path)
            n_written += 1
    yield pa.record_batch({"n_files": [n_written]})


def write_files(files: DataFrame, folder: str) -> int:
    """Write each ``file_text`` to its ``file_name`` on the executors; return the new file count.

    Each file is written to a hidden temporary path and then renamed, so a running ingestion job
    never sees a partial file. Existing files are skipped, which makes task retries idempotent; the
    job fails if their content differs. On a locally mounted filesystem, an optional ``modified_at``
    column sets the modification time. The folder is accessed through PyArrow, so its configuration
    applies instead of Hadoop's.
    """
    fs = FileSystem(files.sparkSession, folder)
    fs.make_folder(folder)
    uri = fs.qualify(folder)
    write_batches = make_serializable(_write_batches)
    mtime = unix_seconds("modified_at") if "modified_at" in files.columns else lit(None)
    contents = files.select(
        "file_name",
        col("file_text").cast("binary"),
        mtime.cast("long").alias("modified"),
    )
    counts = contents.mapInArrow(
        lambda batches: write_batches(uri, batches), "n_files long"
    )
    return counts.agg(F.sum("n_files")).first()[0] or 0
