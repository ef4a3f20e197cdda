"""Find orphan data files left by failed micro-batches in a lake written by a stream.

Spark reads only the files in the lake's commit log. An engine that lists the directory also reads
files from failed batches and double-counts their rows. Deleting them is left to a retention job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.storage.filesystem import FileSystem, escape_glob
from quayside.storage.scratch import store
from quayside.streaming.sinks import last_commit_time


def _files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list file metadata under ``paths`` without reading file contents."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files.select("path", "length", "modificationTime").toDF(
        "path", "n_bytes", "written_at"
    )


def find_orphans(spark: SparkSession, lake_path: str) -> DataFrame:
    """Return ``path``, ``n_bytes`` and ``written_at`` of the files that no batch will commit.

    Batches run sequentially, so a file that is older than the last commit and not in the log is an
    orphan. A newer file may belong to a running batch and is excluded until the next commit.
    Hidden and empty files are also excluded, since they contribute no rows for any reader.

    Raises ``ValueError`` if there is no commit log, or if the log points elsewhere because the lake
    was copied or is accessed through another URI. In either case every file would appear orphaned.
    """
    # Get the cutoff first, so that a batch that commits concurrently is treated as still running.
    cutoff_time = last_commit_time(spark, lake_path)
    if cutoff_time is None:
        raise ValueError(f"No batch was ever committed to {lake_path}")
    committed_files = store(_files(spark, lake_path).select("path")).rows
    root = FileSystem(spark, lake_path).qualify(lake_path)
    if external_file := committed_files.filter(
        ~col("path").startswith(f"{root}/")
    ).first():
        raise ValueError(
            f"The commit log of {root} lists {external_file.path}, which lies outside it"
        )
    # Pass the path twice to bypass the commit log, which Spark uses only when given a single path.
    all_files = _files(spark, escape_glob(root), escape_glob(root))
    return all_files.filter(col("written_at") < cutoff_time).join(
        committed_files, "path", "left_anti"
    )
