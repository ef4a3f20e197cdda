"""Scratch directories and intermediate results in the cluster's shared checkpoint directory.

Materializing a result there truncates its lineage and lets it survive executor loss.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, to_json
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from quayside.operators.shaping import quote
from quayside.storage.filesystem import ManagedFolder

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8

_application_folders: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _create_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        root = ManagedFolder(spark, get_shared_folder(spark), "quayside-")
        root.remove_at_exit()
        _application_folders[app_id] = root.qualify(root.path)
    return ManagedFolder(spark, _application_folders[app_id], f"{prefix}-")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory, deleted on application exit, and return its path."""
    return _create_folder(spark, prefix).path


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory without collecting metrics."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(create_scratch_folder(rows.sparkSession, "checkpoints"))
    return rows.checkpoint()


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    figures: dict[str, Any]
    folder: ManagedFolder

    def same_size(self, rows: DataFrame) -> MaterializedResult:
        """Reuse these statistics for a DataFrame of the same size, without materializing it."""
        return replace(self, rows=rows)


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size, which can be many times its compressed size on disk."""
    size = lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(schema)).cast("long")
    for field in schema:
        column = col(quote(field.name))
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size += coalesce(octet_length(to_json(column)), lit(0))
        elif isinstance(field.dataType, (StringType, BinaryType)):
            size += coalesce(octet_length(column), lit(0))
    return size


def store(rows: DataFrame, **figures: Column) -> MaterializedResult:
    """Materialize ``rows`` to shared storage, computing the ``figures`` aggregates in one pass."""
    spark = rows.sparkSession
    folder = _create_folder(spark, "stored")
    observation = Observation()
    rows.observe(
        observation,
        count("*").alias("n_rows"),
        F.sum(_estimate_row_bytes(rows.schema)).alias("n_bytes"),
        *(expr.alias(name) for name, expr in figures.items()),
    ).write.mode("append").parquet(folder.path)
    metrics = observation.get
    return MaterializedResult(
        rows=spark.read.schema(rows.schema).parquet(folder.path),
        n_rows=metrics["n_rows"],
        n_bytes=metrics["n_bytes"] or 0,
        figures={name: metrics[name] for name in figures},
        folder=folder,
    )


@contextmanager
def stored_briefly(rows: DataFrame, **figures: Column) -> Iterator[MaterializedResult]:
    """Materialize ``rows`` for a ``with`` block, so long-running streams do not leak files."""
    result = store(rows, **figures)
    try:
        yield result
    finally:
        result.folder.remove()
