"""Repartitioning rows into output files of a target size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from quayside.operators.joins import lookup_join
from quayside.storage.scratch import store


def one_task_per_file(df: DataFrame, group_col: str, rows_per_file: int) -> DataFrame:
    """Repartition so that each task writes one file for one value of the non-null ``group_col``.

    A group's file count scales with its row count, so a large group is written by many tasks and a
    small one goes to a single file. The global window that numbers the files processes one row per
    group, so at most one row per output task.
    """
    file_counts = store(
        df.groupBy(group_col)
        .agg(ceil(count("*") / rows_per_file).alias("_files"))
        .withColumn("_files_so_far", F.sum("_files").over(Window.orderBy(group_col))),
        n_files=F.sum("_files"),
    )
    # Hashing the scan position spreads even identical rows and is deterministic on task retry.
    numbered = df.withColumn("_place", monotonically_increasing_id())
    file_index = col("_files_so_far") - 1 - pmod(xxhash64("_place"), "_files")
    return (
        lookup_join(numbered, file_counts, [group_col], sample_from=df)
        .repartitionById(file_counts.figures["n_files"] or 1, file_index.cast("int"))
        .select(*df.columns)
    )
