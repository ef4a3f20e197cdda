"""Replay historical data to a streaming job in event-time order.

A stream reads a backlog either in a single batch or in an order unrelated to event time. A replay
partitions the backlog into time slices and releases them one at a time, so that watermarks advance
and state stays as small as it would on live data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros, when

from quayside.sources.decoding import FEEDS
from quayside.sources.landing import Folder, Landing
from quayside.storage.filesystem import FileSystem, escape_glob
from quayside.storage.scratch import create_scratch_folder


def _slice_index(
    rows: DataFrame, time: str, slices: int | Sequence[datetime]
) -> Column:
    """Return the 0-based index of each row's time slice."""
    if not isinstance(slices, int):
        return sum(((col(time) >= boundary).cast("int") for boundary in slices), lit(0))
    epoch_micros = unix_micros(time)
    quantiles = [i / slices for i in range(slices)]
    boundaries = rows.agg(
        percentile_approx(epoch_micros, quantiles, max(10_000, 100 * slices))
    ).first()[0]

    def bisect(low: int, high: int) -> Column:
        mid = (low + high) // 2
        if mid == low:
            return lit(low)
        return when(epoch_micros > boundaries[mid], bisect(mid, high)).otherwise(
            bisect(low, mid)
        )

    return bisect(0, len(boundaries or ()))


class Replay:
    """An iterable that releases rows to a streaming source folder, one time slice per iteration.

    ``slices`` is either the number of roughly equal-sized slices or the start timestamps of all
    slices after the first. Rows with the same timestamp always share a slice. The rows are copied
    once, without a shuffle, and each release is a single rename.
    """

    def __init__(
        self,
        rows: DataFrame,
        time: str,
        slices: int | Sequence[datetime],
        split_by: Sequence[str] = (),
    ) -> None:
        self._spark = rows.sparkSession
        self._root = create_scratch_folder(self._spark, "replay")
        self._files = FileSystem(self._spark, self._root)
        self._empty = rows.drop(*split_by).limit(0)
        self._watched = f"{escape_glob(self._root)}/released/*"
        self._n_slices = slices if isinstance(slices, int) else len(slices) + 1
        sliced = rows.withColumn("slice", _slice_index(rows, time, slices) + 1)
        sliced.write.partitionBy("slice", *split_by).parquet(f"{self._root}/held")
        self._files.make_folder(f"{self._root}/released")

    def stream(self) -> DataFrame:
        """Return the released rows as a streaming DataFrame."""
        return self._spark.readStream.schema(self._empty.schema).parquet(self._watched)

    def __iter__(self) -> Iterator[int]:
        """Release each slice in order and yield its 1-based number."""
        for slice_no in range(1, self._n_slices + 1):
            staged_path = f"{self._root}/held/slice={slice_no}"
            released_path = f"{self._root}/released/{slice_no}"
            if not self._files.exists(staged_path):
                self._write_empty_slice(staged_path)
            self._files.rename(staged_path, released_path)
            yield slice_no

    def _write_empty_slice(self, folder: str) -> None:
        """Write an empty Parquet file so that the job still runs a batch and creates its output."""
        self._empty.write.parquet(folder)


class LandingReplay(Replay):
    """A replay of the files of all three feeds, which jobs read through ``landing``.

    Duplicate file names are only allowed in the feeds listed in ``overwritten``.
    """

    def __init__(
        self,
        files: DataFrame,
        slices: int | Sequence[datetime],
        time: str = "landed_at",
        overwritten: Sequence[str] = (),
    ) -> None:
        super().__init__(files, time, slices, split_by=["feed"])
        folders = (
            Folder(
                f"{self._watched}/feed={feed}",
                True,
                unique_names=feed not in overwritten,
            )
            for feed in FEEDS
        )
        self.landing = Landing(*folders)

    def _write_empty_slice(self, folder: str) -> None:
        super()._write_empty_slice(f"{folder}/feed={FEEDS[0]}")
