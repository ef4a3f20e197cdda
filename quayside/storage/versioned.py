"""Parquet tables with atomic full or partition overwrites that are safe for concurrent readers.

Spark's built-in overwrite deletes before it commits, so a read or a crash can expose partial data.
Here each write goes to a new directory, and a small manifest then lists the active directories::

    <table>/data/write=<id>/[<column>=<value>/]part-*.parquet
    <table>/versions/<number>.json
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.storage.filesystem import FileSystem, ManagedFolder

# Predicate over a mapping of partition column names to their string values.
PartitionFilter = Callable[[Mapping[str, str | None]], bool]

ALL_ROWS = "SELECT * FROM {rows}"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _accept_all_partitions(_: Mapping[str, str | None]) -> bool:
    return True


def _parse_partition_values(folder: str) -> dict[str, str | None]:
    pairs = (segment.split("=", 1) for segment in folder.split("/"))
    return {
        name: None if value == _NULL_PARTITION else unquote(value)
        for name, value in pairs
    }


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. ``notes`` holds writer-defined commit metadata."""

    number: int
    schema: dict[str, Any]
    folders: list[str]
    notes: dict[str, Any]

    @property
    def writes(self) -> set[str]:
        """The ``write=<id>`` directories that this version references."""
        return {folder.split("/")[0] for folder in self.folders}

    @property
    def partitions(self) -> list[dict[str, str | None]]:
        """The partition values of each directory, including its ``write`` ID."""
        return [_parse_partition_values(folder) for folder in self.folders]

    @property
    def view(self) -> str:
        """The SQL template over ``{rows}`` that defines the view exposed to readers."""
        return self.notes.get("view", ALL_ROWS)


class VersionedTable:
    """A single-writer table with snapshot isolation for readers.

    A failed write leaves the table unchanged, and a commit fails if another writer committed first.
    Directories written by this instance are deleted once unreferenced for ``retention_seconds``.
    Those from earlier runs are not deleted; ``unused_folders`` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        retention_seconds: float = 3600,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._partition_by = list(partition_by)
        self._retention_seconds = retention_seconds
        self.data = f"{self.path}/data"
        self._files = FileSystem(spark, self.path)
        self._known: Version | None = None
        self._last_used: dict[ManagedFolder, float] = {}

    def current(self) -> Version | None:
        """Return the latest version, or None if nothing has been committed."""
        if self._known is None:
            manifest_names = self._files.names(f"{self.path}/versions")
            if not manifest_names:
                return None
            self._known = self.version(int(manifest_names[-1].removesuffix(".json")))
        while self._files.exists(self._version_file(self._known.number + 1)):
            self._known = self.version(self._known.number + 1)
        return self._known

    def newest(self) -> Version:
        """Return the latest version, or raise ``FileNotFoundError`` if there is none."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return version

    def version(self, number: int) -> Version:
        """Load a version by number. Version numbers start at 1."""
        return Version(**json.loads(self._files.read_text(self._version_file(number))))

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata of the latest version."""
        version = self.current()
        return version.notes if version else {}

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, based on the ``batch`` metadata."""
        return batch_id <= self.notes().get("batch", -1)

    def locations(
        self,
        partition_filter: PartitionFilter = _accept_all_partitions,
        version: Version | None = None,
    ) -> list[str]:
        """Return a version's plain Parquet directories, for the catalog or external tools."""
        folders = (version or self.newest()).folders
        return [
            f"{self.data}/{folder}"
            for folder in folders
            if partition_filter(_parse_partition_values(folder))
        ]

    def read(
        self,
        partition_filter: PartitionFilter = _accept_all_partitions,
        version: Version | None = None,
    ) -> DataFrame:
        """Read a version, defaulting to the latest. Later writes do not affect the result."""
        version = version or self.newest()
        schema = StructType.fromJson(version.schema)
        read_schema = StructType(list(schema)).add("write", "string")
        reader = self.spark.read.schema(read_schema).option("basePath", self.data)
        return reader.parquet(*self.locations(partition_filter, version)).select(
            *schema.fieldNames()
        )

    def write(
        self,
        df: DataFrame,
        replacing: PartitionFilter = _accept_all_partitions,
        **metadata: Any,
    ) -> None:
        """Atomically add ``df`` and drop the existing partitions that match ``replacing``."""
        self.publish(self.current(), df, replacing, metadata)

    def rewrite(
        self,
        partition_filter: PartitionFilter,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite matching partitions with ``transform``, leaving all other files untouched."""
        base = self.newest()
        self.publish(
            base, transform(self.read(partition_filter, base)), partition_filter, {}
        )

    def unused_folders(self) -> list[str]:
        """List write directories not referenced by the latest version, for a retention job."""
        unreferenced = set(self._files.names(self.data)) - self.newest().writes
        return [f"{self.data}/{name}" for name in sorted(unreferenced)]

    def publish(
        self,
        base: Version | None,
        df: DataFrame,
        replacing: PartitionFilter,
        metadata: dict[str, Any],
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Commit the version after ``base``. ``validate`` may raise to reject the written data."""
        base = base or Version(0, df.schema.jsonValue(), [], {})
        retained_folders = [
            folder
            for folder in base.folders
            if not replacing(_parse_partition_values(folder))
        ]
        base_schema = StructType.fromJson(base.schema).simpleString()
        if retained_folders and base_schema != df.schema.simpleString():
            raise ValueError(
                f"{self.path} holds {base_schema}, not {df.schema.simpleString()}"
            )

        target = ManagedFolder(self.spark, self.data, "write=")
        try:
            df.write.mode("append").partitionBy(*self._partition_by).parquet(
                target.path
            )
            if validate:
                validate(self.spark.read.schema(df.schema).parquet(target.path))
        except Exception:
            target.remove()
            raise
        new_folders = [target.name]
        for _ in self._partition_by:
            new_folders = [
                f"{parent}/{name}"
                for parent in new_folders
                for name in self._names_in(parent)
            ]

        version = Version(
            base.number + 1,
            df.schema.jsonValue(),
            retained_folders + new_folders,
            {**base.notes, **metadata},
        )
        self._files.publish_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )
        self._known = version
        self._last_used[target] = time.monotonic()
        self._remove_own_unused(base.writes | version.writes)

    def _remove_own_unused(self, referenced_writes: set[str]) -> None:
        now = time.monotonic()
        for folder, last_used in list(self._last_used.items()):
            if folder.name in referenced_writes:
                self._last_used[folder] = now
            elif now - last_used >= self._retention_seconds:
                folder.remove()
                del self._last_used[folder]

    def _names_in(self, folder: str) -> list[str]:
        return self._files.names(f"{self.data}/{folder}")

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:012d}.json"
