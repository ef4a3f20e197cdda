"""File system operations on any URI supported by the session's Hadoop configuration."""

from __future__ import annotations

import re
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


class FileSystem:
    """Wraps the Hadoop file system for ``uri``. Handles paths and metadata, never table data."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(uri).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether a path is an existing file."""
        return self._fs.isFile(self._path(path))

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a path."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def modified_at(self, path: str) -> datetime:
        """Return a file's modification time in UTC, as reported by the storage system."""
        mtime_ms = self._fs.getFileStatus(self._path(path)).getModificationTime()
        return datetime.fromtimestamp(mtime_ms / 1000, timezone.utc)

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted, non-hidden entry names, or an empty list if it is missing."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        """Return the content of a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        parent, _, name = path.rpartition("/")
        temp_path = f"{parent}/_{name}.{uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)


class ManagedFolder(FileSystem):
    """A new, uniquely named directory under ``parent``.

    This is the only class in the library that deletes files, and each instance can delete only
    the directory it created.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent)
        self.name = f"{prefix}{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._own = self._path(self.path)
        self._fs.mkdirs(self._own)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._fs.delete(self._own, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._own)
