"""File system operations that DataFrame readers and writers lack, for any Hadoop-compatible storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folders:
    """Wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names directly under `directory`, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def make(self, directory: str) -> None:
        """Create `directory` and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        self._system.create(self._path(path)).close()

    def move(self, source: str, target: str) -> None:
        """Move a file to `target`, whose parent directory must exist."""
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"{source} could not be moved to {target}")

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def modification_times(self, pattern: str) -> list[float]:
        """Return the modification time of each file matching the glob, in epoch seconds on the storage clock."""
        return [
            status.getModificationTime() / 1000
            for status in self._system.globStatus(self._path(pattern)) or ()
        ]

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of `path`, including its scheme."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    @contextmanager
    def temporary(
        self, parent: str, prefix: str, keep_if: Callable[[str], bool] = lambda _: False
    ) -> Iterator[str]:
        """Yield a new directory under `parent` and delete it on exit, unless `keep_if` then returns true for it."""
        temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make(temp_dir)
        try:
            yield temp_dir
        finally:
            if not keep_if(temp_dir):
                self._system.delete(self._path(temp_dir), True)
