"""Directory listings, renames and marker files on any Hadoop-compatible file system that Spark writes to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Storage:
    """Wraps the Hadoop file system for ``path``, using the session's credentials. Never reads or writes table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves to the same location on every node."""
        return self._files.makeQualified(self._path(path)).toString()

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, excluding those that Spark treats as hidden."""
        if not self.exists(directory):
            raise FileNotFoundError(f"{directory} does not exist")
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def require_absent(self, path: str) -> None:
        if self.exists(path):
            raise FileExistsError(f"{path} already exists")

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, failing if the target already exists."""
        self.require_absent(target)
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_marker(self, path: str) -> str:
        """Return the contents of a marker file written by :meth:`write_marker`."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_marker(self, path: str, text: str) -> None:
        """Atomically create a small marker file."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def remove_own_folder(self, path: str) -> None:
        """Recursively delete a randomly named directory created by this run. This is the library's only delete."""
        self._files.delete(self._path(path), True)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique hidden path under ``parent`` and delete it on exit."""
        path = f"{parent}/_staging-{uuid.uuid4().hex}"
        try:
            yield path
        finally:
            self.remove_own_folder(path)
