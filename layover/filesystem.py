"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class StorageDirectory:
    """A directory on cluster storage. Not used for reading or writing table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the fully qualified path, including the scheme, for Spark's readers and catalog."""
        return self._system.makeQualified(self._at("")).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI for other libraries."""
        return self._system.makeQualified(self._at("")).toUri().toASCIIString()

    def create(self, name: str = "") -> None:
        self._system.mkdirs(self._at(name))

    def _glob(self, pattern: str):
        escaped_root = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        return (
            self._system.globStatus(self._hadoop_path(f"{escaped_root}/{pattern}"))
            or []
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches a glob pattern."""
        return len(self._glob(pattern)) > 0

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        paths = [status.getPath().toString() for status in self._glob(pattern)]
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def first_data_bytes(self, num_bytes: int) -> bytes:
        """Return the leading bytes of the first non-empty data file. The path may be a glob."""

        def iter_data_files(status) -> Iterator:
            if not status.isDirectory():
                yield status
                return
            children = self._system.listStatusIterator(status.getPath())
            while children.hasNext():
                child = children.next()
                if not child.getPath().getName().startswith(("_", ".")):
                    yield from iter_data_files(child)

        matches = self._system.globStatus(self._at("")) or []
        first_file = next(
            (
                file
                for status in matches
                for file in iter_data_files(status)
                if file.getLen()
            ),
            None,
        )
        if first_file is None:
            return b""
        with closing(self._system.open(first_file.getPath())) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def size(self, name: str) -> int:
        return self._system.getFileStatus(self._at(name)).getLen()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str, exists_ok: bool = False) -> None:
        stream = self._system.create(self._at(name), exists_ok)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def discard(self, name: str) -> None:
        """Recursively delete a path that the caller created earlier in this run."""
        self._system.delete(self._at(name), True)

    def create_until_exit(self, name: str) -> None:
        """Create a temporary subdirectory that is deleted when the application exits."""
        self.create(name)
        self._system.deleteOnExit(self._at(name))
