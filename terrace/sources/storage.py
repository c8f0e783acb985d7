"""Small-file operations on any file system that Spark supports. None of them deletes or overwrites data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. ``location`` is its fully qualified URI.

    PySpark has no file API of its own. Using the session's Hadoop file system means that
    the same schemes and credentials apply as for Spark's readers and writers.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path_of = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_of(location)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(path)
        self.location = self._root.toString()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._root)

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in this directory."""
        return self._fs.exists(self._path_of(self._root, name))

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern, or an empty list if the directory is missing."""
        statuses = self._fs.globStatus(self._path_of(self._root, pattern)) or ()
        return sorted(
            status.getPath().toString().removeprefix(f"{self.location}/")
            for status in statuses
        )

    def read_bytes(self, name: str) -> bytes:
        """Return the content of a small file."""
        stream = self._fs.open(self._path_of(self._root, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Return the content of a small text file."""
        return self.read_bytes(name).decode()

    def create_file(self, name: str, content: bytes) -> bool:
        """Create a file atomically. Return ``False`` if it already exists."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path_of(self._root, temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> bool:
        """Move an entry within this directory, creating any missing parents. Return ``False`` if the target exists."""
        source = self._path_of(self._root, name)
        target = self._path_of(self._root, new_name)
        return (
            not self._fs.exists(target)
            and self._fs.mkdirs(target.getParent())
            and self._fs.rename(source, target)
        )
