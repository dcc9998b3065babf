"""File operations for publishing data on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory whose entries are addressed by relative path. No operation deletes data."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        sc = spark.sparkContext
        self._new_path = sc._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(location)
        self._files = root.getFileSystem(sc._jsc.hadoopConfiguration())
        self.location = self._files.makeQualified(root).toString().rstrip("/")

    def path(self, name: str) -> str:
        """Return an entry's full, unescaped path for writers."""
        return f"{self.location}/{name}"

    def literal_path(self, name: str) -> str:
        """Return an entry's full path for readers, escaping glob characters like `[`, `{` and `*`."""
        return re.sub(r"([\[\]{}*?\\])", r"\\\1", self.path(name))

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """List the relative paths of the files and directories that match a glob pattern."""
        return [self._name(status) for status in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last relative path that matches a glob pattern, if any."""
        matches = self._matches(pattern)
        return self._name(matches[len(matches) - 1]) if len(matches) else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def make(self, name: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._files.mkdirs(self._at(name))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raises if the target already exists."""
        if self.exists(target):
            raise FileExistsError(self.path(target))
        self._files.mkdirs(self._at(target).getParent())
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(f"Could not move {self.path(source)} to {self.path(target)}")

    def swap_in(self, source: str, target: str, backup: str) -> None:
        """Rename `source` to `target`. An existing target moves to `backup` and is restored on failure."""
        if not self.exists(target):
            return self.move(source, target)
        self.move(target, backup)
        try:
            self.move(source, target)
        except Exception:
            self.move(backup, target)
            raise

    def _at(self, name: str):
        return self._new_path(self.path(name))

    def _matches(self, pattern: str):
        return (
            self._files.globStatus(self._new_path(self.literal_path("") + pattern))
            or ()
        )

    def _name(self, status) -> str:
        return status.getPath().toString().removeprefix(self.path(""))
