"""File utilities for any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        base_path = self._hadoop_path(str(path))
        self._files = base_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(base_path).toString()

    def path(self, name: str) -> str:
        """Return the full path of an entry, for use with Spark readers and writers."""
        return f"{self.uri}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._files.exists(self._entry(name))

    def names(self, subfolder: str) -> list[str]:
        """Return a subfolder's sorted entry names, or an empty list if it does not exist."""
        entries = (
            self._files.listStatus(self._entry(subfolder))
            if self.has(subfolder)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def data_files(self, subfolder: str) -> list[str]:
        """List the entries that Spark reads in a subfolder, excluding marker and checksum files."""
        return [
            name for name in self.names(subfolder) if not name.startswith(("_", "."))
        ]

    def name_of(self, file_uri: str) -> str:
        """Convert a ``_metadata.file_path`` URI to a path relative to this folder."""
        base_path = self._hadoop_path(self.uri).toUri().getPath()
        return unquote(urlsplit(file_uri).path).removeprefix(f"{base_path}/")

    def size(self, name: str) -> int:
        """Return the size of a file or subfolder in bytes."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises FileExistsError if it already exists."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry without overwriting an existing one."""
        target = self._entry(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._entry(name), target
        ):
            raise FileExistsError(self.path(new_name))

    def make_subfolder(self, name: str) -> str:
        """Create a subfolder if it does not exist, and return its path."""
        self._files.mkdirs(self._entry(name))
        return self.path(name)

    def make_temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        path = self.make_subfolder(name)
        self._files.deleteOnExit(self._entry(name))
        return path

    @contextmanager
    def passing_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        name = f"{prefix}-{uuid4().hex}"
        path = self.make_subfolder(name)
        try:
            yield path
        finally:
            self._files.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(self.path(name))
