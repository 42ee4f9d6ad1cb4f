"""File operations that Spark does not expose, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on the local file system, HDFS or an object store, depending on its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._as_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._as_path(path)
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def exists(self, name: str = ".") -> bool:
        """Check whether the named entry exists, defaulting to the folder itself."""
        return self._fs.exists(self._as_path(self.uri, name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted full paths of the entries that match a glob pattern."""
        entries = self._fs.globStatus(
            self._as_path(f"{escape_glob(self.uri)}/{pattern}")
        )
        return [entry.getPath().toString() for entry in entries or []]

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._as_path(self.uri, name))
        try:
            return bytes(
                self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            ).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically, failing if it already exists."""
        target = self._as_path(self.uri, name)
        temp_path = self._as_path(target.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name} exists already")

    def move(self, name: str, new_name: str) -> None:
        """Move an entry within the folder. The destination must not exist."""
        source = self._as_path(self.uri, name)
        target = self._as_path(self.uri, new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise OSError(f"cannot move {name} to {new_name} in {self.uri}")

    def subfolder(self, name: str) -> str:
        """Return the path of a subfolder, creating it if needed."""
        path = self._as_path(self.uri, name)
        self._fs.mkdirs(path)
        return path.toString()

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_path = self._create_subfolder(prefix)
        self._fs.deleteOnExit(temp_path)
        return temp_path.toString()

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        temp_path = self._create_subfolder(prefix)
        try:
            yield temp_path.toString()
        finally:
            self._fs.delete(temp_path, True)

    def _create_subfolder(self, prefix: str):
        return self._as_path(self.subfolder(f"{prefix}-{uuid.uuid4().hex}"))
