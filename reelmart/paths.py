"""Path utilities for any file system Spark is configured to use: local disk, HDFS or an object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A Hadoop path with the directory and small-file operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, location: object):
        self._spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    @property
    def depth(self) -> int:
        """The number of path components below the file system root."""
        return self._path.depth()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def required(self) -> SharedPath:
        """Return this path, or raise `FileNotFoundError` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{self} does not exist")
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path. An existing target is never overwritten."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, text: str) -> None:
        """Create this file atomically; fail if it already exists."""
        temp_path = SharedPath(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)


class TempFolder(SharedPath):
    """A newly created, randomly named temporary directory. This is the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: object, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
