"""Paths on any file system that Spark can access: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, with the file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified_path(self) -> str:
        """Return the fully qualified path, including its scheme and host."""
        return self._file_system.makeQualified(self._handle).toString().rstrip("/")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._handle)

    def _as_array_of(self, class_name: str, array):
        """Copy to a Java array of ``class_name``, since Py4J matches arrays only by exact type."""
        jvm = self.spark._jvm
        copy = self.spark.sparkContext._gateway.new_array(
            getattr(jvm, class_name), len(array)
        )
        getattr(jvm, "java.lang.System").arraycopy(array, 0, copy, 0, len(array))
        return copy

    def _paths(self, statuses) -> list[str]:
        """Return the qualified paths of a ``FileStatus`` array, fetched from the JVM in bulk."""
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        string_utils = getattr(jvm, "org.apache.commons.lang3.StringUtils")
        joined = string_utils.joinWith(
            "\0", self._as_array_of("java.lang.Object", paths)
        )
        return sorted(joined.split("\0")) if joined else []

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._handle)
        return [path.rpartition("/")[2] for path in self._paths(statuses)]

    def files(self) -> list[str]:
        """Recursively list qualified file paths, including those that Spark treats as hidden."""
        iterators = getattr(
            self.spark._jvm, "org.apache.hadoop.util.functional.RemoteIterators"
        )
        statuses = iterators.toList(
            self._file_system.listFiles(self._handle, True)
        ).toArray()
        return self._paths(
            self._as_array_of("org.apache.hadoop.fs.FileStatus", statuses)
        )

    def make_folder(self) -> None:
        """Create this directory and its parents if they are missing."""
        self._file_system.mkdirs(self._handle)

    def write_bytes(self, content: bytes) -> None:
        """Create a small file; an existing one is never overwritten."""
        stream = self._file_system.create(self._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file; an existing one is never overwritten."""
        self.write_bytes(text.encode())

    def publish_text(self, text: str) -> None:
        """Create a small file atomically by writing a hidden temporary file and renaming it."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        )
        temp_file.write_text(text)
        temp_file.move_to(self)

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._file_system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this file or directory; an existing target is never overwritten."""
        self._file_system.mkdirs(target._handle.getParent())
        if target.exists() or not self._file_system.rename(
            self._handle, target._handle
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")
