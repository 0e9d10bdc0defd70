"""File system utilities for Hadoop-compatible storage."""

from __future__ import annotations

import re
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder path in the format used by Spark's readers and writers."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def child(self, label: str) -> Location:
        """Return a direct child for an untrusted label, escaped to prevent path traversal and hidden names."""
        return self / re.sub(
            r"^_|[^A-Za-z0-9_-]", lambda match: f"~{ord(match[0]):x}~", label or " "
        )

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, for non-Spark readers."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    @property
    def parent(self) -> Location:
        return Location(self.spark, self._hadoop_path.getParent().toString())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def children(self) -> list[str]:
        """Return sorted child names, excluding those Spark treats as hidden. Empty if the folder does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM to avoid several Py4J calls per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._hadoop_path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_in_bytes(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def create_file(self, content: str | bytes) -> None:
        """Create a small file, failing if the path already exists."""
        with closing(self._file_system.create(self._hadoop_path, False)) as stream:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def make_temporary_folder(self, prefix: str) -> Location:
        """Create a randomly named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid4().hex}"
        folder.make_folder()
        self._file_system.deleteOnExit(folder._hadoop_path)
        return folder

    def rename_to(self, target: Location) -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this path recursively. Use only for data that the caller wrote during the current run."""
        self._file_system.delete(self._hadoop_path, True)

    def set_modified(self, epoch_seconds: int) -> None:
        """Set the modification time. Raise ``OSError`` if the update is ignored, as it is by some object stores."""
        self._file_system.setTimes(self._hadoop_path, epoch_seconds * 1000, -1)
        if (
            self._file_system.getFileStatus(self._hadoop_path).getModificationTime()
            != epoch_seconds * 1000
        ):
            raise OSError(f"the store of {self.path} does not keep modification times")

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self) -> Any:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
