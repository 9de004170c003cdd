"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory, identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def new_child(self, prefix: str) -> Location:
        """Return a uniquely named location in this directory."""
        return self / f"{prefix}-{uuid4().hex}"

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_as(self, target: Location) -> None:
        """Publish a fully written file or directory by renaming it to ``target``. Never overwrites."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"Cannot publish {self} as {target}")


class ScratchFolder(Location):
    """A uniquely named temporary directory, created on construction and deleted by application exit at the latest."""

    def __init__(self, parent: Location) -> None:
        super().__init__(parent.spark, parent.new_child("ledgercast-scratch").path)
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
