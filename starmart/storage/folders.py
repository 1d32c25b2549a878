"""Lightweight metadata operations on any file system that Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Folder:
    """A folder on a local disk, HDFS or an object store. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._location.getName()

    @property
    def uri(self) -> str:
        """The path as a percent-encoded URI."""
        return self._location.toUri().toString()

    def create(self) -> Folder:
        self._files.mkdirs(self._location)
        return self

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        if not self._files.exists(self._location):
            return []
        entries = self._files.listStatus(self._location)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def partitions(self, column: str) -> dict[str, str]:
        """Map each partition value of ``column`` in this folder to its path."""
        prefix = f"{column}="
        names = [name for name in self.subfolders() if name.startswith(prefix)]
        return {name.removeprefix(prefix): f"{self.path}/{name}" for name in names}

    def holds(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._location, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        self.write_new_bytes(name, text.encode())

    def write_new_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically, failing if it already exists."""
        target = self._new_path(self._location, name)
        temp_path = self._new_path(self._location, f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name}")

    def move_to(self, target: Folder) -> None:
        if self._files.exists(target._location):
            raise FileExistsError(target.path)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}")


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder. This is the only kind of folder that is ever deleted."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}_{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the folder now instead of on application exit."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)
