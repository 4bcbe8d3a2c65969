"""Folder operations on any Hadoop-compatible file system: local disk, HDFS or an object store."""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.sql import SparkSession

from rostermart.errors import LoadError


class Folder:
    """A Hadoop path wrapper with the metadata operations that loads need. It never handles row data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def absolute(self) -> Folder:
        """Return this folder with a fully qualified URI, so Spark's catalog resolves the same location."""
        return Folder(self.spark, self._files.makeQualified(self._location).toString())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def read_text(self, name: str) -> str:
        """Read a small file in this folder as text."""
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a small file. The file must not already exist."""
        temp_file = self / f".{name}.{uuid4().hex}"
        stream = self._files.create(temp_file._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: Folder) -> None:
        """Rename this path to `target`, which must not already exist."""
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise FileExistsError(target.path)


class OwnedFolder(Folder):
    """A new, uniquely named folder owned by this run. Only owned folders can be deleted."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = prefix + uuid4().hex
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._location, True)


class MetadataLog:
    """An append-only log of numbered JSON records in a folder. `latest` holds the current state."""

    def __init__(self, folder: Folder):
        self._folder = folder
        names = [name for name in folder.names() if not name.startswith(".")]
        self.number = int(names[-1].removesuffix(".json")) if names else 0
        self.latest: dict = json.loads(folder.read_text(names[-1])) if names else {}

    def catch_up(self) -> None:
        """Read any new records appended by other writers."""
        while (self._folder / self._next_name).exists():
            self.number, self.latest = self.number + 1, json.loads(
                self._folder.read_text(self._next_name)
            )

    def add(self, record: dict) -> None:
        """Append a record. Raise `LoadError` if another writer has appended one since the last read."""
        try:
            self._folder.publish(self._next_name, json.dumps(record).encode())
        except FileExistsError as exc:
            raise LoadError(
                f"{self._folder.path} was changed by another writer"
            ) from exc
        self.number, self.latest = self.number + 1, record

    @property
    def _next_name(self) -> str:
        return f"{self.number + 1:012d}.json"
