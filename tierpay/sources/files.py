"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to the session. It need not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def name(self) -> str:
        return self._location.getName()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def holds(self, name: str) -> bool:
        return self._file_system.exists(self._entry(name))

    def subfolders(self) -> list[Folder]:
        paths = [status.getPath() for status in self._listing() if status.isDirectory()]
        return [Folder(self._spark, path.toString()) for path in paths]

    def notes(self) -> list[str]:
        """List the names of the files in this folder, non-recursively."""
        return [
            status.getPath().getName() for status in self._listing() if status.isFile()
        ]

    def matching_folders(self, pattern: str) -> list[str]:
        """Return the paths of subfolders that match a glob such as ``a=*/b=*``."""
        statuses = self._file_system.globStatus(self._entry(pattern)) or []
        return [
            status.getPath().toString() for status in statuses if status.isDirectory()
        ]

    def write_note(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f".{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._file_system.rename(
            temp_path, self._entry(name)
        ):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(f"{self.path} already holds {name}")

    def read_note(self, name: str) -> str:
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _listing(self) -> list:
        try:
            return list(self._file_system.listStatus(self._location))
        except Py4JJavaError:
            # Checking existence up front would race with the folder's owner deleting it.
            if self.exists():
                raise
            return []

    def _entry(self, name: str):
        return self._location.suffix(f"/{name}")


class OwnedFolder(Folder):
    """A uniquely named folder created on construction. Only owned folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._location)
        self._notes: list[str] = []

    def write_note(self, name: str, text: str) -> None:
        super().write_note(name, text)
        self._notes.append(name)

    def discard(self) -> None:
        """Delete the metadata files, newest first so none is left stale, and then the folder."""
        for name in reversed(self._notes):
            self._file_system.delete(self._entry(name), False)
        self._file_system.delete(self._location, True)
