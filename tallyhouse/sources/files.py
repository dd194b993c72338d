"""Small-file operations on any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FolderFileSystem:
    """Hadoop FileSystem wrapper that resolves paths relative to ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.folder = base_dir
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._new_path(base_dir).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(name))

    def read_text(self, name: str) -> str:
        """Read the full contents of a small UTF-8 file."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Never overwrites an existing file."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self.folder}/{name} was created by another writer")

    def remove_folder(self, name: str) -> None:
        """Recursively delete a scratch directory created by this run, if it exists."""
        self._system.delete(self._path(name), True)

    def _path(self, name: str) -> JavaObject:
        return self._new_path(f"{self.folder}/{name}")
