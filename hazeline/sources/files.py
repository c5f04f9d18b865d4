"""Basic file operations on any file system that Spark is configured for."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List the sorted names in ``folder``, skipping those Spark treats as hidden. Return ``[]`` if it is missing."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_json(self, path: str) -> dict:
        return json.loads(self.read_text(path))

    def create_json(self, path: str, content: dict) -> None:
        """Create a JSON file atomically. Raise ``FileExistsError`` if it already exists."""
        staging_path = f"{path.rpartition('/')[0]}/_{uuid4().hex}"
        self.write_text(staging_path, json.dumps(content))
        self.reveal(staging_path, path)
        self._made.add(path)

    def reveal(self, staging_path: str, path: str) -> None:
        """Rename a fully written staging file or directory to its final ``path``, which must not exist yet."""
        if self.exists(path) or not self._fs.rename(
            self._path(staging_path), self._path(path)
        ):
            raise FileExistsError(f"another writer created {path} first")

    def new_folder(self, parent: str, prefix: str) -> str:
        """Return a unique path under ``parent`` and track it for cleanup."""
        path = f"{parent}/{prefix}-{uuid4().hex}"
        self._made.add(path)
        return path

    def new_temporary_folder(self, parent: str) -> str:
        """Create a temporary directory that is deleted when the application exits."""
        path = self.new_folder(parent, "stage")
        self._fs.mkdirs(self._path(path))
        self._fs.deleteOnExit(self._path(path))
        return path

    def release(self, path: str) -> None:
        """Delete ``path`` only if this instance created it or its parent directory."""
        if path in self._made or path.rpartition("/")[0] in self._made:
            self._made.discard(path)
            self._fs.delete(self._path(path), True)
