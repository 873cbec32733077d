"""Hadoop file system operations that Spark's readers and writers don't provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's credentials and configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._uri = spark._jvm.java.net.URI
        self._settings = spark._jsc.hadoopConfiguration()
        self._hadoop = self._path(root).getFileSystem(self._settings)

    def absolute(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, which may be on another file system."""
        hadoop_path = self._path(path)
        return (
            hadoop_path.getFileSystem(self._settings)
            .makeQualified(hadoop_path)
            .toString()
        )

    def enclosing(self, uri: str) -> Iterator[str]:
        """Yield the path of an encoded ``uri`` and all its ancestors, in the same format as :meth:`absolute`."""
        path = self._path(self._uri(uri))
        while path is not None:
            yield path.toString()
            path = path.getParent()

    def names_in(self, directory: str) -> list[str]:
        return [
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(directory))
        ]

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under ``directory``."""
        return self._hadoop.getContentSummary(self._path(directory)).getLength()

    def _make_unique_folder(self, parent_dir: str) -> str:
        path = f"{parent_dir.rstrip('/')}/figuremill-{uuid.uuid4().hex}"
        self.make_folder(path)
        return path

    def make_session_folder(self, parent_dir: str) -> str:
        """Create a unique directory under ``parent_dir`` that is deleted when the application exits."""
        path = self._make_unique_folder(parent_dir)
        self._hadoop.deleteOnExit(self._path(path))
        return path

    @contextmanager
    def temporary_folder(self, parent_dir: str) -> Iterator[str]:
        """Create a unique directory under ``parent_dir`` that is deleted when the context exits."""
        path = self._make_unique_folder(parent_dir)
        try:
            yield path
        finally:
            self._hadoop.delete(self._path(path), True)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, raising ``FileExistsError`` if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
