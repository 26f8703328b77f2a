"""File system utilities and atomic output writes for any file system that Spark supports.

Publishing relies on an atomic directory rename, as Spark's own streaming checkpoints do.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystemClient:
    """Hadoop FileSystem wrapper for operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def _system(self, path: str):
        return self._path(path).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._system(path).exists(self._path(path))

    def create(self, path: str) -> None:
        self._system(path).mkdirs(self._path(path))

    def names(self, path: str, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        statuses = self._system(path).globStatus(self._path(path, pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, as Spark resolves it."""
        return (
            self._system(path).makeQualified(self._path(path)).toUri().toASCIIString()
        )

    def depth(self, path: str) -> int:
        """Return the depth of ``path`` relative to the file system root."""
        return self._system(path).makeQualified(self._path(path)).depth()

    def first_file(self, path: str) -> str:
        """Return the name of any data file at or under ``path``, or an empty string if none exists."""
        files = self._system(path).listFiles(self._path(path), True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if not name.startswith((".", "_")):
                return name
        return ""

    def move(self, source: str, target: str) -> None:
        """Rename a directory, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(f"{target} exists already")
        if not self._system(source).rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def stamp(self, path: str, pattern: str) -> None:
        """Set the modification time of all entries matching a glob to the same current timestamp."""
        fs = self._system(path)
        now_ms = time.time_ns() // 10**6
        for status in fs.globStatus(self._path(path, pattern)) or []:
            fs.setTimes(status.getPath(), now_ms, -1)

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Use only on directories the caller wrote in this run."""
        self._system(path).delete(self._path(path), True)


@contextmanager
def publishing(spark: SparkSession, path: str, replace: bool = False) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``path`` if the block succeeds.

    Raises ``FileExistsError`` if ``path`` exists, unless ``replace`` is set. Replaced output is
    never deleted: it is moved to a hidden backup in the same parent directory.
    """
    fs = FileSystemClient(spark)
    if fs.exists(path) and not replace:
        raise FileExistsError(f"{path} exists already")
    parent, name = posixpath.split(path.rstrip("/"))
    run_id = uuid.uuid4().hex
    staging_path = posixpath.join(parent, f".draft-{run_id}", "output")
    yield staging_path
    if replace and fs.exists(path):
        fs.move(path, posixpath.join(parent, f".{name}.before-{run_id}"))
    fs.move(staging_path, path)
    fs.remove(posixpath.dirname(staging_path))
