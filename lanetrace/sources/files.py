"""Small-file I/O for manifests, weights and reports on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def get_hadoop_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its file system scheme."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def read(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


class VersionLog:
    """An append-only log of versions numbered consecutively from 1. The latest one is current."""

    def __init__(self, spark: SparkSession, folder: str, extension: str):
        self._spark = spark
        self._folder = folder
        self._ending = extension
        self._known = 0

    def path(self, version: int) -> str:
        """Return the file path for ``version``."""
        return f"{self._folder}/{version:010d}.{self._ending}"

    def count(self) -> int:
        """Count versions by galloping search from the last known one, avoiding a folder listing."""
        step = 1
        while step:
            if exists(self._spark, self.path(self._known + step)):
                self._known, step = self._known + step, 2 * step
            else:
                step //= 2
        return self._known

    def newest(self) -> tuple[int, bytes | None]:
        """Return the latest version number and its content, or ``(0, None)`` if the log is empty."""
        version = self.count()
        return version, read(self._spark, self.path(version)) if version else None

    def add(self, version: int, content: bytes) -> None:
        """Commit ``version``, failing if another writer has already committed it."""
        create_file_atomically(self._spark, self.path(version), content)
