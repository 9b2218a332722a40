"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


class ManagedFolder:
    """A folder that can be deleted only if this run created it. A pre-existing folder is never deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self._file_system, self._location = _resolve_hadoop_path(spark, path)
        self._is_own = not self._file_system.exists(
            self._location
        ) and self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Recursively delete the folder if this instance created it."""
        if self._is_own:
            self._file_system.delete(self._location, True)


def create_temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder that is deleted when the ``with`` block exits."""
    folder = create_temporary_folder(spark, prefix)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
