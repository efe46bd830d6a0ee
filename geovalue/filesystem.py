"""Directory utilities that use the Hadoop FileSystem API to support any storage Spark can read."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under `directory` that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, f"{escape_glob(directory)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


class ManagedFolder:
    """A new directory named `prefix` plus a random suffix. Only managed directories get deleted."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self.path = f"{prefix}-{uuid.uuid4().hex}"
        self._filesystem, self._location = _resolve_path(spark, self.path)
        self._filesystem.mkdirs(self._location)

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)


class TemporaryFolder(ManagedFolder):
    """A new directory under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/geovalue")
        self._filesystem.deleteOnExit(self._location)
