"""Read and write binary files on shared storage from Spark tasks, using Arrow file systems.

Each task attempt writes to its own hidden temporary file and renames it on completion. A lost
executor therefore leaves no partial output file, and task retries are idempotent.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from geovalue.filesystem import escape_glob, glob_paths, qualify_path

_MANIFEST_DIR = "manifest"
_FILE_SCHEME_PATTERN = re.compile(r"^file:(//)?")


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    if _FILE_SCHEME_PATTERN.match(path):
        return fs.LocalFileSystem(use_mmap=True), _FILE_SCHEME_PATTERN.sub("", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access. Files on mounted storage are memory-mapped, not copied."""
    filesystem, resolved_path = _resolve_path(path)
    return filesystem.open_input_file(resolved_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    filesystem, resolved_path = _resolve_path(path)
    folder = posixpath.dirname(resolved_path)
    temp_path = f"{folder}/.attempt-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, resolved_path)


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Check that an output folder is empty or absent, and return its fully qualified path."""
    if glob_paths(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty.")
    return qualify_path(spark, folder)


def commit_manifest(manifest: DataFrame, folder: str) -> DataFrame:
    """Run the tasks that write the folder's files, and save their output rows as its manifest.

    The manifest marks the folder as complete.
    """
    manifest.write.parquet(f"{folder}/{_MANIFEST_DIR}")
    return read_manifest(manifest.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(folder)}/{_MANIFEST_DIR}")
