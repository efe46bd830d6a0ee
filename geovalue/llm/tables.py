"""Readers for corpus tables and tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table from `<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Read a vocabulary file from `folder`, defaulting to the TOKENIZER_DIR environment variable.

    The contents are serialized with the tasks, so executors do not need a copy of the file.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(folder, name).read_bytes()
