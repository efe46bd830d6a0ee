"""Tests for the corpus queries and pipeline, using the sample tables plus edge-case rows."""

from __future__ import annotations

import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from geovalue.llm import queries
from geovalue.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id

TABLES = ("documents", "labels", "benchmark", "pages")


def write_tables(
    output_dir: Path, source_dir: str, keep_rows: bool, **extra_rows: list[dict]
) -> str:
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = [*(table.to_pylist() if keep_rows else []), *extra_rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(sample_dir, tmp_path_factory) -> str:
    edge_cases = list(
        enumerate(EDGE_CASE_TEXTS * 2 + ["Sign up\nfor more"] * 10, start=10_000)
    )
    documents = [{"doc_id": doc_id, "text": text} for doc_id, text in edge_cases]
    pages = [{"page_id": page_id, "html": text} for page_id, text in edge_cases]
    output_dir = tmp_path_factory.mktemp("corpus")
    return write_tables(output_dir, sample_dir, True, documents=documents, pages=pages)


def read_texts(data_dir: str) -> dict[int, str]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def test_document_shards(spark, data_dir):
    rows = index_by_id(queries.document_shards(spark, data_dir))
    for doc_id, text in read_texts(data_dir).items():
        row, data = rows[doc_id], text.encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(data) + 1,
            zlib.crc32(data),
            "key",
        )
        assert row.grown_shard in (row.shard, 16)
    assert {row.shard for row in rows.values()} == set(range(16))


def test_toxicity_is_accurate_on_held_out_labels(spark, sample_dir, tmp_path):
    source_dir = str(Path(sample_dir).with_name("sf0.01"))
    labels = pq.read_table(f"{source_dir}/labels.parquet").to_pylist()
    held_out = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row in held_out else row for row in labels
    ]
    input_dir = write_tables(tmp_path, source_dir, True)
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    rows = index_by_id(queries.toxicity_scores(spark, input_dir))
    assert all(rows[row["doc_id"]].held_out == (row in held_out) for row in labels)
    for label, min_recall in (0, 0.95), (1, 0.6):
        doc_ids = (row["doc_id"] for row in held_out if row["toxic"] == label)
        is_correct = [rows[doc_id].predicted == label for doc_id in doc_ids]
        assert np.mean(is_correct) >= min_recall


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(tmp_path, sample_dir, False)).collect()
        == []
    )
