"""Remove boilerplate lines shared by many documents, such as menus, notices and signatures.

Only 128-bit line hashes are shuffled for counting. The counts are written to a sharded index on
shared storage, where each shard holds fingerprint and count arrays addressed by a minimal perfect
hash. Tasks query the index map-side, so no text is shuffled or joined and nothing is broadcast.

Texts are split on line feeds. A line's key is the line with leading and trailing ASCII whitespace
stripped and A-Z lowercased.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, pmod, when

from geovalue.filesystem import qualify_path
from geovalue.llm.arrays import (
    to_struct_array,
    sizes_to_offsets,
    to_byte_strings,
    changes,
    segment_sums,
)
from geovalue.llm.files import (
    commit_manifest,
    create_file,
    open_file,
    read_manifest,
    require_empty_folder,
)
from geovalue.llm.frames import iter_row_slices, make_text_udf, with_struct_fields
from geovalue.llm.perfect_hash import CountTable, build_table
from geovalue.scratch import materialize, scratch_path

KEYS_PER_SHARD = 1_000_000
CACHE_BYTES = 256 << 20
_SLICE_BYTES = 8 << 20


def _hash_keys(keys: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<u8").reshape(
        -1, 2
    )


def _shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shard-{shard_id:06d}.counts"


@dataclass(frozen=True)
class LineIndex:
    """A stored index of document counts for line keys in at least `min_documents` documents."""

    folder: str
    shard_count: int
    min_documents: int


def load_line_index(spark: SparkSession, folder: str) -> LineIndex:
    """Load an index written by an earlier job so it can be applied to other documents."""
    row = read_manifest(spark, folder).first()
    return LineIndex(qualify_path(spark, folder), row.shard_count, row.min_documents)


class _LineIndexReader:
    """Per-task index reader that loads shards lazily and caches up to `cache_bytes` of them."""

    def __init__(self, index: LineIndex, cache_bytes: int) -> None:
        self._index = index
        self._room = cache_bytes
        self._tables: dict[int, CountTable] = {}

    def _table(self, shard_id: int) -> CountTable:
        if shard_id in self._tables:
            return self._tables[shard_id]
        with open_file(_shard_path(self._index.folder, shard_id)) as file:
            table = CountTable(file.read_buffer())
        # Never evict: every batch scans the shards in the same order, so the cache would thrash.
        if table.size <= self._room:
            self._room -= table.size
            self._tables[shard_id] = table
        return table

    def counts(self, keys: np.ndarray) -> np.ndarray:
        shard_ids = keys[:, 0].view(np.int64) % self._index.shard_count
        order = np.argsort(shard_ids)
        counts = np.zeros(len(keys), np.int64)
        for key_indices in np.split(order, np.flatnonzero(changes(shard_ids[order])))[
            1:
        ]:
            counts[key_indices] = self._table(int(shard_ids[key_indices[0]])).counts(
                keys[key_indices]
            )
        return counts


def count_lines(
    docs: DataFrame, text_column: str = "text", min_length: int = 1
) -> DataFrame:
    """Count the documents containing each line key of at least `min_length` code points.

    Returns the key's hash (`high`, `low`) and `n_documents`. Every row is treated as a document,
    so duplicate rows are counted separately.
    """

    def hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches, _SLICE_BYTES):
            hashes = _hash_keys(
                key
                for text in to_byte_strings(batch["text"])
                for key in set(map(bytes.strip, text.lower().split(b"\n")))
                if len(key) >= 4 * min_length
                or len(key.decode(errors="replace")) >= min_length
            ).view(np.int64)
            yield pa.record_batch({"high": hashes[:, 0], "low": hashes[:, 1]})

    texts = docs.select(coalesce(text_column, lit("")).alias("text"))
    hashes = texts.mapInArrow(hash_lines, "high bigint, low bigint")
    return hashes.groupBy("high", "low").agg(count("*").alias("n_documents"))


def build_line_index(
    docs: DataFrame,
    folder: str,
    min_documents: int = 2,
    min_length: int = 1,
    text_column: str = "text",
    keys_per_shard: int = KEYS_PER_SHARD,
) -> LineIndex:
    """Count lines across all documents and write the index to `folder`, which must be empty or new.

    Keys in fewer than `min_documents` documents are omitted, since lookups treat them as unseen.
    The shard count scales with the key count, so each shard has at most about `keys_per_shard` keys.
    """
    spark = docs.sparkSession
    folder = require_empty_folder(spark, folder)
    line_counts = count_lines(docs, text_column, min_length)
    line_counts = materialize(line_counts.filter(col("n_documents") >= min_documents))
    shard_count = line_counts.count() // keys_per_shard + 1

    def build_shard(shard: pa.Table, keys: pa.Table) -> pa.Table:
        hashes = np.column_stack([keys["high"].to_numpy(), keys["low"].to_numpy()])
        data = build_table(hashes.view(np.uint64), keys["n_documents"].to_numpy())
        with create_file(_shard_path(folder, shard["shard"][0].as_py())) as file:
            file.write(data)
        return pa.table(
            {"shard": shard["shard"], "n_keys": [len(keys)], "n_bytes": [len(data)]}
        )

    keys_by_shard = line_counts.withColumn(
        "shard", pmod("high", lit(shard_count))
    ).groupBy("shard")
    shards = spark.range(shard_count, numPartitions=1).toDF("shard").groupBy("shard")
    manifest = shards.cogroup(keys_by_shard).applyInArrow(
        build_shard, "shard long, n_keys long, n_bytes long"
    )
    metadata = {"shard_count": lit(shard_count), "min_documents": lit(min_documents)}
    commit_manifest(manifest.withColumns(metadata), folder)
    return LineIndex(folder, shard_count, min_documents)


def remove_indexed_lines(
    text: Column | str,
    index: LineIndex,
    min_documents: int,
    cache_bytes: int = CACHE_BYTES,
) -> Column:
    """Remove lines whose document count in the index is at least `min_documents`.

    Returns a struct of `kept_text` (the remaining lines joined by line feeds), `n_lines` and
    `n_dropped`. Null or empty text counts as one empty line, and its `kept_text` is ''.
    """
    if min_documents < max(index.min_documents, 1):
        raise ValueError(
            f"The index lacks the lines of under {index.min_documents} documents."
        )

    def make_line_filter():
        reader = _LineIndexReader(index, cache_bytes)

        def drop_lines(texts: pa.Array) -> pa.Array:
            doc_lines = [text.split(b"\n") for text in to_byte_strings(texts)]
            offsets = sizes_to_offsets([len(lines) for lines in doc_lines])
            keys = _hash_keys(
                line.strip().lower() for lines in doc_lines for line in lines
            )
            keep_mask = reader.counts(keys) < min_documents
            keep_flags = iter(keep_mask.tolist())
            filtered_texts = [
                b"\n".join(compress(lines, keep_flags)) for lines in doc_lines
            ]
            return to_struct_array(
                kept_text=pa.array(filtered_texts, pa.binary()).view(pa.string()),
                n_lines=np.diff(offsets),
                n_dropped=segment_sums(~keep_mask, offsets),
            )

        return drop_lines

    return_type = "kept_text string, n_lines bigint, n_dropped bigint"
    return make_text_udf(make_line_filter, return_type, _SLICE_BYTES)(text)


def with_deduplicated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    text_column: str = "text",
) -> DataFrame:
    """Add the `remove_indexed_lines` fields as columns, using an index built from `docs`."""
    folder = scratch_path(docs.sparkSession)
    index = build_line_index(docs, folder, min_documents, min_length, text_column)
    return with_struct_fields(
        docs, remove_indexed_lines(text_column, index, min_documents)
    )


def strip_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    text_column: str = "text",
) -> DataFrame:
    """Remove common lines from the text column without adding any columns.

    Documents left blank by the removal are dropped. Null text stays null.
    """
    folder = scratch_path(docs.sparkSession)
    index = build_line_index(docs, folder, min_documents, min_length, text_column)
    temp_column = f"_{uuid.uuid4().hex}"
    result = col(temp_column)
    text = col(text_column)
    return (
        docs.withColumn(temp_column, remove_indexed_lines(text, index, min_documents))
        .filter((result.n_dropped == 0) | result.kept_text.rlike(r"\S"))
        .withColumn(text_column, when(text.isNotNull(), result.kept_text))
        .drop(temp_column)
    )
