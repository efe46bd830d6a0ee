"""Read and write a tokenized corpus as compressed binary files, sorted by ascending document id.

Each file contains a magic number, range-coded blocks and an index. Token ids are concatenated
across documents and split into fixed-length blocks. The index consists of two Arrow IPC streams,
listing the documents and the blocks; the trailer stores their sizes and CRC-32. A manifest records
each file's position in the corpus.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from geovalue.filesystem import qualify_path
from geovalue.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    from_utf8_buffer,
    list_offsets,
    slices_by_size,
)
from geovalue.llm.files import (
    commit_manifest,
    create_file,
    open_file,
    read_manifest,
    require_empty_folder,
)
from geovalue.llm.frames import select_id_and_text, iter_row_slices
from geovalue.llm.range_coder import CorruptBlockError, decode_blocks, encode_blocks
from geovalue.llm.text_encoder import build_text_encoder
from geovalue.session import session_setting

BLOCK_IDS = 4096
TEXT_BYTES_PER_FILE = 256 << 20
_BLOCKS_PER_BATCH = 2048
_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
_ROW_OVERHEAD_BYTES = 64
_MAGIC = b"TOKCM\x00\x00\x01"
_TRAILER, _TRAILER_BYTES = "<QQI", 20


def _rechunk(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Yield the values of `arrays` in chunks of `size`; the last chunk may be shorter."""
    buffer, count = [], 0
    for array in arrays:
        while count + len(array) >= size:
            chunk = np.concatenate([*buffer, array[: size - count]])
            array = array[size - count :]
            buffer, count = [], 0
            yield chunk
        buffer.append(array)
        count += len(array)
    if count:
        yield np.concatenate(buffer)


def _serialise_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def write_token_file(
    file: pa.NativeFile,
    documents: Iterable[tuple[pa.Array, pa.ListArray]],
    block_ids: int,
) -> pa.Table:
    """Write batches of (document ids, token ids) to `file` and return the document index."""
    doc_tables, block_sizes = [], []

    def iter_token_ids() -> Iterator[np.ndarray]:
        for doc_ids, ids in documents:
            doc_tables.append(
                pa.table({"doc_id": doc_ids, "n_tokens": np.diff(list_offsets(ids))})
            )
            values = ids.flatten().to_numpy()
            yield values.astype(np.min_scalar_type(values.max()))

    file.write(_MAGIC)
    for ids in _rechunk(iter_token_ids(), block_ids * _BLOCKS_PER_BATCH):
        blocks = np.split(ids, range(block_ids, len(ids), block_ids))
        for block, encoded in zip(blocks, encode_blocks(blocks)):
            block_sizes.append({"n_tokens": len(block), "n_bytes": file.write(encoded)})
    doc_index = pa.concat_tables(doc_tables).combine_chunks()
    index_parts = _serialise_table(doc_index), _serialise_table(
        pa.Table.from_pylist(block_sizes)
    )
    file.write(b"".join(index_parts))
    file.write(
        struct.pack(_TRAILER, *map(len, index_parts), zlib.crc32(b"".join(index_parts)))
    )
    return doc_index


class TokenFile:
    """Random-access token file reader. Corruption raises `CorruptBlockError`, never wrong ids."""

    def __init__(self, file: pa.NativeFile) -> None:
        index_end = file.size() - _TRAILER_BYTES
        if index_end < len(_MAGIC) or file.read_at(len(_MAGIC), 0) != _MAGIC:
            raise CorruptBlockError("This is not a token file.")
        doc_index_size, block_index_size, checksum = struct.unpack(
            _TRAILER, file.read_at(_TRAILER_BYTES, index_end)
        )
        index = (
            file.read_at(
                doc_index_size + block_index_size,
                index_end - doc_index_size - block_index_size,
            )
            if doc_index_size + block_index_size < index_end
            else b""
        )
        if not index or zlib.crc32(index) != checksum:
            raise CorruptBlockError("The index does not match its checksum.")
        self.documents = pa.ipc.open_stream(index[:doc_index_size]).read_next_batch()
        blocks = pa.ipc.open_stream(index[doc_index_size:]).read_next_batch()
        self._file = file
        self._id_bounds = sizes_to_offsets(blocks["n_tokens"].to_numpy())
        self._byte_bounds = sizes_to_offsets(blocks["n_bytes"].to_numpy()) + len(_MAGIC)
        self.block_ids = int(self._id_bounds[1])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in [`start`, `stop`), reading only the blocks that contain them."""
        first_block = np.searchsorted(self._id_bounds, start, "right") - 1
        offsets = self._byte_bounds[
            first_block : np.searchsorted(self._id_bounds, stop) + 1
        ].tolist()
        blocks = [
            self._file.read_at(high - low, low)
            for low, high in zip(offsets, offsets[1:])
        ]
        block_start = self._id_bounds[first_block]
        return np.concatenate(decode_blocks(blocks))[
            start - block_start : stop - block_start
        ]


def write_token_files(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    folder: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_ids: int = BLOCK_IDS,
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
) -> DataFrame:
    """Tokenize each row, append `end_id`, and write the token ids to `folder`, which must be empty.

    A null or empty text is encoded as just `end_id`. Null document ids sort first, and ties are
    broken by text. Returns the manifest, with columns `file`, `n_documents` and `n_tokens`.
    """
    spark = docs.sparkSession
    folder = require_empty_folder(spark, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = iter_row_slices(batches)
        if (first_slice := next(slices, None)) is None:
            return
        encode = build_text_encoder(tokenizer_json)

        def encode_with_end_id(batch: pa.RecordBatch) -> tuple[pa.Array, pa.ListArray]:
            ids = encode(batch["text"])
            offsets = list_offsets(ids)
            values = np.insert(ids.flatten().to_numpy(), offsets[1:], end_id)
            # Copy the document ids so the batch and its texts can be freed.
            doc_ids = batch["doc_id"].take(np.arange(len(batch)))
            return doc_ids, to_list_array(values, offsets + np.arange(len(offsets)))

        filename = f"part-{TaskContext.get().partitionId():08d}.tokens"
        slices = chain([first_slice], slices)
        first_slice = None
        with create_file(f"{folder}/{filename}") as file:
            token_counts = write_token_file(
                file, map(encode_with_end_id, slices), block_ids
            )["n_tokens"].to_numpy()
        entry = {
            "file": filename,
            "n_documents": len(token_counts),
            "n_tokens": token_counts.sum(),
        }
        yield pa.RecordBatch.from_pylist([entry])

    docs = select_id_and_text(docs, id_column, text_column)
    total_bytes = (
        docs.selectExpr(f"sum(octet_length(text) + {_ROW_OVERHEAD_BYTES}L)").first()[0]
        or 0
    )
    file_count = max(
        math.ceil(total_bytes / text_bytes_per_file),
        spark.sparkContext.defaultParallelism,
    )
    sorted_docs = docs.repartitionByRange(file_count, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    manifest = sorted_docs.mapInArrow(
        write_partition, "file string, n_documents bigint, n_tokens bigint"
    )
    with session_setting(spark, *_ARROW_BATCH_CONF):
        return commit_manifest(manifest, folder)


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (corpus token offset), `n_tokens` and `ids`.

    `ids` is an array or, if `packed`, little-endian uint32 bytes. Each file is read by one task.
    """
    folder = qualify_path(spark, folder)
    manifest = read_manifest(spark, folder)

    def read_documents(
        token_file: TokenFile, file_offset: int
    ) -> Iterator[pa.RecordBatch]:
        token_counts = token_file.documents["n_tokens"].to_numpy()
        doc_offsets = sizes_to_offsets(token_counts)
        for rows in slices_by_size(
            token_counts, token_file.block_ids * _BLOCKS_PER_BATCH
        ):
            offsets = doc_offsets[rows.start : rows.stop + 1]
            values = token_file.read(offsets[0], offsets[-1])
            if packed:
                ids = from_utf8_buffer(
                    values.view(np.uint8), 4 * (offsets - offsets[0]), pa.binary()
                )
            else:
                ids = to_list_array(values.view(np.int32), offsets - offsets[0])
            columns = {
                "start": file_offset + offsets[:-1],
                "n_tokens": token_counts[rows],
                "ids": ids,
            }
            table = pa.table(
                {"doc_id": token_file.documents["doc_id"][rows], **columns}
            )
            yield from table.to_batches(max_chunksize=500)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['file']}") as file:
                yield from read_documents(TokenFile(file), entry["origin"])

    # The unpartitioned window is cheap: it runs over one row per file, not per document.
    file_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    entries = manifest.select("file", file_offset.alias("origin")).repartition(
        max(manifest.count(), 1)
    )
    ids_type = "binary" if packed else "array<int>"
    return entries.mapInArrow(
        read_partition, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    )
