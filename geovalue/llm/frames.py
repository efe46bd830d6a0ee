"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from geovalue.llm.arrays import slices_by_size
from geovalue.operators.skew import broadcast_if_few
from geovalue.scratch import materialize

# Processing a text slice needs dozens of times its size in memory, and is fastest within CPU cache.
SLICE_BYTES = 1 << 19


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)


def _release_unused_memory() -> None:
    """Return freed memory to the OS so that reused Python workers do not stay at peak usage."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        malloc_trim(0)


def iter_row_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about `slice_bytes` bytes in the `text` column."""
    for batch in batches:
        for row_slice in _slice_by_bytes(batch["text"], slice_bytes):
            yield batch[row_slice]


def make_text_udf(
    batch_fn_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls `batch_fn_factory` once per task to build its batch function.

    The batch function receives about `slice_bytes` bytes of text per call, with nulls as ''.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = batch_fn_factory()
        for texts in batches:
            for row_slice in _slice_by_bytes(texts, slice_bytes):
                yield batch_fn(texts[row_slice].fill_null(""))
        del batch_fn
        _release_unused_memory()

    # Mark the UDF nondeterministic, or the optimiser would copy it into every filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing any existing columns of the same name."""
    temp_column = f"_{uuid.uuid4().hex}"
    df = df.withColumn(temp_column, struct)
    return (
        df.drop(*df.schema[temp_column].dataType.names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions. Null text becomes ''."""
    return docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        coalesce(text_column, lit("")).alias("text"),
    )


def deduplicate_by_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return one (`doc_id`, `text`) row per non-null id, keeping the lexicographic maximum text."""
    docs = select_id_and_text(docs, id_column, text_column).filter("doc_id IS NOT NULL")
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    return materialize(docs.groupBy("doc_id").agg(F.max("text").alias("text")))


def filter_by_ids(
    df: DataFrame, id_column: str, ids: DataFrame, listed: bool
) -> DataFrame:
    """Keep rows whose id is in `ids` (semi join), or not in it if `listed` is false (anti join).

    `ids` must be a materialised DataFrame with a single column.
    """
    join_key = f"_{uuid.uuid4().hex}"
    join_type = "left_semi" if listed else "left_anti"
    return df.join(
        broadcast_if_few(ids.toDF(join_key)), col(id_column) == col(join_key), join_type
    )
