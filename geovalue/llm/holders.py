"""Compute each shingle's document frequency and the lowest id of a document containing it.

Texts are partitioned into blocks, and shingles into the same number of buckets. Each block
pre-aggregates its shingles and shuffles one list per bucket, so frequent shingles cause no skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from geovalue.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    changes,
    list_offsets,
    offsets_to_segment_ids,
)
from geovalue.llm.frames import iter_row_slices
from geovalue.llm.words import shingle_sets
from geovalue.operators.skew import task_groups

_LIST_COLUMNS = ("signatures", "holders", "earliest")
_LIST_SCHEMA = ", ".join(f"{name} array<bigint>" for name in _LIST_COLUMNS)


def _flatten_lists(table: pa.Table) -> Iterator[np.ndarray]:
    return (pc.list_flatten(table[name]).to_numpy() for name in _LIST_COLUMNS)


def _pack_by_key(key_column: str, keys: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """Pack the columns into lists, with one row per run of consecutive equal keys."""
    run_starts = np.flatnonzero(changes(keys))
    list_arrays = (
        to_list_array(column, np.append(run_starts, len(keys))) for column in columns
    )
    return pa.table(
        {
            key_column: keys[run_starts].astype(np.int64),
            **dict(zip(_LIST_COLUMNS, list_arrays)),
        }
    )


def _totals(
    signatures: np.ndarray, doc_counts: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Aggregate by signature. Return each entry's dense rank, then the `_LIST_COLUMNS` arrays."""
    order = np.argsort(signatures)
    is_run_start = changes(signatures[order])
    ranks = np.empty_like(order)
    ranks[order], run_starts = np.cumsum(is_run_start) - 1, np.flatnonzero(is_run_start)
    min_doc_ids = np.minimum.reduceat(doc_ids[order], run_starts)
    return (
        ranks,
        signatures[order[run_starts]],
        np.add.reduceat(doc_counts[order], run_starts),
        min_doc_ids,
    )


def find_shared_shingles(texts: DataFrame, block_count: int, width: int) -> DataFrame:
    """List each `block`'s shingles that occur in multiple texts. See `ShingleFrequencies`."""

    def aggregate_block(block: pa.Table) -> pa.Table:
        slices = iter_row_slices(block.to_batches())
        sets = [shingle_sets(pc.ascii_lower(batch["text"]), width) for batch in slices]
        signatures = np.concatenate([hashes for hashes, _ in sets]).view(np.int64)
        doc_indices = offsets_to_segment_ids(
            sizes_to_offsets(np.concatenate([np.diff(offsets) for _, offsets in sets]))
        )
        _, *aggregates = _totals(
            signatures,
            np.ones_like(doc_indices),
            block["doc_id"].to_numpy()[doc_indices],
        )
        bucket_ids = aggregates[0] % block_count
        # Sort by document id within each bucket so the ids compress well in the shuffle.
        order = np.lexsort((aggregates[2], bucket_ids))
        packed = _pack_by_key(
            "bucket", bucket_ids[order], *(column[order] for column in aggregates)
        )
        return packed.append_column("block", pa.repeat(block["block"][0], len(packed)))

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        ranks, *aggregates = _totals(*_flatten_lists(bucket))
        block_ids = bucket["block"].to_numpy()[
            offsets_to_segment_ids(list_offsets(bucket["signatures"]))
        ]
        is_shared = aggregates[1][ranks] > 1
        return _pack_by_key(
            "block",
            block_ids[is_shared],
            *(column[ranks[is_shared]] for column in aggregates),
        )

    partial_counts = task_groups(
        texts.select("block", "doc_id", "text"), ["block"]
    ).applyInArrow(aggregate_block, f"bucket bigint, {_LIST_SCHEMA}, block bigint")
    buckets = task_groups(partial_counts, ["bucket"])
    return buckets.applyInArrow(aggregate_bucket, f"block bigint, {_LIST_SCHEMA}")


class ShingleFrequencies:
    """Lookup table built from one block's `find_shared_shingles` rows, which must be non-empty."""

    def __init__(self, table: pa.Table) -> None:
        columns = list(_flatten_lists(table))
        order = np.argsort(columns[0])
        self.signatures, self.counts, self.earliest = (
            column[order] for column in columns
        )

    def of(
        self, shingles: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each shingle is shared, and its document frequency.

        The frequency is 0 unless a document with a lower id also contains the shingle.
        """
        indices = np.minimum(
            self.signatures.searchsorted(shingles), len(self.signatures) - 1
        )
        is_shared = self.signatures[indices] == shingles
        return is_shared, np.where(
            is_shared & (self.earliest[indices] < doc_ids), self.counts[indices], 0
        )
