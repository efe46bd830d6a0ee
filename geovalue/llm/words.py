"""Tokenise batches of text into 64-bit hashes of words and word shingles.

A word is a maximal run of bytes without ASCII whitespace. The collision probability for two
distinct shingles is about 5e-20, which the operators treat as negligible.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from geovalue.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    changes,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    to_utf8_buffer,
)


class Words(NamedTuple):
    """The hash and byte span of each word in a batch. `bounds` holds the per-text word offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)


def find_runs(
    mask: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop of each run of true values in `mask`, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[text_offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash spans of bytes, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8)).astype(
            np.uint64
        )

    hashes = mix64(read_chunks(starts, sizes) + sizes.astype(np.uint64) * GOLDEN_GAMMA)
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, tail_counts)
    tail_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_hashes = mix64(
        read_chunks(starts[span_ids] + tail_offsets, sizes[span_ids] - tail_offsets)
        - tail_offsets.astype(np.uint64) * GOLDEN_GAMMA
    )
    hashes[long_spans] += segment_sums(
        tail_hashes, sizes_to_offsets(tail_counts), np.uint64
    )
    return hashes


def split_words(texts: pa.Array) -> Words:
    data, text_offsets = to_utf8_buffer(texts)
    starts, stops = find_runs(is_word_byte(data), text_offsets)
    hashes = hash_spans(data, starts, stops - starts)
    return Words(hashes, starts, stops, np.searchsorted(starts, text_offsets))


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of every `width`-element window in a segment, and per-segment offsets."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), sizes_to_offsets(counts)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width`-element window starting at each index, truncated at the array's end."""
    combined = hashes.copy()
    for step in range(1, min(width, len(hashes))):
        head = combined[:-step]
        head ^= head >> 29
        head *= GOLDEN_GAMMA
        head += hashes[step:]
    return mix64(combined)


def distinct_values_by_group(
    values: np.ndarray, group_ids: np.ndarray, group_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's distinct values in ascending order, and per-group offsets."""
    values = values[np.argsort(group_ids, kind="stable")]
    offsets = sizes_to_offsets(np.bincount(group_ids, minlength=group_count))
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    is_first = changes(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], sizes_to_offsets(segment_sums(is_first, offsets))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, and per-text offsets.

    A text with fewer than `width` words produces a single shingle, or none if it has no words.
    """
    words = split_words(texts)
    starts, offsets = window_starts(words.bounds, width)
    word_counts = np.diff(words.bounds)
    short_text_ids = np.flatnonzero((word_counts > 0) & (word_counts < width))
    short_text_hashes = [
        window_hashes(
            words.hashes[words.bounds[text_id] : words.bounds[text_id + 1]], width
        )[:1]
        for text_id in short_text_ids
    ]
    return distinct_values_by_group(
        np.concatenate(
            [window_hashes(words.hashes, width)[starts], *short_text_hashes]
        ),
        np.concatenate([offsets_to_segment_ids(offsets), short_text_ids]),
        len(texts),
    )
