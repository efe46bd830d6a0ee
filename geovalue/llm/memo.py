"""Cache token ids so each distinct word is tokenised once per task, as most words are repeats."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from geovalue.llm.arrays import (
    to_list_array,
    from_utf8_buffer,
    list_offsets,
    to_utf8_buffer,
)
from geovalue.llm.words import hash_spans

Encoder = Callable[[pa.Array], pa.ListArray]

CACHE_BYTES = 32 << 20
_SLOT_BITS = 22
# Limit the batch size because `tokenizers` encoding objects use about 1 KB per word.
_STRINGS_PER_CALL = 4000


def load_tokenizer(tokenizer_json: str, threads: int) -> Tokenizer:
    """Load a tokenizer from JSON. The thread pool size is fixed on first use in each process."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
    if threads > 1:
        os.environ["RAYON_NUM_THREADS"] = str(threads)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    # Disable the library's word cache: it outlives the tokenizer and leaks memory with every task.
    if resize_cache := getattr(tokenizer.model, "_resize_cache", None):
        resize_cache(0)
    return tokenizer


def encode_all(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


class _ByteStringStore:
    """Stores byte strings in growable buffers to avoid copying existing data on every append."""

    def __init__(self) -> None:
        self._data = np.empty(0, np.uint8)
        self._bounds = np.zeros(2, np.int32)
        self.count = 1

    @property
    def size(self) -> int:
        return int(self._bounds[self.count])

    def add(self, data: np.ndarray, offsets: np.ndarray) -> None:
        size, count = self.size, self.count
        if size + len(data) > len(self._data):
            self._data = np.pad(self._data, (0, size // 4 + len(data)), "empty")
        if count + len(offsets) > len(self._bounds):
            self._bounds = np.pad(self._bounds, (0, count // 4 + len(offsets)), "empty")
        self._data[size : size + len(data)] = data
        self._bounds[count : count + len(offsets)] = size + offsets
        self.count += len(offsets) - 1

    def take(self, indices: np.ndarray) -> pa.Array:
        return from_utf8_buffer(
            self._data, self._bounds[: self.count + 1], pa.binary()
        ).take(indices)


class EncodingCache:
    """Applies `encode` to strings and caches up to `max_bytes` of strings and their token ids.

    The cache is direct-mapped: a lookup checks one hash slot and then compares the full string.
    Entries are never evicted. Frequent words tend to appear early, so a full cache stays effective.
    """

    def __init__(self, encode: Encoder, max_bytes: int = CACHE_BYTES) -> None:
        self._encode, self._limit = encode, max_bytes
        # Empty slots point to a sentinel at index 0 of both stores: the empty string, with no ids.
        self._strings = _ByteStringStore()
        self._ids = _ByteStringStore()
        self._places = np.zeros(1 << _SLOT_BITS, np.int32)

    def __call__(self, strings: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffer(strings)
        slots = (
            hash_spans(data, offsets[:-1], np.diff(offsets)) >> 64 - _SLOT_BITS
        ).view(np.int64)
        entry_indices = self._places.take(slots)
        cached_count = self._strings.count
        is_miss = pc.not_equal(
            self._strings.take(entry_indices), strings.cast(pa.binary())
        )
        misses = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        uncached = strings.take(misses).dictionary_encode()
        for start in range(0, len(uncached.dictionary), _STRINGS_PER_CALL):
            batch = uncached.dictionary.slice(start, _STRINGS_PER_CALL)
            token_ids = self._encode(batch)
            self._strings.add(*to_utf8_buffer(batch))
            self._ids.add(
                token_ids.flatten().to_numpy().view(np.uint8),
                4 * list_offsets(token_ids),
            )
        entry_indices[misses] = cached_count + uncached.indices.to_numpy()
        values, byte_offsets = to_utf8_buffer(self._ids.take(entry_indices))
        if self._strings.size + self._ids.size <= self._limit:
            insertable = misses[self._places[slots[misses]] == 0]
            self._places[slots[insertable][::-1]] = entry_indices[insertable][::-1]
        else:
            self._strings.count = self._ids.count = cached_count
        return to_list_array(values.view(np.int32), byte_offsets >> 2)
