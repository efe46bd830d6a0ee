"""A count table indexed by a minimal perfect hash, stored in one buffer for zero-copy lookups.

The hash is a cascade of bit arrays (Limasset et al., "Fast and scalable minimal perfect hashing for
massive key sets", 2017). A key sets its bit at the first level where it has no collision, and its
slot is the rank of that bit (the number of set bits before it). Keys are not stored: each slot
holds a fingerprint that is used to reject unknown keys.
"""

from __future__ import annotations

import numpy as np

from geovalue.llm.arrays import sizes_to_offsets, mix64, generate_seeds

_BITS_PER_KEY = 2


def _places(keys: np.ndarray, level: int, word_count: int) -> np.ndarray:
    hashes = mix64(mix64(keys[:, 0] + generate_seeds(level + 1)[level]) ^ keys[:, 1])
    return (hashes % np.uint64(64 * word_count)).astype(np.int64)


def _lookup_slots(
    keys: np.ndarray, level_offsets: np.ndarray, bits: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the slot each key hashes to, or -1 if there is none."""
    slots = np.full(len(keys), -1)
    pending = np.arange(len(keys))
    for level, (first_word, word_count) in enumerate(
        zip(level_offsets[:-1], np.diff(level_offsets))
    ):
        positions = _places(keys[pending], level, word_count)
        word_indices = first_word + (positions >> 6)
        bitmask = np.uint64(1) << (positions & 63).astype(np.uint64)
        found = bits[word_indices] & bitmask != 0
        slots[pending[found]] = (
            ranks[word_indices] + np.bitwise_count(bits[word_indices] & (bitmask - 1))
        )[found]
        pending = pending[~found]
    return slots


def build_table(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a serialized count table for distinct 128-bit `keys`, given as uint64 pairs.

    The table uses under 13 bytes per key. Counts saturate at the uint32 maximum.
    """
    bit_arrays = []
    pending_keys = keys
    while len(pending_keys):
        word_count = -(-_BITS_PER_KEY * len(pending_keys) // 64)
        positions = _places(pending_keys, len(bit_arrays), word_count)
        has_single_key = np.bincount(positions, minlength=64 * word_count) == 1
        bit_arrays.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
        pending_keys = pending_keys[~has_single_key[positions]]
    level_offsets = sizes_to_offsets([len(array) for array in bit_arrays])
    bits = np.concatenate([np.empty(0, "<u8"), *bit_arrays])
    ranks = sizes_to_offsets(np.bitwise_count(bits))[:-1].astype("<u4")
    slot_order = np.argsort(_lookup_slots(keys, level_offsets, bits, ranks))
    sections = (
        np.array([len(keys), len(level_offsets), *level_offsets], "<i8"),
        bits,
        keys[slot_order, 1].astype("<u8"),
        ranks,
        np.minimum(counts[slot_order], np.iinfo(np.uint32).max).astype("<u4"),
    )
    return b"".join(section.tobytes() for section in sections)


class CountTable:
    """A zero-copy view of a table serialized by `build_table`."""

    def __init__(self, data: bytes | memoryview) -> None:
        self.size = 0

        def read_array(dtype: str, count: int) -> np.ndarray:
            values = np.frombuffer(data, dtype, count, self.size)
            self.size += values.nbytes
            return values

        key_count, offset_count = read_array("<i8", 2)
        self._levels = read_array("<i8", offset_count)
        self._bits = read_array("<u8", self._levels[-1])
        self._fingerprints = read_array("<u8", key_count)
        self._ranks = read_array("<u4", self._levels[-1])
        self._counts = read_array("<u4", key_count)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return _lookup_slots(keys, self._levels, self._bits, self._ranks)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 if the key is not in the table."""
        slots = self.slots(keys)
        candidates = np.flatnonzero(slots >= 0)
        matches = candidates[
            self._fingerprints[slots[candidates]] == keys[candidates, 1]
        ]
        counts = np.zeros(len(keys), np.int64)
        counts[matches] = self._counts[slots[matches]]
        return counts
