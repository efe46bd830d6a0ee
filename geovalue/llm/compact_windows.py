"""Compact windows, which group all subsequences of a text by their min-hash.

In the Cartesian tree of a hash sequence, each node is the minimum of the range its subtree spans.
Every subsequence that contains the node and lies within that range has the node's hash as its
min-hash, so one window (left, centre, right) represents them all. Only about 2n / t of n nodes
span a range of length t or more (Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale", 2023).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from geovalue.llm.arrays import changes
from geovalue.llm.words import window_starts

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class CompactWindows(NamedTuple):
    """Each window's text index (`owner`) and positions within the batch. `right` is inclusive."""

    owner: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _enclosing_ancestors(ranks: list[int]) -> tuple[list[int], list[int]]:
    """Return each node's nearest left and right ancestors in the Cartesian tree, or -1 if none."""
    left_ancestors = []
    right_ancestors = [-1] * len(ranks)
    stack = []
    for node, rank in enumerate(ranks):
        while stack and ranks[stack[-1]] > rank:
            right_ancestors[stack.pop()] = node
        left_ancestors.append(stack[-1] if stack else -1)
        stack.append(node)
    return left_ancestors, right_ancestors


def find_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, min_length: int
) -> CompactWindows:
    """Find the windows of at least `min_length` hashes in each segment. Ties go to the earlier hash.

    The centre of such a window is the minimum of some `min_length` consecutive hashes, as are all
    its ancestors. The top of the tree can therefore be built from the sliding-window minima alone.
    """
    ranks = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minima = _sliding_minimum(ranks, min_length)[window_starts(offsets, min_length)[0]]
    nodes = minima[changes(minima)]
    centre = (nodes & _POSITION_MASK).astype(np.int64)
    segment_ids = np.searchsorted(offsets, centre, "right") - 1
    left_ancestors, right_ancestors = _enclosing_ancestors(nodes.tolist())
    left = np.maximum(np.append(centre, -1)[left_ancestors] + 1, offsets[segment_ids])
    right = (
        np.minimum(
            np.append(centre, len(hashes))[right_ancestors], offsets[segment_ids + 1]
        )
        - 1
    )
    return CompactWindows(segment_ids, left, centre, right)
