"""Prune a text's candidate sources in bulk, so that only a few need to be aligned with it.

Near-duplicates share almost all their shingles but rarely a passage that meets the similarity
threshold, because every edit in the source adds shingles that the text lacks. The bound used here
accounts for those shingles too. It has no false negatives: a source that can contribute a passage
is never pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from geovalue.llm.alignment import Passage, find_shared_passages
from geovalue.llm.arrays import (
    sizes_to_offsets,
    changes,
    coverage,
    offsets_to_segment_ids,
    concat_ranges,
    slices_by_size,
)
from geovalue.llm.probes import further_passages, compute_latest_starts

_EPSILON = 1e-3
_INITIAL_SOURCE_COUNT = 4
_SHINGLES_PER_BATCH = 1 << 16
# Sentinel positions for a shingle that is absent from the text or occurs in it more than once.
_FOREIGN, _REPEATED = -2, -4


class _MatchRuns(NamedTuple):
    """Text spans that a source matches exactly, each preceded by `gap` source-only shingles."""

    owner: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    size: np.ndarray
    gap: np.ndarray


def _mark_candidate_runs(
    runs: _MatchRuns,
    is_repeated: np.ndarray,
    latest_starts: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Flag the runs in which a candidate passage can end with `intersection >= threshold * union`.

    The runs must be in the same order in the text and the source. The text passage spans a range of
    runs and incurs a cost for every position it covers. The source passage spans a subrange of
    those runs, scoring their sizes minus a penalty for their gaps.
    """
    owner, start, stop, size, gap = runs
    if not len(owner):
        return np.zeros(0, bool)
    costs = threshold * sizes_to_offsets(~is_repeated) - (
        1 - threshold
    ) * sizes_to_offsets(is_repeated)
    # Offset each source's scores so that the running min and max do not leak across sources.
    score_offsets = owner * float(size.sum() + gap.sum() + 2 * len(is_repeated))
    scores = np.cumsum(size) - threshold * np.cumsum(gap) + score_offsets
    end_scores = np.maximum.accumulate(scores) - costs[stop] - 2 * score_offsets
    start_scores = (
        np.minimum.accumulate((scores - size)[::-1])[::-1]
        - costs[start]
        - 2 * score_offsets
    )
    position_offsets = owner * (len(is_repeated) + 1)
    start_run = (
        np.searchsorted(
            position_offsets + start,
            position_offsets + latest_starts[stop - 1],
            "right",
        )
        - 1
    )
    meets_threshold = (
        end_scores + _EPSILON >= np.minimum.accumulate(start_scores)[start_run]
    )
    return meets_threshold & (start_run >= 0) & (owner[start_run] == owner)


def _add_repeated_shingles(
    runs: _MatchRuns, is_repeated: np.ndarray, num_sources: int
) -> _MatchRuns:
    """Add wildcard runs to every source for the text's repeated shingles, which can match anywhere."""
    if not is_repeated.any():
        return runs
    spans = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False)).reshape(
        -1, 2
    )
    owner = np.repeat(np.arange(num_sources), len(spans))
    wildcard_runs = (
        owner,
        *np.tile(spans.T, num_sources),
        np.zeros_like(owner),
        np.zeros_like(owner),
    )
    runs = _MatchRuns(*map(np.concatenate, zip(runs, wildcard_runs)))
    order = np.lexsort((runs.start, runs.owner))
    return _MatchRuns(*(column[order] for column in runs))


class SourceIndex:
    """Inverted index over the shingles of one or more sources, with ids assigned in input order."""

    def __init__(
        self, sources: list[np.ndarray], length: int, threshold: float
    ) -> None:
        self.sources = sources
        self.length = length
        self.threshold = threshold
        self.sizes = np.array(list(map(len, sources)))
        self.bounds = sizes_to_offsets(self.sizes)
        shingles = np.concatenate(sources)
        order = np.argsort(shingles, kind="stable")
        is_first = changes(shingles[order])
        self.values, self.holders = (
            shingles[order[is_first]],
            offsets_to_segment_ids(self.bounds)[order],
        )
        self.holder_bounds = np.append(np.flatnonzero(is_first), len(order))
        self.ranks = np.empty_like(order)
        self.distinct = np.empty_like(is_first)
        self.ranks[order], self.distinct[order] = np.cumsum(
            is_first
        ) - 1, is_first | changes(self.holders)
        self._places = np.full(len(self.values), _FOREIGN, np.int32)

    def _find(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the shingles that occur in any source, and their index ranks."""
        ranks = self.values.searchsorted(shingles)
        positions = np.flatnonzero(self.values.take(ranks, mode="clip") == shingles)
        return positions, ranks[positions]

    def holding(self, probes: np.ndarray, num_sources: int) -> np.ndarray:
        """Return the ids of the sources, among the first `num_sources`, that contain any probe."""
        has_probe = np.zeros(len(self.sources), bool)
        for rank in self._find(probes)[1]:
            has_probe[
                self.holders[self.holder_bounds[rank] : self.holder_bounds[rank + 1]]
            ] = True
        return np.flatnonzero(has_probe[:num_sources])

    def _runs(
        self, source_ids: np.ndarray, positions: np.ndarray, ranks: np.ndarray
    ) -> _MatchRuns:
        offsets = sizes_to_offsets(self.sizes[source_ids])
        source_pos = concat_ranges(self.bounds[source_ids], self.sizes[source_ids])
        self._places[ranks] = positions
        text_pos = self._places[self.ranks[source_pos]]
        self._places[ranks] = _FOREIGN
        is_boundary = np.ones(len(text_pos) + 1, bool)
        is_boundary[1:-1] = text_pos[1:] != text_pos[:-1] + 1
        is_boundary[offsets] = True
        first = np.flatnonzero((text_pos >= 0) & is_boundary[:-1])
        last = np.flatnonzero((text_pos >= 0) & is_boundary[1:])
        unmatched_before = np.flatnonzero(
            (text_pos == _FOREIGN) & self.distinct[source_pos]
        ).searchsorted(first)
        # Underestimating a gap is safe, and a large gap would loosen the bound on both sides of it.
        gap = np.minimum(np.diff(unmatched_before, prepend=0), self.length // 2)
        owner = offsets_to_segment_ids(first.searchsorted(offsets))
        return _MatchRuns(
            owner, text_pos[first], text_pos[last] + 1, last + 1 - first, gap
        )

    def _parts(self, source_ids: np.ndarray, text_size: int) -> Iterator[np.ndarray]:
        """Yield batches that start small, as early sources cover most words and prune later ones."""
        batch_size = _INITIAL_SOURCE_COUNT
        while len(source_ids):
            head = source_ids[:batch_size]
            source_ids = source_ids[batch_size:]
            batch_size = 2 * batch_size
            for batch_slice in slices_by_size(
                self.sizes[head] + text_size, _SHINGLES_PER_BATCH
            ):
                yield head[batch_slice]

    def further_passages(
        self, text: np.ndarray, uncovered: np.ndarray, source_ids: np.ndarray
    ) -> Iterator[tuple[int, Passage, np.ndarray]]:
        """Yield `probes.further_passages` for `source_ids`, each with the words it newly covers."""
        _, inverse, counts = np.unique(text, return_inverse=True, return_counts=True)
        is_repeated, uncovered, (positions, ranks) = (
            counts[inverse] > 1,
            uncovered.copy(),
            self._find(text),
        )
        positions = np.where(is_repeated[positions], _REPEATED, positions)
        for batch in self._parts(source_ids, len(text)):
            runs = self._runs(batch, positions, ranks)
            for row, passage in self._aligned(
                text, uncovered, is_repeated, batch, runs
            ):
                newly_covered = uncovered[
                    passage.start : passage.stop + len(uncovered) - len(text)
                ]
                if newly_covered.any():
                    yield int(batch[row]), passage, passage.start + np.flatnonzero(
                        newly_covered
                    )
                    newly_covered[:] = False
            if not uncovered.any():
                return

    def _aligned(
        self,
        text: np.ndarray,
        uncovered: np.ndarray,
        is_repeated: np.ndarray,
        batch: np.ndarray,
        runs: _MatchRuns,
    ) -> Iterator[tuple[int, Passage]]:
        """Yield passages from a batch's candidate sources. The caller updates `uncovered` in place."""
        # The bound does not apply to a source whose runs are in a different order than the text's.
        is_inversion = (runs.start[1:] < runs.stop[:-1]) & (
            runs.owner[1:] == runs.owner[:-1]
        )
        inversion_counts = np.bincount(
            runs.owner[1:][is_inversion], minlength=len(batch)
        )
        runs = _add_repeated_shingles(runs, is_repeated, len(batch))
        match_params = (self.length, self.threshold)
        pending = np.arange(len(batch))
        uncovered_count = None
        while len(pending):
            if uncovered_count != np.count_nonzero(uncovered):
                uncovered_count = np.count_nonzero(uncovered)
                latest_starts = compute_latest_starts(uncovered, len(text), self.length)
                is_candidate = _mark_candidate_runs(
                    runs, is_repeated, latest_starts, self.threshold
                )
                candidate_counts = inversion_counts + np.bincount(
                    runs.owner[is_candidate], minlength=len(batch)
                )
                pending = pending[candidate_counts[pending] > 0]
            elif inversion_counts[pending[0]]:
                rows, pending = np.split(
                    pending, [np.append(inversion_counts[pending], 0).argmin()]
                )
                sources = [self.sources[source_id] for source_id in batch[rows]]
                for row, passage in further_passages(
                    text, uncovered, sources, *match_params
                ):
                    yield rows[row], passage
            else:
                row, pending = pending[0], pending[1:]
                run_mask = is_candidate & (runs.owner == row)
                # A passage ends at the end of a matched run, or anywhere within a wildcard run.
                earliest_ends = np.where(
                    runs.size[run_mask], runs.stop[run_mask] - 1, runs.start[run_mask]
                )
                allowed_ends = (
                    coverage(earliest_ends, runs.stop[run_mask], len(text)) > 0
                )
                for passage in find_shared_passages(
                    text, self.sources[batch[row]], *match_params, allowed_ends
                ):
                    yield row, passage
