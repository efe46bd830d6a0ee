"""Search many source documents for passages that cover a text's uncovered shingles.

Probe selection and passage search prune with the same bound. A passage scores `1 - threshold` for
each distinct shingle present in its source and `-threshold` for each missing one. A passage with a
negative score cannot reach the similarity threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from geovalue.llm.alignment import Passage, find_shared_passages
from geovalue.llm.arrays import (
    sizes_to_offsets,
    changes,
    coverage,
    offsets_to_segment_ids,
    slices_by_size,
)

_EPSILON = 1e-6
_SHINGLES_PER_BATCH = 1 << 16


def find_texts_with_long_runs(
    doc_freqs: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the indices of the texts in a batch for which `select_rare_probes` may find probes."""
    positions = np.flatnonzero(doc_freqs)
    text_indices = offsets_to_segment_ids(positions.searchsorted(offsets))
    is_run_start = changes(text_indices) | (
        np.diff(positions, prepend=0) > min_length // 2
    )
    return np.unique(
        text_indices[
            positions + 1 - np.maximum.accumulate(positions * is_run_start)
            >= min_length
        ]
    )


def select_rare_probes(
    shingles: np.ndarray,
    doc_freqs: np.ndarray,
    uncovered: np.ndarray,
    min_length: int,
    threshold: float,
) -> np.ndarray:
    """Select probe shingles for looking up candidate source documents.

    The source of any passage with an `uncovered` position must contain at least one probe.
    `doc_freqs` is 0 for shingles that appear in no earlier document. The other shingles are
    selected rarest first, until too few remain to form such a passage.
    """
    first_indices = np.unique(shingles, return_index=True)[1]
    cum_distinct = sizes_to_offsets(np.bincount(first_indices, minlength=len(shingles)))
    cum_uncovered = sizes_to_offsets(uncovered)

    def iter_candidate_runs(positions: np.ndarray) -> Iterator[np.ndarray]:
        for run in np.split(
            positions, np.flatnonzero(np.diff(positions) > min_length // 2) + 1
        ):
            if not len(run) or run[-1] + 1 - run[0] < min_length:
                continue
            cum_missing = sizes_to_offsets(
                cum_distinct[run[1:]] - cum_distinct[run[:-1] + 1]
            )
            cum_scores = (1 - threshold) * np.cumsum(
                changes(shingles[run])
            ) - threshold * cum_missing
            upper_bounds = cum_scores + 1 - threshold + _EPSILON
            starts = np.searchsorted(-np.minimum.accumulate(cum_scores), -upper_bounds)
            is_feasible = (run + 1 - run[starts] >= min_length) & (
                cum_uncovered[run + 1] > cum_uncovered[run[starts]]
            )
            if is_feasible.any():
                yield run[
                    coverage(
                        starts[is_feasible], np.flatnonzero(is_feasible) + 1, len(run)
                    )
                    > 0
                ]

    pending_runs = list(iter_candidate_runs(np.flatnonzero(doc_freqs)))
    is_probe = np.zeros(len(shingles), bool)
    while pending_runs:
        run = pending_runs.pop()
        run_freqs = doc_freqs[run]
        rarest = np.lexsort((~uncovered[run], run_freqs))[
            : int((1 - threshold) * len(run)) + 1
        ]
        rarest = rarest[run_freqs[rarest] <= 2 * run_freqs.min()]
        is_probe[run[rarest]] = True
        pending_runs += iter_candidate_runs(np.delete(run, rarest))
    return np.unique(shingles[is_probe])


def mark_uncovered_shingles(
    uncovered_words: np.ndarray, shingle_count: int
) -> np.ndarray:
    """Return a mask of the shingles that contain a word not yet covered by any passage."""
    cum_uncovered = sizes_to_offsets(uncovered_words)
    return cum_uncovered[-shingle_count:] > cum_uncovered[:shingle_count]


def compute_latest_starts(
    uncovered_words: np.ndarray, shingle_count: int, min_length: int
) -> np.ndarray:
    """For each end shingle, return the latest start of a passage with an uncovered word, or -1."""
    positions = np.arange(shingle_count)
    uncovered_positions = np.where(
        mark_uncovered_shingles(uncovered_words, shingle_count), positions, -1
    )
    return np.minimum(
        np.maximum.accumulate(uncovered_positions), positions - min_length + 1
    ).clip(min=-1)


def further_passages(
    shingles: np.ndarray,
    uncovered_words: np.ndarray,
    sources: list[np.ndarray],
    min_length: int,
    threshold: float,
) -> Iterator[tuple[int, Passage]]:
    """Yield (source index, passage), in source order, for passages that cover a new word."""
    unique_shingles, first_indices, inverse = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    match_scores = (1 - threshold) * changes(shingles)
    mismatch_scores = -threshold * np.bincount(first_indices, minlength=len(shingles))
    uncovered_words = uncovered_words.copy()
    source_sizes = np.array(list(map(len, sources)))
    latest_starts = compute_latest_starts(uncovered_words, len(shingles), min_length)
    for batch in slices_by_size(source_sizes + len(shingles), _SHINGLES_PER_BATCH):
        source_shingles = np.concatenate(sources[batch])
        source_rows = offsets_to_segment_ids(sizes_to_offsets(source_sizes[batch]))
        ranks = np.searchsorted(unique_shingles, source_shingles)
        is_match = unique_shingles.take(ranks, mode="clip") == source_shingles
        is_shared = np.zeros((batch.stop - batch.start, len(unique_shingles)), bool)
        is_shared[source_rows[is_match], ranks[is_match]] = True
        is_shared = is_shared.take(inverse, axis=1)
        cum_scores = np.cumsum(
            np.where(is_shared, match_scores, mismatch_scores), axis=1
        )
        running_min = np.minimum.accumulate(
            np.where(is_shared, cum_scores, np.inf), axis=1
        )
        upper_bounds = np.where(
            is_shared, cum_scores + (1 - threshold + _EPSILON), -np.inf
        )
        for row, source in enumerate(sources[batch]):
            candidate_ends = (upper_bounds[row] >= running_min[row][latest_starts]) & (
                latest_starts >= 0
            )
            if not candidate_ends.any():
                continue
            for passage in find_shared_passages(
                shingles, source, min_length, threshold, candidate_ends
            ):
                uncovered_in_passage = uncovered_words[
                    passage.start : passage.stop + len(uncovered_words) - len(shingles)
                ]
                if uncovered_in_passage.any():
                    uncovered_in_passage[:] = False
                    latest_starts = compute_latest_starts(
                        uncovered_words, len(shingles), min_length
                    )
                    yield batch.start + row, passage
        if not uncovered_words.any():
            return
