"""Verify candidate pairs by aligning the near-duplicate passages of two excerpts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from geovalue.llm.arrays import changes


class Passage(NamedTuple):
    """A pair of half-open shingle spans and the exact Jaccard similarity of their shingle sets."""

    start: int
    stop: int
    source_start: int
    source_stop: int
    similarity: float


class _EncodedShingles(NamedTuple):
    """Dense shingle ids and the index of each one's previous occurrence in its text (< 0 if none)."""

    numbers: np.ndarray
    previous: np.ndarray


def _encode_shingle_pair(
    text: np.ndarray, source: np.ndarray
) -> tuple[_EncodedShingles, _EncodedShingles]:
    combined = np.concatenate([text, source])
    text_length = len(text)
    order = combined.argsort(kind="stable")
    is_first = changes(combined[order])
    ids = np.empty_like(order)
    previous = np.empty_like(order)
    ids[order] = is_first.cumsum() - 1
    previous[order[1:]] = order[:-1]
    previous[order[is_first]] = -1
    encoded_text = _EncodedShingles(ids[:text_length], previous[:text_length])
    return encoded_text, _EncodedShingles(
        ids[text_length:], previous[text_length:] - text_length
    )


def _find_densest_span(is_match: np.ndarray, penalty: float) -> tuple[int, int]:
    """Find the maximum-sum span, scoring +1 per match and -`penalty` per mismatch."""
    prefix_sums = np.zeros(len(is_match) + 1)
    np.where(is_match, 1.0, -penalty).cumsum(out=prefix_sums[1:])
    stop = int((prefix_sums - np.minimum.accumulate(prefix_sums)).argmax())
    return int(prefix_sums[: stop + 1].argmin()), stop


def _find_similar_passages(
    text: _EncodedShingles,
    source: _EncodedShingles,
    shared_positions: np.ndarray,
    min_length: int,
    threshold: float,
    end_mask: np.ndarray | None,
) -> Iterator[Passage]:
    """Align each run of shared positions with the source, splitting failed runs at the widest gap."""
    splits = (
        (shared_positions[1:] - shared_positions[:-1] > min_length // 2).nonzero()[0]
        + 1
    ).tolist()
    pending = [
        (shared_positions[a:b], 0, len(source.numbers))
        for a, b in zip([0, *splits], [*splits, None])
    ]
    in_run = np.zeros(len(text.numbers) + len(source.numbers), bool)
    while pending:
        run, low, high = pending.pop()
        start, stop = int(run[0]), int(run[-1]) + 1
        if stop - start < min_length or not (
            end_mask is None or end_mask[start + min_length - 1 : stop].any()
        ):
            continue
        in_run[text.numbers[start:stop]] = True
        is_match = in_run[source.numbers[low:high]]
        in_run[text.numbers[start:stop]] = False
        source_start, source_stop = (
            low + offset for offset in _find_densest_span(is_match, threshold)
        )
        text_distinct = text.previous[start:stop] < start
        source_distinct = source.previous[source_start:source_stop] < source_start
        overlap = int(
            np.count_nonzero(
                source_distinct & is_match[source_start - low : source_stop - low]
            )
        )
        similarity = overlap / int(
            np.count_nonzero(text_distinct)
            + np.count_nonzero(source_distinct)
            - overlap
        )
        if (
            similarity >= threshold
            and source_stop - source_start >= threshold * min_length
        ):
            yield Passage(start, stop, source_start, source_stop, similarity)
        elif len(run) < stop - start:
            gaps = run[1:] - run[:-1]
            match_offsets = is_match.nonzero()[0]
            widest_gaps = (gaps == gaps.max()).nonzero()[0]
            split = widest_gaps[len(widest_gaps) // 2] + 1
            search_range = low + int(match_offsets[0]), low + int(match_offsets[-1]) + 1
            pending += [(run[:split], *search_range), (run[split:], *search_range)]


def _find_exact_passages(
    text: np.ndarray, source: np.ndarray, starts: np.ndarray, window_size: int
) -> Iterator[Passage]:
    """Find exact source matches for the shingle windows at `starts`, merging consecutive matches."""

    def hash_windows(shingles: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(np.insert(shingles, 0, 0))
        return prefix_sums[window_size:] - prefix_sums[:-window_size]

    source_hashes, source_starts = np.unique(hash_windows(source), return_index=True)
    text_hashes = hash_windows(text)[starts]
    is_match = _isin_sorted(text_hashes, source_hashes)
    starts = starts[is_match]
    source_starts = source_starts[np.searchsorted(source_hashes, text_hashes[is_match])]
    is_chain_start = changes(source_starts - starts) | changes(
        starts - np.arange(len(starts))
    )
    for chain in np.split(
        np.column_stack([starts, source_starts]), np.flatnonzero(is_chain_start)
    )[1:]:
        (start, source_start), (stop, source_stop) = (
            chain[0].tolist(),
            (chain[-1] + window_size).tolist(),
        )
        yield Passage(start, stop, source_start, source_stop, 1.0)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def find_shared_passages(
    text: np.ndarray,
    source: np.ndarray,
    min_length: int,
    threshold: float,
    end_mask: np.ndarray | None = None,
) -> list[Passage]:
    """Find passages of at least `min_length` shingles with similarity >= `threshold` to a source span.

    Each passage starts and ends with a shared shingle. Together, the passages cover every run of
    `min_length` shingles that appears verbatim in the source. If `end_mask` marks the end positions
    of interest, passages that end elsewhere may be omitted.
    """
    if min(len(text), len(source)) < min_length:
        return []
    if np.array_equal(text, source):
        return [Passage(0, len(text), 0, len(text), 1.0)]
    shared_positions = np.flatnonzero(_isin_sorted(text, np.sort(source)))
    if len(shared_positions) < threshold * min_length:
        return []
    encoded_pair = _encode_shingle_pair(text, source)
    passages = list(
        _find_similar_passages(
            *encoded_pair, shared_positions, min_length, threshold, end_mask
        )
    )
    num_windows = max(len(shared_positions) - min_length + 1, 0)
    uncovered = shared_positions[:num_windows][
        shared_positions[min_length - 1 :] - shared_positions[:num_windows]
        == min_length - 1
    ]
    for passage in passages:
        uncovered = uncovered[
            (uncovered < passage.start) | (uncovered + min_length > passage.stop)
        ]
    if len(uncovered) and (
        end_mask is None or end_mask[uncovered + min_length - 1].any()
    ):
        passages += _find_exact_passages(text, source, uncovered, min_length)
    return passages
