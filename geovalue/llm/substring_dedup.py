"""Find and remove passages that are exact or near duplicates of a passage in an earlier document.

1. For each of several hash functions, group a text's shingle subsequences into compact windows.
2. Link each window whose min-hash occurs in other documents to the earliest of them, so a passage
   in a million documents produces a million rows instead of all pairs.
3. Interval-join each document's windows and keep those that overlap under enough hash functions.
4. The earliest document with a min-hash may contain only part of the passage. Where that could hide
   a duplicate, also match the affected subsequences individually by exact content.
5. Compare the two excerpts of every candidate pair and report only verified passages.
6. Compare text that is still uncovered around a frequent min-hash with every other earlier document
   it could nearly duplicate, using its rarest shingles to look those up. Comparisons are
   partitioned into tiles, where a bulk filter rules out most of them. Only that filter is quadratic
   in the size of a near-duplicate cluster.

Words are split on ASCII whitespace, with A-Z lowercased. "Earlier" means a lower document id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    explode,
    expr,
    min_by,
    sort_array,
    struct,
)

from geovalue.llm.alignment import find_shared_passages
from geovalue.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    changes,
    coverage,
    from_utf8_buffer,
    list_offsets,
    mix64,
    offsets_to_segment_ids,
    generate_seeds,
    to_utf8_buffer,
)
from geovalue.llm.compact_windows import find_compact_windows
from geovalue.llm.frames import deduplicate_by_id, iter_row_slices
from geovalue.llm.holders import ShingleFrequencies, find_shared_shingles
from geovalue.llm.probes import (
    select_rare_probes,
    find_texts_with_long_runs,
    mark_uncovered_shingles,
)
from geovalue.llm.source_index import SourceIndex
from geovalue.llm.words import find_runs, split_words, window_hashes, window_starts
from geovalue.operators.skew import (
    Pieces,
    broadcast_if_few,
    splittable_join,
    task_groups,
)
from geovalue.scratch import keep_only_result, keeping_scope, materialize

# Maximum distance an excerpt extends from a window's centre, in minimum passage lengths.
_EXCERPT_MARGIN = 2
# Target size of a block of text whose shingles are counted together.
_BLOCK_BYTES = 1 << 22
# Bytes of text in a tile that use about as much memory as one narrow row.
_BYTES_PER_ROW = 8
# Query excerpts are CPU-bound, so those that would fit in one task are spread over up to this many.
_SKEWED_HUB_TASKS = 24
_EXCERPT_KEY = ["doc_id", "extent"]
_EXCERPT_BYTES = "(extent & 4294967295) - shiftright(extent, 32)"
_PROBED_SCHEMA = (
    "doc_id bigint, extent bigint, shared array<bigint>, probes array<bigint>"
)
_WINDOW_SCHEMA = "signature bigint, doc_id bigint, starts bigint, extent bigint"
_SIGNATURE_SCHEMA = "signature bigint, doc_id bigint, extent bigint"
_SHARED_COLUMNS = ("starts", "extent", "source_doc_id", "source_extent", "holders")
_CANDIDATE_SCHEMA = (
    "doc_id bigint, source_doc_id bigint, extent bigint, source_extent bigint"
)
_PASSAGE_SCHEMA = """
    doc_id bigint, source_doc_id bigint, start_byte bigint, end_byte bigint,
    source_start_byte bigint, source_end_byte bigint, n_words bigint, similarity double
"""


@dataclass(frozen=True)
class PassageMatchConfig:
    """Match thresholds: minimum passage length (`min_words`) and shingle Jaccard `similarity`.

    Exact duplicates are always found. A near duplicate goes on to verification if `min_votes` of
    `hash_count` min-hashes match. With the defaults, recall is 99.8% for minimum-length passages
    right at the threshold, and higher for all others.
    """

    min_words: int = 50
    similarity: float = 0.8
    shingle_words: int = 5
    hash_count: int = 4
    min_votes: int = 1

    @property
    def length(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


class _Shingles(NamedTuple):
    """A batch's shingles in order, with byte offsets relative to each shingle's own text."""

    hashes: np.ndarray
    start_bytes: np.ndarray
    end_bytes: np.ndarray
    bounds: np.ndarray


def _compute_shingles(texts: pa.Array, width: int) -> _Shingles:
    texts = pc.ascii_lower(texts)
    words = split_words(texts)
    positions, offsets = window_starts(words.bounds, width)
    text_starts = np.repeat(to_utf8_buffer(texts)[1][:-1], np.diff(offsets))
    hashes = window_hashes(words.hashes, width)[positions]
    starts = words.starts[positions] - text_starts
    ends = words.stops[positions + width - 1] - text_starts
    return _Shingles(hashes, starts, ends, offsets)


def _to_arrow_schema(ddl: str) -> pa.Schema:
    types = {
        "bigint": pa.int64(),
        "double": pa.float64(),
        "array<bigint>": pa.list_(pa.int64()),
    }
    return pa.schema(
        {name: types[dtype] for name, dtype in map(str.split, ddl.split(","))}
    )


def _unpack_intervals(intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of half-open intervals, each packed into one 64-bit integer."""
    return intervals >> 32, intervals & 0xFFFFFFFF


def _build_window_rows(
    doc_ids: np.ndarray,
    signatures: np.ndarray,
    **intervals: tuple[np.ndarray, np.ndarray],
) -> pa.RecordBatch:
    """Build one row per document and signature, merging `intervals` into their bounding ranges."""
    keys = signatures + mix64(doc_ids.view(np.uint64))
    order = np.argsort(keys)
    group_starts = np.flatnonzero(changes(keys[order]))
    merged_intervals = {
        name: np.minimum.reduceat(low[order], group_starts) << 32
        | np.maximum.reduceat(high[order], group_starts)
        for name, (low, high) in intervals.items()
    }
    first_rows = order[group_starts]
    return pa.record_batch(
        {
            "signature": signatures[first_rows].view(np.int64),
            "doc_id": doc_ids[first_rows],
            **merged_intervals,
        }
    )


def _compute_minhash_windows(docs: DataFrame, config: PassageMatchConfig) -> DataFrame:
    """Return compact windows with their minimum-length subsequence `starts` and byte `extent`."""
    length = config.length
    margin = _EXCERPT_MARGIN * config.length

    def compute_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches):
            shingles = _compute_shingles(batch["text"], config.shingle_words)
            for seed in generate_seeds(config.hash_count):
                hashes = mix64(shingles.hashes ^ seed)
                doc_idx, left, centre, right = find_compact_windows(
                    hashes, shingles.bounds, length
                )
                yield _build_window_rows(
                    batch["doc_id"].to_numpy()[doc_idx],
                    hashes[centre],
                    starts=(
                        np.maximum(left, centre - length + 1)
                        - shingles.bounds[doc_idx],
                        np.minimum(centre, right - length + 1)
                        - shingles.bounds[doc_idx]
                        + 1,
                    ),
                    extent=(
                        shingles.start_bytes[np.maximum(left, centre - margin)],
                        shingles.end_bytes[np.minimum(right, centre + margin)],
                    ),
                )

    return docs.mapInArrow(compute_windows, _WINDOW_SCHEMA)


def _with_earliest_doc(windows: DataFrame) -> DataFrame:
    """Keep windows whose signature occurs in multiple documents, joined to the earliest one."""
    earliest = windows.groupBy("signature").agg(
        F.min("doc_id").alias("source_doc_id"),
        min_by("extent", "doc_id").alias("source_extent"),
        count("*").alias("holders"),
    )
    shared = earliest.filter("holders > 1").withColumnRenamed("signature", "shared")
    # A derived join key lets Spark split skewed signatures without shuffling an extra column.
    return windows.join(shared, expr("~signature = ~shared")).drop("shared")


def _collect_shared_windows(docs: DataFrame, config: PassageMatchConfig) -> DataFrame:
    """Collect, per document, the `windows` whose signature also occurs in another document."""
    shared = _with_earliest_doc(materialize(_compute_minhash_windows(docs, config)))
    return shared.groupBy("doc_id").agg(
        collect_list(struct(*_SHARED_COLUMNS)).alias("windows")
    )


class _SharedWindows:
    """Shared windows for a batch of documents, with `starts` shifted to batch-wide positions."""

    def __init__(self, window_lists: pa.ListArray) -> None:
        self.columns = {
            name: window_lists.flatten().field(name).to_numpy()
            for name in _SHARED_COLUMNS
        }
        offsets = list_offsets(window_lists)
        self.owners = offsets_to_segment_ids(offsets)
        low, high = _unpack_intervals(self.columns["starts"])
        self.origins = sizes_to_offsets(np.maximum.reduceat(high, offsets[:-1]))
        self.low, self.high = (
            low + self.origins[self.owners],
            high + self.origins[self.owners],
        )

    def elected(self, eligible: np.ndarray, min_votes: int) -> np.ndarray:
        """Return a mask of `eligible` windows with a subsequence in `min_votes` or more of them."""
        endpoints, (low, high) = np.unique([self.low, self.high], return_inverse=True)
        prefix_counts = sizes_to_offsets(
            coverage(low[eligible], high[eligible], len(endpoints)) >= min_votes
        )
        return eligible & (prefix_counts[high] > prefix_counts[low])


def _find_voted_candidates(
    shared_windows: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    """Return windows with a subsequence that shares enough min-hashes with earlier documents."""

    def join_intervals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = _SharedWindows(batch["windows"])
            doc_ids = batch["doc_id"].to_numpy()[windows.owners]
            has_earlier_source = windows.columns["source_doc_id"] < doc_ids
            is_candidate = windows.elected(has_earlier_source, config.min_votes)
            names = "source_doc_id", "extent", "source_extent"
            columns = {"doc_id": doc_ids} | {
                name: windows.columns[name] for name in names
            }
            yield pa.record_batch(columns).filter(is_candidate)

    return shared_windows.mapInArrow(join_intervals, _CANDIDATE_SCHEMA)


def _select_candidate_docs(
    docs: DataFrame,
    shared_windows: DataFrame,
    voted_pairs: DataFrame,
    config: PassageMatchConfig,
) -> DataFrame:
    """Select documents that are in a voted pair or have enough frequent (`crowded`) windows."""
    paired_ids = voted_pairs.selectExpr(
        "explode(array(doc_id, source_doc_id)) AS doc_id", "true AS paired"
    )
    frequent_count_sql = "size(filter(windows, window -> window.holders > 2))"
    return (
        shared_windows.withColumn("crowded", expr(frequent_count_sql))
        .join(paired_ids.distinct(), "doc_id", "left")
        .filter(f"paired OR crowded >= {config.min_votes}")
        .join(docs, "doc_id")
    )


def _find_exact_candidates(
    candidate_docs: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    """Match minimum-length subsequences by content if all their min-hashes occur in 3+ documents.

    If any min-hash of a duplicated subsequence occurs in only two documents, those two are already
    paired.
    """
    length = config.length

    def hash_frequent_subsequences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches):
            windows = _SharedWindows(batch["windows"])
            is_frequent = windows.columns["holders"] > 2
            votes = coverage(
                windows.low[is_frequent], windows.high[is_frequent], windows.origins[-1]
            )
            frequent_positions = np.flatnonzero(votes >= config.hash_count)
            doc_idx = np.searchsorted(windows.origins, frequent_positions, "right") - 1
            shingles = _compute_shingles(batch["text"], config.shingle_words)
            starts = (
                frequent_positions - windows.origins[doc_idx] + shingles.bounds[doc_idx]
            )
            prefix_sums = np.cumsum(np.insert(shingles.hashes, 0, 0))
            yield _build_window_rows(
                batch["doc_id"].to_numpy()[doc_idx],
                prefix_sums[starts + length] - prefix_sums[starts],
                extent=(
                    shingles.start_bytes[starts],
                    shingles.end_bytes[starts + length - 1],
                ),
            )

    subsequences = candidate_docs.filter(f"crowded >= {config.hash_count}").mapInArrow(
        hash_frequent_subsequences, _SIGNATURE_SCHEMA
    )
    duplicates = _with_earliest_doc(subsequences).filter("source_doc_id < doc_id")
    return duplicates.select("doc_id", "source_doc_id", "extent", "source_extent")


def _merge_pair_extents(candidates: DataFrame) -> DataFrame:
    """Materialize one row per document pair, merging each side's extents into a bounding range."""
    merged_extents = (
        expr(f"min({name}) & -4294967296 | max({name} & 4294967295) AS {name}")
        for name in ("extent", "source_extent")
    )
    return materialize(
        candidates.groupBy("doc_id", "source_doc_id").agg(*merged_extents)
    )


def _with_excerpts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    for prefix in "source_", "":
        texts = docs.selectExpr(
            f"doc_id AS {prefix}doc_id", f"binary(text) AS {prefix}text"
        )
        start = f"shiftright({prefix}extent, 32)"
        end = f"({prefix}extent & 4294967295)"
        excerpt = expr(f"string(substr({prefix}text, {start} + 1, {end} - {start}))")
        pairs = splittable_join(pairs, texts, [f"{prefix}doc_id"]).withColumn(
            f"{prefix}text", excerpt
        )
    return pairs


def _verify_candidates(excerpts: DataFrame, config: PassageMatchConfig) -> DataFrame:
    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches):
            target = _compute_shingles(batch["text"], config.shingle_words)
            source = _compute_shingles(batch["source_text"], config.shingle_words)
            hash_pairs = zip(
                *(np.split(side.hashes, side.bounds[1:-1]) for side in (target, source))
            )
            matches = [
                (pair_idx, *passage)
                for pair_idx, hash_pair in enumerate(hash_pairs)
                for passage in find_shared_passages(
                    *hash_pair, config.length, config.similarity
                )
            ]
            if not matches:
                continue
            pair_idx, start, stop, source_start, source_stop, similarity = map(
                np.array, zip(*matches)
            )
            columns = {
                name: batch[name].take(pair_idx) for name in ("doc_id", "source_doc_id")
            }
            spans = ("", target, start, stop), (
                "source_",
                source,
                source_start,
                source_stop,
            )
            for prefix, side, span_start, span_stop in spans:
                excerpt_start, _ = _unpack_intervals(
                    batch[f"{prefix}extent"].to_numpy()[pair_idx]
                )
                offset = side.bounds[pair_idx]
                columns[f"{prefix}start_byte"] = (
                    excerpt_start + side.start_bytes[offset + span_start]
                )
                columns[f"{prefix}end_byte"] = (
                    excerpt_start + side.end_bytes[offset + span_stop - 1]
                )
            n_words = stop - start + config.shingle_words - 1
            yield pa.record_batch(
                columns | {"n_words": n_words, "similarity": similarity}
            )

    return excerpts.mapInArrow(verify, _PASSAGE_SCHEMA)


def _extract_frequent_excerpts(
    candidate_docs: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    """Extract the text covered by windows whose signature occurs in three or more documents.

    Identical excerpts are deduplicated, keeping the earliest: the rest are exact duplicates and
    would be no better as sources.
    """

    def extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches):
            windows = _SharedWindows(batch["windows"])
            selected = windows.elected(windows.columns["holders"] > 2, config.min_votes)
            data, offsets = to_utf8_buffer(batch["text"])
            low, high = _unpack_intervals(windows.columns["extent"][selected])
            text_starts = offsets[windows.owners[selected]]
            in_excerpt = coverage(text_starts + low, text_starts + high, len(data)) > 0
            starts, stops = find_runs(in_excerpt, offsets)
            doc_idx = np.searchsorted(offsets, starts, "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "extent": starts - offsets[doc_idx] << 32
                    | stops - offsets[doc_idx],
                    "text": from_utf8_buffer(
                        data[in_excerpt], sizes_to_offsets(stops - starts)
                    ),
                }
            )

    filtered_docs = candidate_docs.filter(f"crowded >= {config.min_votes}")
    excerpts = filtered_docs.mapInArrow(
        extract_excerpts, "doc_id bigint, extent bigint, text string"
    )
    earliest = F.min(struct("doc_id", "extent")).alias("earliest")
    return excerpts.groupBy("text").agg(earliest).select("earliest.*", "text")


class _Excerpt(NamedTuple):
    """An excerpt's shingle hashes, word byte offsets in the document, and uncovered-word mask."""

    doc_id: int
    extent: int
    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bare: np.ndarray

    def span(self, start: int, stop: int) -> tuple[int, int]:
        """Convert a range of shingles to a byte range in the document."""
        return int(self.starts[start]), int(self.stops[stop - 1 - len(self.hashes)])


def _read_excerpts(batch: pa.RecordBatch, width: int) -> Iterator[_Excerpt]:
    texts = pc.ascii_lower(batch["text"])
    words = split_words(texts)
    text_offsets = to_utf8_buffer(texts)[1]
    hashes = window_hashes(words.hashes, width).view(np.int64)
    for i, row in enumerate(batch.select(["doc_id", "extent", "covered"]).to_pylist()):
        low, high = words.bounds[i : i + 2]
        shift = (row["extent"] >> 32) - text_offsets[i]
        starts = words.starts[low:high] + shift
        stops = words.stops[low:high] + shift
        uncovered = np.ones(high - low, bool)
        for span in row["covered"] or ():
            uncovered[slice(*starts.searchsorted(_unpack_intervals(span)))] = False
        excerpt_hashes = hashes[low : high - width + 1]
        yield _Excerpt(
            row["doc_id"], row["extent"], excerpt_hashes, starts, stops, uncovered
        )


def _with_covered_spans(excerpts: DataFrame, passages: DataFrame) -> DataFrame:
    """Add a `covered` column with the spans of the passages that overlap each excerpt."""
    spans = expr("collect_list(shiftleft(start_byte, 32) | end_byte) AS covered")
    overlapping_sql = """filter(covered, span ->
        shiftright(span, 32) < extent & 4294967295 AND shiftright(extent, 32) < span & 4294967295
    )"""
    joined = excerpts.join(passages.groupBy("doc_id").agg(spans), "doc_id", "left")
    return joined.withColumn("covered", expr(overlapping_sql))


def _compute_excerpt_probes(
    excerpts: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    """Return each excerpt's `shared` shingles and `probes` to find sources for uncovered words."""
    width = config.shingle_words
    length = config.length

    def select_probes(
        batch: pa.RecordBatch, frequencies: ShingleFrequencies
    ) -> pa.RecordBatch:
        shingles = _compute_shingles(batch["text"], width)
        hashes = shingles.hashes.view(np.int64)
        offsets = shingles.bounds
        is_shared, doc_counts = frequencies.of(
            hashes, batch["doc_id"].to_numpy()[offsets_to_segment_ids(offsets)]
        )
        indices = find_texts_with_long_runs(doc_counts, offsets, length)
        probes = [hashes[:0]] * len(batch)
        for i, excerpt in zip(indices, _read_excerpts(batch.take(indices), width)):
            if excerpt.bare.any():
                uncovered = mark_uncovered_shingles(excerpt.bare, len(excerpt.hashes))
                counts = doc_counts[offsets[i] : offsets[i + 1]]
                probes[i] = select_rare_probes(
                    excerpt.hashes, counts, uncovered, length, config.similarity
                )
        list_columns = {
            "shared": to_list_array(
                hashes[is_shared], sizes_to_offsets(is_shared)[offsets]
            ),
            "probes": to_list_array(
                np.concatenate(probes), sizes_to_offsets(list(map(len, probes)))
            ),
        }
        return pa.record_batch(
            {name: batch[name] for name in _EXCERPT_KEY} | list_columns
        )

    def select_block_probes(block: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        if not len(shared_shingles):
            return _to_arrow_schema(_PROBED_SCHEMA).empty_table()
        frequencies = ShingleFrequencies(shared_shingles)
        slices = iter_row_slices(block.to_batches())
        return pa.Table.from_batches(
            [select_probes(batch, frequencies) for batch in slices]
        )

    block_count = (
        excerpts.selectExpr(f"sum({_EXCERPT_BYTES})").first()[0] or 0
    ) // _BLOCK_BYTES + 1
    blocks = excerpts.selectExpr(
        "*", f"pmod(xxhash64(doc_id, extent), {block_count}) AS block"
    )
    shared_by_block = task_groups(
        find_shared_shingles(blocks, block_count, width), ["block"]
    )
    cogrouped = task_groups(blocks, ["block"]).cogroup(shared_by_block)
    return cogrouped.applyInArrow(select_block_probes, _PROBED_SCHEMA)


def _assign_hub_members(excerpt_probes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize each `hub`'s query excerpts (with `probes`) and sources (containing a probe).

    Each probe belongs to one hub, so a query is grouped with every source containing its probes
    without enumerating pairs. A probe's hub is the most used probe it co-occurs with, which keeps
    near duplicates in the same group.
    """
    probes = excerpt_probes.selectExpr(*_EXCERPT_KEY, "explode(probes) AS signature")
    probe_counts = splittable_join(
        probes, probes.groupBy("signature").count(), ["signature"]
    )
    top_probe = F.max(struct("count", "signature")).over(
        Window.partitionBy(*_EXCERPT_KEY)
    )
    hubs = materialize(
        probe_counts.withColumn("favourite", top_probe)
        .groupBy("signature")
        .agg(
            F.max("favourite").signature.alias("hub"),
            F.max("doc_id").alias("last_doc_id"),
        )
    )
    hubs = broadcast_if_few(hubs)
    queries = splittable_join(probes, hubs, ["signature"]).groupBy("hub", *_EXCERPT_KEY)
    shared_shingles = excerpt_probes.selectExpr(
        *_EXCERPT_KEY, "explode(shared) AS signature"
    )
    sources = splittable_join(shared_shingles, hubs, ["signature"]).filter(
        "doc_id < last_doc_id"
    )
    return (
        materialize(queries.agg(collect_list("signature").alias("probes"))),
        materialize(sources.select("hub", *_EXCERPT_KEY).distinct()),
    )


def _search_tile(tile: pa.Table, config: PassageMatchConfig) -> Iterator[tuple]:
    """Yield a tile's passages, each with its source extent and newly covered word offsets."""
    tile = tile.sort_by([(name, "ascending") for name in _EXCERPT_KEY])
    slices = iter_row_slices(tile.to_batches())
    excerpts = [
        excerpt
        for batch in slices
        for excerpt in _read_excerpts(batch, config.shingle_words)
    ]
    sources = [
        excerpt
        for excerpt, probes in zip(excerpts, tile["probes"])
        if not probes.is_valid
    ]
    if len(sources) in (0, len(excerpts)):
        return
    index = SourceIndex(
        [excerpt.hashes for excerpt in sources], config.length, config.similarity
    )
    source_ids = np.array([excerpt.doc_id for excerpt in sources])
    for query, probes in zip(excerpts, tile["probes"]):
        if not probes.is_valid:
            continue
        candidates = index.holding(
            probes.values.to_numpy(), source_ids.searchsorted(query.doc_id)
        )
        for source_idx, passage, new_words in index.further_passages(
            query.hashes, query.bare, candidates
        ):
            start, stop, source_start, source_stop, similarity = passage
            source = sources[source_idx]
            n_words = stop - start + config.shingle_words - 1
            spans = *query.span(start, stop), *source.span(source_start, source_stop)
            extra_fields = source.extent, query.starts[new_words]
            yield query.doc_id, source.doc_id, *spans, n_words, similarity, *extra_fields


def _find_remaining_passages(
    excerpts: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    """Find the passage with the earliest source for each uncovered word in materialized excerpts.

    A hub too large for one task is split into tiles, each with a subset of its queries and sources.
    """
    ddl = f"{_PASSAGE_SCHEMA}, source_extent bigint, words array<bigint>"
    schema = _to_arrow_schema(ddl)

    def search(tile: pa.Table) -> pa.Table:
        matches = [dict(zip(schema.names, row)) for row in _search_tile(tile, config)]
        return pa.Table.from_pylist(matches, schema)

    queries, sources = _assign_hub_members(
        materialize(_compute_excerpt_probes(excerpts, config))
    )
    weight_sql = f"({_EXCERPT_BYTES}) / {_BYTES_PER_ROW}"
    query_splits = Pieces.of(
        queries, ["hub"], "down", f"{weight_sql} * {_SKEWED_HUB_TASKS}"
    )
    if query_splits.counts is not None:
        reduced_count_sql = f"greatest(least(_pieces, {_SKEWED_HUB_TASKS}), ceil(_pieces / {_SKEWED_HUB_TASKS}))"
        query_splits = replace(
            query_splits,
            counts=query_splits.counts.withColumn("_pieces", expr(reduced_count_sql)),
        )
    source_splits = Pieces.of(sources, ["hub"], "across", weight_sql)
    members = source_splits.copy(query_splits.deal(queries, _EXCERPT_KEY)).unionByName(
        query_splits.copy(source_splits.deal(sources, _EXCERPT_KEY)),
        allowMissingColumns=True,
    )
    tiles = task_groups(members.join(excerpts, _EXCERPT_KEY), ["hub", "down", "across"])
    passage = struct(*_to_arrow_schema(_PASSAGE_SCHEMA).names).alias("passage")
    return (
        tiles.applyInArrow(search, ddl)
        .withColumn("word", explode("words"))
        .groupBy("doc_id", "word")
        .agg(F.min(struct("source_doc_id", "source_extent", passage)).alias("earliest"))
        .select("earliest.passage.*")
        .distinct()
    )


def find_repeated_passages(
    docs: DataFrame,
    config: PassageMatchConfig = PassageMatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per passage in `doc_id` that duplicates one in an earlier `source_doc_id`.

    Both passages are given as half-open UTF-8 byte ranges, along with `n_words` and their
    `similarity`. Passages nested in another passage of the same document are dropped, and
    duplicates within a single document are not reported. Null and short texts yield no passages.
    Rows with a null id are ignored, as are other columns. Rows that share an id are deduplicated,
    keeping the text that sorts last.
    """
    docs = deduplicate_by_id(docs, id_column, text_column)
    with keeping_scope(docs.sparkSession) as retain:
        shared_windows = keep_only_result(
            docs.sparkSession, lambda: _collect_shared_windows(docs, config)
        )
        voted_pairs = _merge_pair_extents(
            _find_voted_candidates(shared_windows, config)
        )
        candidate_docs = materialize(
            _select_candidate_docs(docs, shared_windows, voted_pairs, config)
        )
        pairs = _merge_pair_extents(
            voted_pairs.union(_find_exact_candidates(candidate_docs, config))
        )
        passages = retain(
            _verify_candidates(_with_excerpts(pairs, candidate_docs), config)
        )
        excerpts = retain(
            _with_covered_spans(
                _extract_frequent_excerpts(candidate_docs, config), passages
            )
        )
    passages = passages.union(_find_remaining_passages(excerpts, config))
    sort_keys = "start_byte", desc("end_byte"), "source_doc_id", "source_start_byte"
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = passages.withColumn(
        "reached", F.max("end_byte").over(preceding_rows)
    )
    return with_max_end.filter("reached IS NULL OR reached < end_byte").drop("reached")


def remove_passages(
    docs: DataFrame,
    passages: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove `passages` from each document, returning `doc_id`, `text` and `removed_bytes`."""
    spans = sort_array(collect_list(struct("start_byte", "end_byte"))).alias("spans")
    # Passages are never nested, so sorting by start offset also sorts by end offset.
    gaps_sql = """transform(spans, (span, n) -> string(substr(
        data, coalesce(get(spans, n - 1).end_byte, 0) + 1,
        span.start_byte - coalesce(get(spans, n - 1).end_byte, 0)
    )))"""
    tail_sql = "string(substr(data, element_at(spans, -1).end_byte + 1))"
    return (
        deduplicate_by_id(docs, id_column, text_column)
        .selectExpr("doc_id", "binary(text) AS data")
        .join(passages.groupBy("doc_id").agg(spans), "doc_id", "left")
        .selectExpr(
            "doc_id",
            f"coalesce(array_join({gaps_sql}, '') || {tail_sql}, string(data)) AS text",
            "bigint(length(data) - octet_length(text)) AS removed_bytes",
        )
    )
