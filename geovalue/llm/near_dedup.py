"""Detect near-duplicate documents with locality-sensitive hashing (LSH) on SetSketch registers.

1. Documents with identical shingle sets are deduplicated, with the lowest id as representative.
2. Representatives are bucketed by register band, and each is paired only with its bucket's lowest id.
3. Candidate pairs are pruned by the joint likelihood of their sketches, then verified on full sets.
4. If a bucket member fails to match the lowest id, it may still match other members. Such buckets
   are merged into neighbourhoods and resolved exactly, so bucket sizes need no cap.

A shingle set contains a text's distinct word shingles, with A-Z lowercased. A text with too few
words forms a single shingle. Text that is null or has no words has an empty set and never matches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, struct

from geovalue.llm.arrays import (
    to_list_array,
    to_struct_array,
    from_utf8_buffer,
    mix64,
    segment_sums,
    to_utf8_buffer,
)
from geovalue.llm.frames import (
    filter_by_ids,
    deduplicate_by_id,
    make_text_udf,
    with_struct_fields,
)
from geovalue.llm.neighbourhoods import SETS_PER_BLOCK, find_connecting_edges
from geovalue.llm.setsketch import SketchComparison, compute_sketches
from geovalue.llm.words import shingle_sets
from geovalue.operators.components import connected_components
from geovalue.operators.skew import splittable_join
from geovalue.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle sets have Jaccard similarity >= `percent`.

    With the default bands, the probability that a pair shares no bucket is 7e-9 at 85% similarity
    and 3e-6 at 80%. A pair is pruned without exact verification only if its sketches make a
    non-match exp(`log_odds`) times more likely than a match.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 5
    log_odds: float = 18.0


def sketch_documents(
    docs: DataFrame, config: SimilarityConfig, text_column: str = "text"
) -> DataFrame:
    """Replace the text with `n_shingles`, a 128-bit shingle set digest and sketch `registers`."""
    register_count = config.bands * config.band_registers

    def sketch_texts(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(pc.ascii_lower(texts), config.shingle_words)
        registers = (
            compute_sketches(shingles, offsets, register_count).ravel().view(np.uint8)
        )
        return to_struct_array(
            n_shingles=np.diff(offsets),
            digest_high=segment_sums(shingles, offsets, np.uint64).view(np.int64),
            digest_low=segment_sums(mix64(shingles), offsets, np.uint64).view(np.int64),
            registers=from_utf8_buffer(
                registers, 2 * register_count * np.arange(len(offsets)), pa.binary()
            ),
        )

    return_type = (
        "n_shingles bigint, digest_high bigint, digest_low bigint, registers binary"
    )
    sketches = with_struct_fields(
        docs, make_text_udf(lambda: sketch_texts, return_type)(text_column)
    )
    return sketches.drop(text_column)


def _build_shingle_sets(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_texts(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(pc.ascii_lower(texts), config.shingle_words)
        return to_list_array(shingles.view(np.int64), offsets)

    elements = make_text_udf(lambda: shingle_texts, "array<bigint>")("text")
    return docs.select(col("doc_id").alias("id"), elements.alias("elements"))


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Add `node`, the lowest id with the same shingle set. Only that document keeps its registers."""
    digest_columns = ["digest_high", "digest_low"]
    representatives = (
        sketches.filter("n_shingles > 0")
        .groupBy(*digest_columns)
        .agg(F.min("doc_id").alias("lowest"))
    )
    return splittable_join(
        sketches, representatives, digest_columns, "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(lowest, doc_id) AS node",
        "if(lowest = doc_id, registers, NULL) AS registers",
    )


def _find_bucket_members(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each member (`src`) of a shared LSH `bucket`, with its `size` and lowest id (`dst`)."""
    band_bytes = 2 * config.band_registers
    members = sketches.selectExpr(
        "id AS src", "registers", f"explode(sequence(0, {config.bands - 1})) AS band"
    ).selectExpr(
        "src",
        f"xxhash64(band, substr(registers, 1 + band * {band_bytes}, {band_bytes})) AS bucket",
    )
    buckets = members.groupBy("bucket").agg(
        F.min("src").alias("dst"), count("*").alias("size")
    )
    return splittable_join(members, buckets.filter("size > 1"), ["bucket"])


def _join_endpoint_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join `attributes` to both endpoints on `id`, as the structs `of_src` and `of_dst`."""
    attribute_struct = struct(*attributes.drop("id").columns)
    for endpoint in "src", "dst":
        endpoint_attributes = attributes.select(
            col("id").alias(endpoint), attribute_struct.alias(f"of_{endpoint}")
        )
        pairs = splittable_join(pairs, endpoint_attributes, [endpoint])
    return pairs


def _filter_pairs_by_sketch(
    pairs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def unpack_sketches(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        registers = (
            to_utf8_buffer(batch.field("registers"))[0]
            .view("<u2")
            .reshape(len(batch), -1)
        )
        return registers, batch.field("n_shingles").to_numpy()

    @arrow_udf("boolean")
    def is_candidate_pair(left: pa.Array, right: pa.Array) -> pa.Array:
        comparison = SketchComparison.of(
            *unpack_sketches(left), *unpack_sketches(right)
        )
        return pa.array(comparison.could_reach(config.percent / 100, config.log_odds))

    return (
        _join_endpoint_attributes(pairs, sketches)
        .filter(is_candidate_pair("of_src", "of_dst"))
        .select("src", "dst")
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, threshold_percent: int
) -> DataFrame:
    intersection_size = "size(array_intersect(of_src.elements, of_dst.elements))"
    total_size = "bigint(size(of_src.elements)) + size(of_dst.elements)"
    is_similar = f"{100 + threshold_percent}L * {intersection_size} >= {threshold_percent} * ({total_size})"
    return (
        _join_endpoint_attributes(pairs, sets).filter(is_similar).select("src", "dst")
    )


def _find_unresolved_edges(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Pair each member with its bucket's lowest id, for buckets that may contain more matches."""
    members = members.filter("size > 2 AND src != dst")
    unresolved_buckets = (
        members.join(edges, ["src", "dst"], "left_anti").select("bucket").distinct()
    )
    return (
        splittable_join(members, unresolved_buckets, ["bucket"])
        .select("src", "dst")
        .distinct()
    )


def find_near_duplicate_components(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    Each connected component of the similarity graph is identified by its lowest id, and that
    document is kept. Rows with a null id are excluded, and duplicate ids are reduced to the row
    with the lexicographic maximum text. Other columns are ignored.
    """
    docs = deduplicate_by_id(docs, id_column, text_column)
    doc_nodes = materialize(
        _with_representatives(materialize(sketch_documents(docs, config)))
    )
    sketches = doc_nodes.selectExpr("doc_id AS id", "n_shingles", "registers").dropna()
    members = materialize(_find_bucket_members(sketches, config))
    candidate_ids = materialize(members.select("src").distinct())
    sets = materialize(
        _build_shingle_sets(filter_by_ids(docs, "doc_id", candidate_ids, True), config)
    )
    pairs = members.filter("src != dst").select("src", "dst").distinct()
    edges = materialize(
        _verify_pairs(
            _filter_pairs_by_sketch(pairs, sketches, config), sets, config.percent
        )
    )

    unresolved_edges = materialize(_find_unresolved_edges(members, edges))
    if not unresolved_edges.isEmpty():
        neighbourhoods = connected_components(unresolved_edges, "dst").selectExpr(
            "node AS id", "component AS hood"
        )
        edges = edges.union(
            find_connecting_edges(
                sets.join(neighbourhoods, "id"), config.percent, block_sets
            )
        )
    components = connected_components(edges, "dst")
    return splittable_join(doc_nodes, components, ["node"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, node) AS component_id",
        "doc_id = component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose id is null or the lowest in its component, preserving all columns."""
    components = find_near_duplicate_components(docs, config, id_column, text_column)
    duplicate_ids = materialize(components.filter("NOT kept").select("doc_id"))
    return filter_by_ids(docs, id_column, duplicate_ids, listed=False)
