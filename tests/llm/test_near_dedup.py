from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from geovalue.llm import setsketch
from geovalue.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from geovalue.llm.neighbourhoods import find_connecting_edges
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    apply_random_edits,
    random_words,
    make_df,
    random_text,
    with_clashing_columns,
)


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def component_labels(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_clusters(sets: list[set], percent: int) -> list[int]:
    pairs = combinations(
        [(i, elements) for i, elements in enumerate(sets) if elements], 2
    )
    similar_pairs = (
        (i, j)
        for (i, a), (j, b) in pairs
        if (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
    )
    return component_labels(len(sets), similar_pairs)


def build_corpus() -> list[str | None]:
    base = random_words(1, 150)
    boilerplate = random_words(2, 90)
    long_doc = random_words(3, 70_000)
    chain = [random_words(4, 200)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 1000 + step, 2))
    word_lists = [
        *(apply_random_edits(base, n, 1 + n % 4) for n in range(120)),
        *(boilerplate + random_words(100 + n, 5 + n) for n in range(40)),
        *chain,
        *(random_words(5, count) for count in (21, 24, 29)),
        long_doc,
        apply_random_edits(long_doc, 6, 50),
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two three",
        "É",
        "é",
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [80, 85])
def test_components_match_brute_force(spark, cluster_limits, percent):
    texts = build_corpus()
    sets = list(map(shingles, texts))
    rows = index_by_id(
        find_near_duplicate_components(
            documents(spark, texts), SimilarityConfig(percent), block_sets=16
        )
    )
    labels = brute_force_clusters(sets, percent)
    expected = [(n, len(sets[n]), label, label == n) for n, label in enumerate(labels)]
    assert [tuple(rows[n]) for n in range(len(texts))] == expected


def test_connecting_edges_give_exact_components_for_varied_neighbourhoods(spark):
    rng, sets = random.Random(1), []
    for neighbourhood_id in range(6):
        centres = [rng.sample(range(60), 30) for _ in range(1 + neighbourhood_id // 2)]
        for _ in range(60):
            centre = set(rng.choice(centres))
            perturbed = centre ^ set(rng.sample(range(60), rng.randint(2, 7)))
            sets.append({100 * neighbourhood_id + element for element in perturbed})
    table = {
        "id": range(360),
        "hood": np.arange(360) // 60,
        "elements": list(map(list, sets)),
    }
    edges = find_connecting_edges(
        spark.createDataFrame(pa.table(table)), 80, block_sets=9
    ).collect()
    assert component_labels(360, edges) == brute_force_clusters(sets, 80)


def test_handles_duplicate_ids_null_ids_and_column_collisions(spark):
    text = random_text(1, 40)
    rows = [(None, text), (3, text), (3, text), (5, text), (7, None), (7, "other")]
    docs = with_clashing_columns(
        make_df(spark, rows), "kept", "node", "id", "registers"
    )
    components = sorted(map(tuple, find_near_duplicate_components(docs).collect()))
    assert components == [(3, 36, 3, True), (5, 36, 3, False), (7, 1, 7, True)]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and deduplicated_df.count() == 5


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicate_components(documents(spark, [])).collect() == []


def build_sketch(elements: np.ndarray, num_registers: int = 2048) -> np.ndarray:
    return setsketch.compute_sketches(
        elements, np.array([0, len(elements)]), num_registers
    )


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(0, 1 << 64, 900, np.uint64)
    merged = setsketch.merge(build_sketch(elements[:500]), build_sketch(elements[300:]))
    assert np.array_equal(
        setsketch.merge(merged, build_sketch(elements[:0])), build_sketch(elements)
    )


@pytest.mark.parametrize(
    "first, start", [(1000, 0), (900, 100), (1000, 700), (600, 400), (500, 500)]
)
def test_joint_estimate_approximates_jaccard_similarity(first, start):
    elements = np.random.default_rng(1).integers(0, 1 << 64, 1000, np.uint64)
    left, right = elements[:first], elements[start:]
    sizes = np.array([[len(left)], [len(right)]])
    comparison = setsketch.SketchComparison.of(
        build_sketch(left), sizes[0], build_sketch(right), sizes[1]
    )
    similarity = (first - start) / 1000
    assert comparison.similarity()[0] == pytest.approx(similarity, abs=0.03)
    assert comparison.could_reach(0.8, 18)[0] == (similarity >= 0.8)
