from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geovalue.llm.alignment import find_shared_passages
from geovalue.llm.arrays import sizes_to_offsets, mix64
from geovalue.llm.compact_windows import find_compact_windows
from geovalue.llm.probes import further_passages, select_rare_probes
from geovalue.llm.source_index import SourceIndex
from geovalue.llm.substring_dedup import find_repeated_passages
from geovalue.session import MAX_GROUP_ROWS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    make_df,
    random_text,
    with_clashing_columns,
)
from tests.support.fixtures import session_settings
from tests.support.plans import measure_io

PASSAGE = random_words(1, 60)
HIDDEN = random_words(2, 50)
CHANGED = random_words(3, 120)


def build_corpus() -> list[str | None]:
    def add_context(seed: int, words: list[str], prefix_length: int = 40) -> list[str]:
        prefix = random_words(1000 + seed, prefix_length)
        suffix = random_words(2000 + seed, 40)
        return [*prefix, f"a{seed}", *words, f"z{seed}", *suffix]

    rng = random.Random(0)
    sentences = [random_words(50 + n, 19) for n in range(5)]
    word_lists = [
        # The earliest documents with this passage's MinHash values contain only 49 of its 50 words.
        *(
            add_context(n, words)
            for n, words in enumerate([HIDDEN[1:], HIDDEN[:-1], HIDDEN, HIDDEN])
        ),
        add_context(4, CHANGED),
        add_context(5, [*CHANGED[:40], "new", *CHANGED[41:80], *CHANGED[81:]]),
        *(add_context(n, PASSAGE) for n in range(6, 36)),
        add_context(36, PASSAGE, prefix_length=80_000),
        *(random_words(3000 + n, 200) for n in range(5)),
        *(sum(rng.choices(sentences, k=12), []) for _ in range(25)),
    ]
    return [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


TEXTS = build_corpus()
ENCODED_TEXTS = [(text or "").encode() for text in TEXTS]


def test_near_duplicates_preceded_by_partial_matches_agree_with_brute_force(spark):
    word_lists = []
    for case in range(12):
        passage = random_words(100 + case, 50)
        for words in (
            passage[1:],
            passage[:-1],
            passage,
            [*passage[:25], "new", *passage[26:]],
        ):
            n = len(word_lists)
            word_lists.append(
                [
                    *random_words(4000 + n, 40),
                    f"a{n}",
                    *words,
                    f"z{n}",
                    *random_words(5000 + n, 9),
                ]
            )
    shingles = [
        np.array(list(map(hash, zip(*(words[n:] for n in range(5))))))
        for words in word_lists
    ]
    expected = {
        (
            doc_id,
            source_id,
            len(" ".join(word_lists[doc_id][: match.start]).encode()) + 1,
            match.similarity,
        )
        for doc_id, text in enumerate(shingles)
        for source_id in range(doc_id)
        for match in find_shared_passages(text, shingles[source_id], 46, 0.8)
    }
    actual = find_repeated_passages(documents(spark, map(" ".join, word_lists)))
    actual = actual.select(
        "doc_id", "source_doc_id", "start_byte", "similarity"
    ).collect()
    assert len(expected) == 12 and set(map(tuple, actual)) == expected


def test_finds_minimum_length_near_duplicates_at_similarity_threshold(spark):
    texts = []
    for case in range(2000):
        words = random_words(10_000 + case, 50)
        texts += [" ".join(words), " ".join([*words[:25], "new", *words[26:]])]
    matches = find_repeated_passages(documents(spark, texts)).collect()
    assert {(row.doc_id - row.source_doc_id, row.similarity) for row in matches} == {
        (1, 41 / 51)
    }
    # All four MinHash values differ with probability (10 / 51) ** 4, or about 3 in 2000 cases.
    assert len(matches) >= 1990


def test_probes_skip_common_lines_and_select_rare_shingle_near_covered_passage():
    text = mix64(np.arange(100, dtype=np.uint64))
    positions = np.arange(100)
    assert not list(
        select_rare_probes(
            text, np.where(positions < 45, 9999, 0), positions >= 0, 46, 0.8
        )
    )
    doc_freqs = np.where(positions < 60, 9999, 2 * (positions == 66))
    assert list(select_rare_probes(text, doc_freqs, positions >= 60, 46, 0.8)) == [
        text[66]
    ]


def test_source_of_every_unresolved_passage_contains_a_probe():
    rng, n_checked = np.random.default_rng(0), 0
    for _ in range(500):
        text, unresolved = rng.integers(0, 60, 40), rng.random(40) < 0.2
        source = np.where(rng.random(40) < 0.15, rng.integers(0, 60, 40), text)
        is_shared = np.isin(np.arange(60), source) | (rng.random(60) < 0.3)
        doc_freqs = (is_shared * rng.integers(2, 99, 60))[text]
        probes = select_rare_probes(text, doc_freqs, unresolved, 10, 0.8)
        for match in find_shared_passages(
            *(mix64(a.view(np.uint64)) for a in (text, source)), 10, 0.8
        ):
            if unresolved[match.start : match.stop].any():
                assert np.isin(
                    probes, np.intersect1d(text[match.start : match.stop], source)
                ).any()
                n_checked += 1
    assert n_checked > 300


def test_source_pruning_preserves_word_coverage():
    rng = np.random.default_rng(1)
    for vocab_size in [4, 30, 1000] * 60:
        text, *noise_texts = mix64(rng.integers(1, vocab_size, (7, 60), np.uint64))
        sources = [np.where(rng.random(60) < 0.2, noise, text) for noise in noise_texts]
        uncovered = rng.random(64) < 0.1
        expected = uncovered.copy()
        actual = uncovered.copy()
        for source in sources:
            for match in find_shared_passages(text, source, 10, 0.8):
                expected[match.start : match.stop + 4] = False
        for _, match in further_passages(text, uncovered, sources, 10, 0.8):
            actual[match.start : match.stop + 4] = False
        assert actual.tolist() == expected.tolist()


def test_bulk_source_pruning_returns_same_passages():
    rng, n_passages = np.random.default_rng(2), 0

    def apply_random_edits(text: np.ndarray, vocab_size: int) -> np.ndarray:
        parts = np.split(text, np.sort(rng.integers(0, len(text), rng.integers(1, 14))))
        if rng.random() < 0.2:
            parts.insert(rng.integers(len(parts)), parts[rng.integers(len(parts))])
        insertions = (
            mix64(rng.integers(1, vocab_size, rng.integers(4), np.uint64))
            for _ in parts
        )
        return np.concatenate(
            [np.append(a[rng.integers(3) :], b) for a, b in zip(parts, insertions)]
        )

    for vocab_size, threshold in [
        (4, 0.8),
        (60, 0.8),
        (400, 0.7),
        (10**9, 0.8),
        (10**9, 0.9),
    ] * 40:
        text = mix64(rng.integers(1, vocab_size, 60, np.uint64))
        sources = [apply_random_edits(text, vocab_size) for _ in range(20)]
        uncovered = rng.random(64) < 0.3
        expected = list(further_passages(text, uncovered, sources, 16, threshold))
        actual = SourceIndex(sources, 16, threshold).further_passages(
            text, uncovered, np.arange(20)
        )
        assert [match[:2] for match in actual] == expected
        n_passages += len(expected)
    assert n_passages > 300


def make_near_duplicates(count: int) -> list[str]:
    """Generate synthetic copies of one text, each with eight words replaced."""
    rng = random.Random(3)
    words = random_words(7, 120)
    edits = [set(rng.sample(range(len(words)), 8)) for _ in range(count)]
    return [
        " ".join(
            f"edit{n}x{pos}" if pos in edit_positions else word
            for pos, word in enumerate(words)
        )
        for n, edit_positions in enumerate(edits)
    ]


def test_written_and_shuffled_rows_scale_linearly_with_near_duplicate_count(spark):
    def measure_dedup_io(count: int):
        docs = documents(spark, make_near_duplicates(count))
        return measure_io(spark, lambda: find_repeated_passages(docs).collect())

    small = measure_dedup_io(100)
    large = measure_dedup_io(400)
    assert large.written_rows < 5 * small.written_rows
    assert large.shuffled_rows < 5 * small.shuffled_rows


def test_passages_are_independent_of_block_and_tile_size(spark, monkeypatch):
    docs = documents(spark, make_near_duplicates(80))
    expected = sorted(find_repeated_passages(docs).collect())
    monkeypatch.setattr("geovalue.llm.substring_dedup._BLOCK_BYTES", 5000)
    with session_settings(spark, {MAX_GROUP_ROWS: 2000}):
        assert sorted(find_repeated_passages(docs).collect()) == expected
    assert len(expected) > 10


def test_handles_duplicate_and_null_ids_column_collisions_and_empty_input(spark):
    text = random_text(1, 50)
    rows = [
        (None, text),
        (-2, text),
        (-2, text),
        (9, text.replace(" ", "\n").replace("a", "A")),
    ]
    docs = with_clashing_columns(
        make_df(spark, rows), "signature", "source_doc_id", "windows"
    )
    (row,) = find_repeated_passages(docs).collect()
    assert (row.doc_id, row.source_doc_id, row.n_words, row.similarity) == (
        9,
        -2,
        50,
        1.0,
    )
    assert find_repeated_passages(documents(spark, [])).collect() == []


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), min_size=1), st.integers(1, 8)
)
def test_compact_windows_partition_subsequences_by_minimum(texts, min_length):
    values = np.array(sum(texts, []), np.uint64)
    offsets = sizes_to_offsets(list(map(len, texts)))
    actual = [
        (i, j, center)
        for _, left, center, right in zip(
            *find_compact_windows(values << 40, offsets, min_length)
        )
        for i in range(left, center + 1)
        for j in range(max(center, i + min_length - 1), right + 1)
    ]
    expected = [
        (i, j, i + values[i : j + 1].argmin())
        for start, stop in zip(offsets, offsets[1:])
        for i in range(start, stop)
        for j in range(i + min_length - 1, stop)
    ]
    assert sorted(actual) == expected


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(1, 12), max_size=25)] * 5)
def test_alignment_covers_common_substring_in_any_context(a, b, common, c, d):
    text, source = (
        mix64(np.array(tokens, np.uint64))
        for tokens in (a + common + b, c + common + d)
    )
    matches = find_shared_passages(text, source, 6, 0.8)
    for start in range(len(a), len(a) + len(common) - 5):
        assert any(
            match.start <= start and start + 6 <= match.stop for match in matches
        )
