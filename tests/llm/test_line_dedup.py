from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from geovalue.llm.line_dedup import (
    build_line_index,
    strip_common_lines,
    load_line_index,
    with_deduplicated_lines,
    remove_indexed_lines,
)
from geovalue.llm.perfect_hash import CountTable, build_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_df,
    with_clashing_columns,
)
from tests.support.plans import executed_plan


def brute_force_line_dedup(
    texts: list[str | None], min_documents: int, min_length: int
) -> list[tuple]:
    def normalize(line: str) -> str:
        return "".join(
            c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r")
        )

    doc_lines = [(text or "").split("\n") for text in texts]
    doc_freq = Counter(
        k
        for lines in doc_lines
        for k in set(map(normalize, lines))
        if len(k) >= min_length
    )
    kept_lines = [
        [line for line in lines if doc_freq[normalize(line)] < min_documents]
        for lines in doc_lines
    ]
    return [
        ("\n".join(k), len(lines), len(lines) - len(k))
        for k, lines in zip(kept_lines, doc_lines)
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(count):
    keys, unknown_keys = np.random.default_rng(count).integers(
        0, 1 << 64, (2, count, 2), np.uint64
    )
    keys[: count // 2, 0] = 7
    data = build_table(keys, np.arange(count) + 1)
    table = CountTable(data)
    assert sorted(table.slots(keys)) == list(range(count))
    assert table.counts(keys).tolist() == list(range(1, count + 1))
    assert not table.counts(unknown_keys).any()
    assert len(data) < 13 * count + 100


@pytest.mark.parametrize("min_length, cache_bytes", [(1, 1 << 20), (3, 0), (0, 300)])
def test_sharded_index_matches_brute_force(spark, tmp_path, min_length, cache_bytes):
    rng = random.Random(0)
    lines = [
        *(f"line {n}" for n in range(150)),
        " LINE 1\r",
        "",
        "  ",
        "éé",
        "ÉÉ",
        " line 2",
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(90)]
    texts += [
        *EDGE_CASE_TEXTS,
        "alone\n" * 50,
        "\n".join(f"line {n}" for n in range(100_000)),
    ]
    docs = documents(spark, texts)
    build_line_index(docs, str(tmp_path), 2, min_length, keys_per_shard=10)
    index = load_line_index(spark, str(tmp_path))
    cleaned_df = docs.select(
        "doc_id", remove_indexed_lines("text", index, 4, cache_bytes).alias("c")
    )
    rows = index_by_id(cleaned_df)
    assert index.shard_count > 10 and "Join" not in executed_plan(cleaned_df)
    assert [tuple(rows[n].c) for n in range(len(texts))] == brute_force_line_dedup(
        texts, 4, min_length
    )
    with pytest.raises(ValueError):
        remove_indexed_lines("text", index, 1)


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    rows = [(1, "menu\nown"), (1, "menu\nown"), (None, "Menu"), (2, None)]
    docs = with_clashing_columns(make_df(spark, rows), "n_lines", "high", "shard")
    cleaned_df = with_deduplicated_lines(docs, min_documents=3).select(
        "doc_id", "kept_text", "n_lines"
    )
    expected = [(1, "own", 2), (1, "own", 2), (None, "", 1), (2, "", 1)]
    assert Counter(map(tuple, cleaned_df.collect())) == Counter(expected)
    stripped_df = strip_common_lines(docs, min_documents=3)
    assert stripped_df.columns == docs.columns
    assert [row[:2] for row in sorted(stripped_df.collect())] == [
        (1, "own"),
        (1, "own"),
        (2, None),
    ]
    assert with_deduplicated_lines(documents(spark, [])).collect() == []
    assert (
        with_deduplicated_lines(documents(spark, ["rare"])).first().kept_text == "rare"
    )
