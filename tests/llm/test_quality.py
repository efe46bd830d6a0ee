from __future__ import annotations

import pytest

from geovalue.llm import quality
from tests.llm.support import (
    documents,
    random_words,
    make_df,
    random_text,
    with_clashing_columns,
)

LINES = [random_text(n, 6) for n in range(10)]
# Synthetic low-quality texts. Each fails only the rule named by its key.
FAILING_TEXTS = {
    "too_few_words": random_text(1, 19),
    "repeated_words": f"{random_text(1, 8)} {random_text(2, 37)} {random_text(1, 8)}",
    "many_symbols": random_text(1, 29) + "#|>",
    "few_letter_words": f"{random_text(1, 19)} 1111 2222 3333 4444 5555",
    "mostly_capitals": random_text(1, 30).upper(),
    "mostly_bullets": "\n".join(f" •{line}" for line in LINES),
    "odd_word_length": " ".join(word * 3 for word in random_words(1, 30)),
    "repeated_lines": "\n".join([*LINES[:4], *["same"] * 4]),
    "many_ellipses": "... \n".join(LINES),
    "too_many_words": random_text(1, 100_001),
}
BORDERLINE_PASSING_TEXTS = [
    random_text(1, 20),
    f"{random_text(1, 9)} {random_text(2, 42)} {random_text(1, 9)}",
    random_text(1, 30) + "#|>",
]
TWO_SOFT_FAILURES = FAILING_TEXTS["repeated_lines"].replace("same", "same…")


def test_handles_nulls_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = make_df(spark, [(None, None), (1, ""), (1, ""), (2, " \n ")])
    metrics_df = quality.build_quality_metrics(
        with_clashing_columns(docs, "n_words", "failure_bits", "kept")
    )
    result_df = quality.apply_policy(metrics_df).select(
        *quality.MEASUREMENTS, "failure_bits", "kept"
    )
    assert list(map(tuple, result_df.collect())) == [(*[0] * 10, 1, False)] * 4
    assert (
        quality.ablate_rules(
            quality.build_quality_metrics(documents(spark, []))
        ).collect()
        == []
    )
