"""Synthetic documents and helpers for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\v\f",
    "one",
    "One  two\tTHREE",
    " leading and trailing ",
    "Ünïcödé ß İ 中文 🙂 é     \u0085 end",
    "nul \x00 and \x1c control",
    "<s> </s> <unk> <0x41> <|endoftext|> <|ENDOFTEXT|>",
    "It's 3.5%, isn't IT? Mr.X, a.. b,, .c 'S x'S.",
    "x" * 5000,
    "again " * 400,
]


def random_words(seed: int, count: int) -> list[str]:
    """Generate random pseudo-words. Different seeds share almost no word n-grams."""
    rng = random.Random(seed)
    syllables = ["ba", "de", "fi", "go", "ku", "la", "mé", "ni", "po", "ru", "sa", "tö"]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    rng, words = random.Random(seed), list(words)
    for i in range(num_edits):
        pos = rng.randrange(len(words))
        new_word = f"edit{seed}x{i}"
        words[pos : pos + 1] = rng.choice([[new_word], [], [words[pos], new_word]])
    return words


def make_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts))


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add null columns that collide with an operator's own, and one whose name needs escaping."""
    null_exprs = (f"string(NULL) AS {name}" for name in names)
    return df.selectExpr("*", *null_exprs, "7 AS `odd.name ``x`")


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
