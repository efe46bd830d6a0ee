"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

from __future__ import annotations

import pytest

from geovalue.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    flag_contamination,
    to_template,
    tokenize,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_df,
    random_text,
    with_clashing_columns,
)

TEMPLATE = (
    "{0} walks {2} {4} to meet {1} at the lake. If {1} walks {3} {4} less than {0}, how far in "
    "{4} do {0} and {5} walk?"
)
QUESTION = TEMPLATE.format("Tom", "Anna", 12, 3, "miles", "Anna")
SHORT_QUESTION = "which planet has most moons"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, QUESTION),
    (3, SHORT_QUESTION),
    (4, "too short"),
    (5, None),
    (6, ""),
]
BENCHMARK_ITEMS += [(7, "Add 1 2 3 4 5 6 7 8 9 10 11 12 13 14")]
CONTAMINATED_TEXTS = {
    "quoted": QUESTION,
    "shouted": QUESTION.upper().replace(" ", "\n"),
    "in lower case": QUESTION.lower(),
    "in part": QUESTION[:48],
    "with other values": TEMPLATE.format(
        "Mary Ann", "José", "1,500.5", 7, "km", "José"
    ),
    "short": f"So, {SHORT_QUESTION}?",
}
CLEAN_TEXTS = {
    "inconsistent": TEMPLATE.format("Mary", "José", 40, 7, "km", "Peter"),
    "with merged names": TEMPLATE.format("Mary", "Mary", 40, 7, "km", "Mary"),
    "only numbers": "Row " + " ".join(map(str, range(50, 90))),
    "seven words": "miles to meet Anna at the lake",
    "too short": "too short",
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")
    return with_clashing_columns(items, "doc_id", "form")


def test_replaces_values_with_typed_placeholders(spark):
    docs = documents(spark, ["Mary Ann paid $3.50 for 2 KG of Käse, i.e. 10% MORE"])
    assert " ".join(docs.select(to_template(tokenize("text"))).first()[0]) == (
        "<name> paid <unit> <number> for <number> <unit> of <name> i e <number> <unit> more"
    )


def test_flags_contaminated_documents_but_not_near_misses(
    spark, benchmark, cluster_limits
):
    cases = CONTAMINATED_TEXTS | CLEAN_TEXTS
    texts = [
        f"{random_text(1, 30)} {case} {random_text(2, 9)}" for case in cases.values()
    ]
    texts += [f"{random_text(99, 100_000)} {QUESTION}", *EDGE_CASE_TEXTS]
    rows = index_by_id(flag_contamination(documents(spark, texts), benchmark))
    assert [name for n, name in enumerate(cases) if rows[n].contaminated] == list(
        CONTAMINATED_TEXTS
    )
    assert [n for n in range(len(cases), len(texts)) if rows[n].contaminated] == [
        len(cases)
    ]
    assert [n for n, row in rows.items() if row.reparameterised] == [4]
    assert rows[0].coverage == rows[4].coverage == 1 and rows[3].coverage < 0.5


def test_match_reports_changed_values(spark, benchmark):
    docs = documents(spark, [f"a b {CONTAMINATED_TEXTS['with other values']}"])
    (match,) = find_benchmark_matches(docs, benchmark).collect()
    assert (match.item_id, match.first_token, match.quoted, match.consistent) == (
        1,
        2,
        False,
        True,
    )
    changes = {slot.original: slot.found for slot in match.changes}
    assert changes == {
        "tom": "mary ann",
        "anna": "josé",
        "12": "1,500.5",
        "3": "7",
        "miles": "km",
    }


def test_number_sequences_match_only_when_verbatim(spark, benchmark):
    docs = documents(spark, [CLEAN_TEXTS["only numbers"], "0 1 2 3 4 5 6 7 8 9"])
    assert [
        row.doc_id for row in find_benchmark_matches(docs, benchmark).collect()
    ] == [1]


def test_short_items_match_when_quoted_in_full(spark):
    items = [
        "Where was Martin Luther King born?",
        "哪颗行星的卫星最多？",
        "Mary Ann met Tom",
        "你好",
    ]
    items = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    texts = [
        "Ask Mary Ann: Where was Martin Luther King born? Nobody knew.",
        "WHERE WAS MARTIN LUTHER KING BORN",
        "你好，请问哪颗行星的卫星最多呢",
        "and Yesterday Mary Ann met Tom Smith",
        "Where was Albert Einstein born? Where was Martin Luther King",
        "哪颗行星的卫星最少？",
        *EDGE_CASE_TEXTS,
    ]
    matches = find_benchmark_matches(documents(spark, texts), items).filter(
        "contaminated"
    )
    actual = matches.select("doc_id", "item_id", "first_token", "n_tokens").collect()
    assert sorted(map(tuple, actual)) == [
        (0, 0, 1, 4),
        (1, 0, 0, 6),
        (2, 1, 1, 1),
        (3, 2, 1, 3),
    ]


def test_full_reparameterised_match_does_not_require_five_fixed_words(spark):
    items = ["How many minutes are in 3 hours?", "Is 4 times 4 more than 9?"]
    items = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    texts = ["How many minutes are in 7 hours?", "Is 5 times 5 more than 8?"]
    texts += ["How many minutes are in 7 songs?", "Is 5 times 6 more than 8?"]
    rows = index_by_id(flag_contamination(documents(spark, texts), items))
    assert [rows[n].contaminated for n in range(4)] == [True, True, False, False]
    assert rows[0].reparameterised and rows[1].reparameterised


def test_handles_duplicate_rows_column_collisions_and_empty_inputs(spark, benchmark):
    rows = [
        (1, QUESTION),
        (1, QUESTION),
        (2, "clean"),
        (2, "clean"),
        (3, None),
        (None, "no id"),
    ]
    docs = with_clashing_columns(
        make_df(spark, rows), "item_id", "tokens", "contaminated"
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and clean_df.count() == 4
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 6
    assert flag_contamination(documents(spark, []), benchmark).collect() == []
