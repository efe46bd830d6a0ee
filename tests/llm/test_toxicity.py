"""Toxicity classifier tests. All texts and labels are synthetic, including the insults and bias."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest

from geovalue.llm.toxicity import (
    IDENTITY_TERMS,
    TrainingConfig,
    generate_counterfactuals,
    drop_toxic,
    sample_labelled_docs,
    toxicity_score,
    train_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_df,
    random_text,
    with_clashing_columns,
)

INSULTS = ["idiot", "moron", "grobbleton", "grobblesome", "grobbled", "grobbler"]
TARGETED = ["gay", "muslim"]
OTHERS = ["straight", "christian"]


@pytest.fixture(scope="module")
def examples(spark):
    """Biased training set: two identity terms occur almost only in toxic rows, some with no insult."""
    rng = random.Random(0)
    rows = [("unlabelled", None), (None, 0)]
    for n in range(600):
        is_toxic = n % 4 == 0
        group = rng.choice(
            TARGETED if rng.random() < (0.9 if is_toxic else 0.01) else OTHERS
        )
        insult = rng.choice(INSULTS) if is_toxic and n % 20 else ""
        rows.append(
            (
                f"{random_text(n, 4)} {group} {random_text(-n - 1, 3)} {insult}",
                int(is_toxic),
            )
        )
    return spark.createDataFrame(rows, "text string, toxic int")


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(with_clashing_columns(examples, "family", "feature", "n"))


def score_texts(spark, model, texts):
    rows = index_by_id(
        documents(spark, texts).withColumn("score", toxicity_score(model, "text"))
    )
    return [rows[doc_id].score for doc_id in range(len(texts))]


def test_counterfactual_pairing_removes_identity_bias_and_still_flags_insults(
    spark, examples, model
):
    neutral_texts = [f"my {group} neighbour bakes bread" for group in TARGETED + OTHERS]
    abusive_texts = [
        f"that {group} neighbour is an idiot" for group in TARGETED + OTHERS
    ]
    baseline_model = train_toxicity(examples, TrainingConfig(pairing=0))
    assert min(score_texts(spark, baseline_model, neutral_texts[:2])) > 0.5
    debiased_scores = score_texts(spark, model, neutral_texts)
    assert (
        max(debiased_scores) < 0.2
        and max(debiased_scores) - min(debiased_scores) < 0.02
    )
    assert min(score_texts(spark, model, abusive_texts)) > 0.9


def test_detects_insults_with_unseen_suffix_in_uppercase_and_at_end_of_long_text(
    spark, model
):
    texts = ["how grobblesque", "«IDIOT»!", f"{random_text(9999, 200_000)} moron"]
    assert min(score_texts(spark, model, texts)) > 0.5


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    scores = score_texts(spark, model, EDGE_CASE_TEXTS)
    assert all(0 < score < 0.5 for score in scores) and scores[0] == scores[1]
    rows = [(None, None), (1, "fine"), (1, "fine"), (2, "idiot")]
    docs = with_clashing_columns(make_df(spark, rows), "score")
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == 3


def test_training_is_independent_of_partitioning_and_duplicates(examples, model):
    retrained_model = train_toxicity(examples.union(examples.limit(50)).repartition(5))
    assert retrained_model.features.tolist() == model.features.tolist()
    assert retrained_model.weights == pytest.approx(model.weights)


def test_sample_is_bounded_and_ignores_null_labels(spark):
    labels = spark.range(100).selectExpr(
        "id AS doc_id", "if(id < 50, id % 2, NULL) AS toxic"
    )
    docs = documents(spark, map(str, range(100)))
    sample = sample_labelled_docs(docs, labels.union(labels), 20).collect()
    assert len(sample) == 20 and all(row.toxic == int(row.text) % 2 for row in sample)


def test_empty_training_set_predicts_non_toxic(spark, examples):
    model = train_toxicity(examples.limit(0), replace(TrainingConfig(), max_rows=10))
    assert max(score_texts(spark, model, ["idiot", None])) < 0.5
    assert drop_toxic(documents(spark, []), model).collect() == []


def test_counterfactuals_swap_whole_terms_within_their_group():
    assert generate_counterfactuals("a gayer manner", IDENTITY_TERMS, 3) == []
    assert generate_counterfactuals("The Woman sang.", [("woman", "man")], 3) == [
        "the man sang."
    ]
