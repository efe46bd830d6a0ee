"""A toxicity classifier trained with counterfactual logit pairing (Garg et al., 2019).

Identity terms occur disproportionately in abusive text, so a naive classifier learns to flag any
mention of them. To reduce this bias, each labelled text containing an identity term is paired with
copies that substitute other terms, and the logit difference within each pair is penalised.

The model is a sparse logistic regression over binary unigram, word stem and bigram features. It is
trained on a bounded sample of labelled texts and scores full documents without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    ln,
    when,
    xxhash64,
)

from geovalue.llm.arrays import (
    to_list_array,
    list_offsets,
    offsets_to_segment_ids,
    segment_sums,
    to_utf8_buffer,
)
from geovalue.llm.frames import iter_row_slices, make_text_udf
from geovalue.llm.paired_logistic import fit_paired_logistic, sigmoid
from geovalue.llm.words import (
    distinct_values_by_group,
    find_runs,
    hash_spans,
    shingle_sets,
    window_hashes,
    window_starts,
)
from geovalue.scratch import materialize

# Groups of identity terms that are interchangeable within a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "straight", "homosexual", "heterosexual"),
    ("female", "male", "transgender", "trans", "nonbinary"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    (
        "american",
        "chinese",
        "french",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "russian",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)
_STEM_BYTES = range(4, 11)
# UTF-8 lead byte -> sequence length for the non-ASCII punctuation and symbol blocks.
_SYMBOL_BYTES_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3}


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for feature selection and training.

    Training uses at most `max_rows` labelled rows. A feature must be at least `min_lift` times as
    frequent in toxic rows as in non-toxic rows, so that benign text cannot dilute a score, and its
    likelihood-ratio statistic must reach `min_evidence`. The top `max_features` are selected. Each
    text gets up to `swaps` counterfactuals, and `pairing` weights the squared logit difference
    between the text and each counterfactual.
    """

    max_rows: int = 30_000
    max_features: int = 4096
    min_lift: float = 2.5
    min_evidence: float = 15.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    swaps: int = 3
    pairing: float = 2.0
    lasso: float = 0.02
    ridge: float = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: feature hashes in ascending order, their weights and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every unigram, bigram and stem, and the index of its source text."""
    data, text_offsets = to_utf8_buffer(pc.utf8_lower(texts))
    word_mask = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    for lead_byte, length in _SYMBOL_BYTES_BY_LEAD_BYTE.items():
        word_mask[
            np.add.outer(np.flatnonzero(data == lead_byte), np.arange(length))
        ] = False
    starts, stops = find_runs(word_mask, text_offsets)
    word_offsets = np.searchsorted(starts, text_offsets)
    sizes = stops - starts
    word_hashes = hash_spans(data, starts, sizes)
    text_ids = offsets_to_segment_ids(word_offsets)
    bigram_starts, _ = window_starts(word_offsets, 2)
    indices_by_stem_size = [np.flatnonzero(sizes > size) for size in _STEM_BYTES]
    stem_word_indices = np.concatenate(indices_by_stem_size)
    stem_hashes = ~hash_spans(
        data,
        starts[stem_word_indices],
        np.repeat(_STEM_BYTES, list(map(len, indices_by_stem_size))),
    )
    return (
        np.concatenate(
            [word_hashes, window_hashes(word_hashes, 2)[bigram_starts], stem_hashes]
        ),
        np.concatenate(
            [text_ids, text_ids[bigram_starts], text_ids[stem_word_indices]]
        ),
    )


def _lookup_feature_indices(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `vocabulary` indices of each text's features, and per-text offsets."""
    hashes, text_ids = _extract_features(texts)
    prefix_filter = np.zeros(1 << 18, bool)
    prefix_filter[vocabulary >> 46] = True
    candidates = np.flatnonzero(prefix_filter[(hashes >> 46).view(np.int64)])
    indices = np.minimum(
        np.searchsorted(vocabulary, hashes[candidates]), len(vocabulary) - 1
    )
    is_match = vocabulary[indices] == hashes[candidates]
    return distinct_values_by_group(
        indices[is_match], text_ids[candidates[is_match]], len(texts)
    )


def generate_counterfactuals(
    text: str, term_groups: Sequence[Sequence[str]], count: int
) -> list[str]:
    """Return up to `count` lower-case copies of `text` with its identity terms substituted."""
    term_positions = {
        term: (group, index)
        for group in term_groups
        for index, term in enumerate(group)
    }
    tokens = re.split(r"(\W+)", text.lower())
    if term_positions.keys().isdisjoint(tokens):
        return []

    def substitute_terms(shift: int) -> str:
        replacements = {
            term: group[(index + 1 + shift % (len(group) - 1)) % len(group)]
            for term, (group, index) in term_positions.items()
        }
        return "".join(replacements.get(token, token) for token in tokens)

    return sorted({substitute_terms(len(text) + shift) for shift in range(count)})


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, text_column: str = "text"
) -> DataFrame:
    """Return `text` and `toxic` for at most `max_rows` labelled ids, sampled by `doc_id` hash.

    Null ids and labels are ignored. An id with multiple labels is toxic if any label is toxic.
    """
    labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    sampled_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = docs.select("doc_id", col(text_column).alias("text"))
    return texts.join(broadcast(sampled_labels), "doc_id").drop("doc_id")


def _deduplicate_examples(examples: DataFrame, max_rows: int) -> DataFrame:
    """Deduplicate by label and minimum shingle hash, then sample at most `max_rows` examples.

    This prevents near-duplicate texts from inflating the feature statistics.
    """

    def min_shingle_hash(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, 8)
        return pa.array(
            np.append(shingles.view(np.int64), 0)[offsets[:-1]] * (np.diff(offsets) > 0)
        )

    examples = examples.filter("toxic IS NOT NULL").select(
        coalesce("text", lit("")).alias("text"),
        (col("toxic").cast("int") > 0).cast("int").alias("toxic"),
        make_text_udf(lambda: min_shingle_hash, "bigint")("text").alias("family"),
    )
    examples = materialize(
        examples.groupBy("family", "toxic").agg(F.min("text").alias("text"))
    )
    sampled_keys = (
        examples.drop("text").orderBy(xxhash64("family"), "toxic").limit(max_rows)
    )
    return examples.join(broadcast(sampled_keys), ["family", "toxic"]).select(
        "text", "toxic"
    )


def _select_features(examples: DataFrame, config: TrainingConfig) -> np.ndarray:
    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches):
            hashes, offsets = distinct_values_by_group(
                *_extract_features(batch["text"]), len(batch)
            )
            features, codes, totals = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            toxic_codes = codes[
                batch["toxic"].to_numpy()[offsets_to_segment_ids(offsets)] > 0
            ]
            toxic_counts = np.bincount(toxic_codes, minlength=len(features))
            yield pa.record_batch(
                {"feature": features.view(np.int64), "n": totals, "toxic": toxic_counts}
            )

    def log_likelihood(toxic: Column, total: Column) -> Column:
        return sum(
            when(n > 0, n * ln(n / total)).otherwise(0) for n in (toxic, total - toxic)
        )

    all_toxic, all_rows = map(
        lit, examples.selectExpr("count_if(toxic > 0)", "count(*)").first()
    )
    toxic, total = F.sum("toxic"), F.sum("n")
    alt_log_likelihood = log_likelihood(toxic, total) + log_likelihood(
        all_toxic - toxic, all_rows - total
    )
    null_log_likelihood = log_likelihood(all_toxic, all_rows)
    meets_min_lift = (
        toxic * (all_rows - all_toxic) >= config.min_lift * (total - toxic) * all_toxic
    )
    top_features = (
        examples.mapInArrow(count_features, "feature bigint, n bigint, toxic bigint")
        .groupBy("feature")
        .agg(
            (2 * (alt_log_likelihood - null_log_likelihood)).alias("evidence"),
            meets_min_lift.alias("lifted"),
        )
        .filter(col("lifted") & (col("evidence") >= config.min_evidence))
        .orderBy(desc("evidence"), "feature")
        .limit(config.max_features)
    )
    return np.sort(
        np.array([row.feature for row in top_features.collect()], np.int64).view(
            np.uint64
        )
    )


def _build_training_rows(
    examples: DataFrame, vocabulary: np.ndarray, config: TrainingConfig
) -> pa.Table:
    """Collect each text's features, and the features removed and added by each counterfactual."""

    def get_feature_indices(texts: pa.Array) -> list[list[int]]:
        return to_list_array(*_lookup_feature_indices(texts, vocabulary)).to_pylist()

    index_list_type = pa.list_(pa.int32())
    schema = pa.schema(
        {"toxic": pa.int32(), "has": index_list_type, "lacks": index_list_type}
    )

    def featurise_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches):
            rows = []
            for example, features in zip(
                batch.to_pylist(), get_feature_indices(batch["text"])
            ):
                rows.append({"toxic": example["toxic"], "has": features})
                counterfactuals = generate_counterfactuals(
                    example["text"], config.identity_terms, config.swaps
                )
                for paired_features in (
                    get_feature_indices(pa.array(counterfactuals))
                    if counterfactuals
                    else ()
                ):
                    rows.append(
                        {
                            "has": set(features) - set(paired_features),
                            "lacks": set(paired_features) - set(features),
                        }
                    )
            yield pa.RecordBatch.from_pylist(rows, schema)

    return examples.mapInArrow(
        featurise_batches, "toxic int, has array<int>, lacks array<int>"
    ).toArrow()


def train_toxicity(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the `text` and `toxic` (0 or 1) columns. Other columns are never read.

    Rows with a null label are ignored. If no features are selected, every text scores the smoothed
    base rate, which is below 0.5 when there are no toxic rows.
    """
    examples = _deduplicate_examples(examples, config.max_rows)
    vocabulary = _select_features(examples, config)
    rows = _build_training_rows(examples, vocabulary, config)
    positive, negative = (rows[name].combine_chunks() for name in ("has", "lacks"))
    weights, bias = fit_paired_logistic(
        rows=np.concatenate(
            [
                offsets_to_segment_ids(list_offsets(positive)),
                offsets_to_segment_ids(list_offsets(negative)),
            ]
        ),
        features=np.concatenate(
            [positive.flatten().to_numpy(), negative.flatten().to_numpy()]
        ),
        signs=np.repeat(
            [1.0, -1.0], [len(positive.flatten()), len(negative.flatten())]
        ),
        labels=rows["toxic"].cast(pa.float64()).to_numpy(),
        feature_count=len(vocabulary),
        pairing=config.pairing,
        lasso=config.lasso,
        ridge=config.ridge,
    )
    return ToxicityModel(vocabulary[weights != 0], weights[weights != 0], bias)


def toxicity_score(model: ToxicityModel, text: Column | str) -> Column:
    """Return the probability that `text` is toxic. Null or empty text scores the base rate."""

    def score_batch(texts: pa.Array) -> pa.Array:
        indices, offsets = _lookup_feature_indices(texts, model.features)
        return pa.array(
            sigmoid(
                model.bias + segment_sums(model.weights[indices], offsets, np.float64)
            )
        )

    return make_text_udf(lambda: score_batch, "double")(text)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows whose toxicity score is below `threshold`, preserving all columns."""
    return docs.filter(toxicity_score(model, text_column) < threshold)
