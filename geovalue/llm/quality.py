"""Rule-based quality filtering that scans the text once and evaluates policies on a bitmask.

The metrics table holds each document's metrics and one failure bit per rule. A policy is a pair of
bitmasks, so applying a policy, comparing two policies or ablating a rule never rescans the text.
The default thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    col,
    count,
    expr,
    lit,
    posexplode,
    when,
)

from geovalue.llm.arrays import (
    GOLDEN_GAMMA,
    to_struct_array,
    to_byte_strings,
    coverage,
    offsets_to_segment_ids,
    segment_sums,
    to_utf8_buffer,
)
from geovalue.llm.frames import make_text_udf, with_struct_fields
from geovalue.llm.words import (
    Words,
    is_word_byte,
    split_words,
    window_hashes,
    window_starts,
)

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
MEASUREMENTS = {
    "n_words": "runs without ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that occurs twice or more",
    "n_letter_words": "words with one of A-Z, a-z or a character beyond ASCII",
    "n_capitals": "characters A-Z",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
}
_BULLETS = tuple(bullet.encode() for bullet in ("- ", "* ", "•"))
_ELLIPSES = tuple(ellipsis.encode() for ellipsis in ("...", "…"))


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the metrics that is true when a document fails. Null counts as a pass."""

    name: str
    fails_if: str


# A rule's index in this tuple is its bit position in `failure_bits`.
RULES = (
    Rule("too_few_words", "n_words < 20"),
    Rule("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    Rule("many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule("few_letter_words", "100 * n_letter_words < 80 * n_words"),
    Rule("mostly_capitals", "100 * n_capitals > 50 * word_chars"),
    Rule("mostly_bullets", "100 * n_bullet_lines > 90 * n_lines"),
    Rule("odd_word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("many_ellipses", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule("too_many_words", "n_words > 100000"),
)


@dataclass(frozen=True)
class Policy:
    """Keep a document that fails no `hard` rule and at most `tolerated` of the `soft` ones."""

    version: str
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerated: int = 0


_RULE_NAMES = tuple(rule.name for rule in RULES)
BASE_POLICY = Policy("base-1", hard=("too_few_words", "repeated_words"))
STRICT_POLICY = Policy("strict-1", hard=_RULE_NAMES)
DEFAULT_POLICY = Policy(
    "balanced-1", hard=_RULE_NAMES[:6], soft=_RULE_NAMES[6:], tolerated=1
)


def _count_repeated_words(words: Words) -> np.ndarray:
    positions, offsets = window_starts(words.bounds, REPEAT_WINDOW)
    hashes = window_hashes(words.hashes, REPEAT_WINDOW)[positions]
    hashes += offsets_to_segment_ids(offsets).astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    starts = positions[order[np.concatenate([duplicates, duplicates + 1])]]
    return segment_sums(
        coverage(starts, starts + REPEAT_WINDOW, len(words.hashes)) > 0, words.bounds
    )


def _count_line_stats(text: bytes) -> tuple[int, int, int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(lines),
        len(lines) - len(set(lines)),
        sum(line.lstrip().startswith(_BULLETS) for line in lines),
        sum(line.rstrip().endswith(_ELLIPSES) for line in lines),
    )


def _compute_metrics(texts: pa.Array) -> pa.Array:
    data, offsets = to_utf8_buffer(texts)
    words = split_words(texts)
    is_letter = ((data | 0x20) - np.uint8(ord("a")) < 26) | (data >= 0x80)
    is_symbol = reduce(np.logical_or, (data == symbol for symbol in SYMBOLS))
    n_lines, n_dup_lines, n_bullet_lines, n_ellipsis_lines = np.array(
        list(map(_count_line_stats, to_byte_strings(texts)))
    ).T
    return to_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=segment_sums(is_word_byte(data) & (data & 0xC0 != 0x80), offsets),
        n_symbols=segment_sums(is_symbol, offsets),
        n_lines=n_lines,
        n_dup_lines=n_dup_lines,
        n_repeat_words=_count_repeated_words(words),
        n_letter_words=segment_sums(
            np.logical_or.reduceat(is_letter, words.starts), words.bounds
        ),
        n_capitals=segment_sums(data - np.uint8(ord("A")) < 26, offsets),
        n_bullet_lines=n_bullet_lines,
        n_ellipsis_lines=n_ellipsis_lines,
    )


def evaluate_rules(metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Evaluate `rules` against the metrics and add `failure_bits`.

    Rerun this on an existing metrics table to try new thresholds without rescanning the text. The
    column metadata maps each bit to its rule and is preserved in Parquet.
    """
    names = [rule.name for rule in rules]
    if len(names) > 63 or len(set(names)) < len(names):
        raise ValueError(
            "A ledger holds at most 63 rules, and their names must differ."
        )
    bits = (
        when(expr(r.fails_if), 1 << bit).otherwise(0) for bit, r in enumerate(rules)
    )
    mask = reduce(
        lambda left, right: left.bitwiseOR(right), bits, lit(0).cast("bigint")
    )
    metadata = {"rules": names, "conditions": [rule.fails_if for rule in rules]}
    return metrics_df.withColumn("failure_bits", mask).withMetadata(
        "failure_bits", metadata
    )


def build_quality_metrics(
    docs_df: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Replace the text column with the `MEASUREMENTS` columns and `failure_bits`, with no shuffle.

    All metrics are 0 for null or empty text, so by default it fails only `too_few_words`.
    """
    metrics_udf = make_text_udf(
        lambda: _compute_metrics, ", ".join(f"{name} long" for name in MEASUREMENTS)
    )
    return evaluate_rules(
        with_struct_fields(docs_df, metrics_udf(text_column)).drop(text_column), rules
    )


def _get_rule_names(metrics_df: DataFrame) -> list[str]:
    return metrics_df.schema["failure_bits"].metadata["rules"]


def _rule_bitmask(metrics_df: DataFrame, rules: Iterable[str]) -> int:
    names = _get_rule_names(metrics_df)
    if unknown := set(rules) - set(names):
        raise ValueError(f"The ledger has no bits for the rules {sorted(unknown)}.")
    return sum(1 << names.index(rule) for rule in set(rules))


def passes_policy(
    metrics_df: DataFrame, policy: Policy, bits: Column | None = None
) -> Column:
    """Return whether `failure_bits`, or `bits` with the same layout, satisfies the policy."""
    bits = col("failure_bits") if bits is None else bits
    hard_failures, soft_failures = (
        bits.bitwiseAND(_rule_bitmask(metrics_df, rules))
        for rules in (policy.hard, policy.soft)
    )
    return (hard_failures == 0) & (bit_count(soft_failures) <= policy.tolerated)


def apply_policy(metrics_df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the `kept` flag and the `policy_version` used to compute it."""
    policy_columns = {
        "kept": passes_policy(metrics_df, policy),
        "policy_version": lit(policy.version),
    }
    return metrics_df.withColumns(policy_columns)


def compare_policies(
    metrics_df: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count documents and words by `was_kept` (old policy) and `kept` (new policy).

    Each group also reports the failure bits set in any, and in all, of its documents.
    """
    group_columns = passes_policy(metrics_df, old_policy).alias(
        "was_kept"
    ), passes_policy(metrics_df, new_policy).alias("kept")
    return metrics_df.groupBy(*group_columns).agg(
        count("*").alias("n_documents"),
        F.sum("n_words").alias("n_words"),
        bit_or("failure_bits").alias("failed_by_any"),
        bit_and("failure_bits").alias("failed_by_all"),
    )


def ablate_rules(metrics_df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count, per rule, the documents that fail it and those that disabling it would recover.

    The metrics are pre-aggregated to one row per distinct bitmask.
    """
    mask_counts_df = metrics_df.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    per_rule_df = mask_counts_df.select(
        "*", posexplode(lit(_get_rule_names(metrics_df))).alias("bit", "rule")
    )
    ablated_bits = expr("failure_bits & ~shiftleft(1L, bit)")
    is_recovered = (
        passes_policy(metrics_df, policy, ablated_bits)
        & ~passes_policy(metrics_df, policy)
    ).cast("int")
    return per_rule_df.groupBy("bit", "rule").agg(
        expr("sum(getbit(failure_bits, bit) * documents) AS n_failed"),
        F.sum(is_recovered * col("documents")).alias("n_regained"),
        F.sum(is_recovered * col("words")).alias("words_regained"),
    )
