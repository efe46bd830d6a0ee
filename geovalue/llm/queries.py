"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from geovalue.llm import (
    decontamination,
    line_dedup,
    near_dedup,
    pieces,
    quality,
    sharding,
    substring_dedup,
    token_files,
    toxicity,
    warc,
)
from geovalue.llm.tables import read_table, read_tokenizer_file

SHARD_COUNT = 16
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
COMMON_LINE_DOCUMENTS = 10
HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, plus its shard after scaling out by one shard."""
    doc_sizes_df = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'key' AS law",
    )
    sharded_df = sharding.assign_shards(doc_sizes_df, "doc_id", SHARD_COUNT)
    return sharded_df.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", SHARD_COUNT + 1)
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with parity and round-trip checks."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode_pieces(docs_df, read_tokenizer_file(PIECE_MODEL)).drop("text")


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the 20% holdout."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    config = toxicity.TrainingConfig()
    sample = toxicity.sample_labelled_docs(
        docs_df, labels_df.filter(f"NOT {HELD_OUT}"), config.max_rows
    )
    return toxicity.train_toxicity(sample, config)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it was held out from training."""
    score = toxicity.toxicity_score(fit_toxicity_model(spark, data_dir), "text")
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", score.alias("score")
    )
    return scored_df.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", "int(score >= 0.5) AS predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 or more words duplicated exactly or nearly from an earlier document."""
    return substring_dedup.find_repeated_passages(
        read_table(spark, data_dir, "documents")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster at 85% similarity on five-word shingles."""
    docs_df = read_table(spark, data_dir, "documents")
    return near_dedup.find_near_duplicate_components(
        docs_df, near_dedup.SimilarityConfig(percent=85)
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents; return line counts and a hash of the result."""
    docs_df = read_table(spark, data_dir, "documents")
    cleaned_df = line_dedup.with_deduplicated_lines(docs_df, COMMON_LINE_DOCUMENTS)
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", digest)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds a benchmark item, as it is or with other values filled in."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs_df, benchmark_df)
