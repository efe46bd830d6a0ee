"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the schema of `docs`. Duplicate rows are kept or dropped together. Rows with a
null id are never matched against other documents or the benchmark. Null or empty text passes
through unchanged and encodes to no token ids. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from geovalue.llm.decontamination import drop_contaminated
from geovalue.llm.line_dedup import strip_common_lines
from geovalue.llm.near_dedup import drop_near_duplicates
from geovalue.llm.pieces import encode_pieces
from geovalue.llm.queries import COMMON_LINE_DOCUMENTS, PIECE_MODEL, fit_toxicity_model
from geovalue.llm.tables import read_table, read_tokenizer_file
from geovalue.llm.toxicity import drop_toxic
from geovalue.scratch import keep_only_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in `sf_dir`."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents, and drop documents with no other lines."""
    cleaned_df = strip_common_lines(docs, COMMON_LINE_DOCUMENTS)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with a parity check and a round-trip decode."""
    encoded_df = encode_pieces(
        docs.select("doc_id", "text"), read_tokenizer_file(PIECE_MODEL)
    )
    return encoded_df.drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keep_only_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
