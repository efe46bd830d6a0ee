from __future__ import annotations

import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from geovalue.llm import piece_model, pieces
from geovalue.llm.piece_model import build_tokenizer, parse_model
from geovalue.llm.pieces import decode_pieces, encode_pieces
from geovalue.llm.queries import PIECE_MODEL
from geovalue.llm.tables import read_tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_df,
    random_text,
    with_clashing_columns,
)

WHITESPACE_TEXTS = [
    f"{prefix}{' ' * n}{suffix}"
    for n in range(40)
    for prefix, suffix in ("ab", ("", "the"))
]


@pytest.fixture(scope="module")
def model_file() -> bytes:
    return read_tokenizer_file(PIECE_MODEL)


def field(field_number: int, value: int | float | bytes) -> bytes:
    def varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    if isinstance(value, bytes):
        return varint(field_number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(field_number << 3 | 5) + struct.pack("<f", value)
    return varint(field_number << 3) + varint(value)


def build_unigram_model(byte_fallback: bool) -> bytes:
    """Build a serialized SentencePiece unigram model with synthetic scores."""
    rng = random.Random(1)
    normal_pieces = [
        "▁",
        "a",
        "b",
        "c",
        "ab",
        "bc",
        "abc",
        "▁a",
        "▁ab",
        "▁c",
        "ca",
        "aa",
        "<",
        "s",
        ">",
    ]
    entries = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    entries += [(f"<0x{n:02X}>", 0.0, 6) for n in range(256 * byte_fallback)]
    entries += [(text, -rng.uniform(1, 9), 1) for text in normal_pieces]
    piece_fields = (
        field(1, field(1, t.encode()) + field(2, s) + field(3, k))
        for t, s, k in entries
    )
    trainer_spec = field(2, field(3, 1) + field(35, int(byte_fallback)))
    return b"".join(piece_fields) + trainer_spec + field(3, field(1, b"identity"))


def test_edge_case_and_long_texts_match_sentencepiece(spark, model_file):
    texts = [*EDGE_CASE_TEXTS, *WHITESPACE_TEXTS, "a ▁ b▁ c", random_text(1, 150_000)]
    reference = SentencePieceProcessor(model_proto=model_file)
    encoded_df = encode_pieces(documents(spark, texts), model_file)
    rows = index_by_id(encoded_df.withColumn("back", decode_pieces("ids", model_file)))
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        expected = reference.encode(text or "")
        assert (row.ids, row.n_tokens, row.parity) == (expected, len(expected), True)
        assert row.back == reference.decode(expected)
        assert row.round_trip == ("▁" not in (text or ""))


def test_converted_tokenizer_matches_sentencepiece_on_arbitrary_text(model_file):
    reference = SentencePieceProcessor(model_proto=model_file)
    tokenizer = build_tokenizer(parse_model(model_file))

    @settings(max_examples=500, deadline=None, derandomize=True)
    @given(st.text() | st.text(" a-=.\n*e", max_size=80))
    def check(text):
        ids = tokenizer.encode(text).ids
        assert ids == reference.encode(text) and tokenizer.decode(
            ids
        ) == reference.decode(ids)

    check()


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_scoring_and_normalization_match_sentencepiece(spark, byte_fallback):
    model = build_unigram_model(byte_fallback)
    rng = random.Random(2)
    texts = ["".join(rng.choices("aabbcc  é", k=rng.randrange(20))) for _ in range(200)]
    texts += ["<s>", "  ", " a  b ", "a▁ ▁b ▁", "a <0x41> b"]
    reference = SentencePieceProcessor(model_proto=model)
    encoded_df = encode_pieces(documents(spark, texts), model)
    for row in encoded_df.withColumn("back", decode_pieces("ids", model)).collect():
        assert row.ids == reference.encode(row.text), row.text
        assert row.back == reference.decode(row.ids)
    assert encoded_df.filter("parity").count() >= 0.9 * len(texts)


def test_precompiled_normalizer_matches_sentencepiece(spark):
    normalizer_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    model = (
        build_unigram_model(True)
        + normalizer_proto
        + field(3, field(3, 1) + field(4, 1) + field(5, 1))
    )
    texts = ["ａｂ　ｃ", "a\tb\u200b \nc", "ﬁ ① \x01 ab", "a \u00a0 b\u00a0"]
    reference = SentencePieceProcessor(model_proto=model)
    assert parse_model(model).charsmap and parse_model(model).words_are_independent
    for row in encode_pieces(documents(spark, texts), model).collect():
        assert (row.ids, row.parity, row.round_trip) == (
            reference.encode(row.text),
            True,
            False,
        )


def test_parity_mismatch_is_flagged_and_corrected(spark, model_file, monkeypatch):
    monkeypatch.setattr(piece_model, "_merges", lambda _: [])
    rows = index_by_id(
        pieces.encode_pieces(documents(spark, ["the house", ""]), model_file)
    )
    assert [rows[0].parity, rows[1].parity] == [False, True]
    assert rows[0].ids == SentencePieceProcessor(model_proto=model_file).encode(
        "the house"
    )


def test_decode_handles_control_tokens_invalid_utf8_and_null(spark, model_file):
    id_lists = [
        [1, 415, 2134, 2],
        [0, 415],
        [3 + 0xE4, 3 + 0xB8, 415],
        [1, 2],
        [],
        None,
    ]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    reference = SentencePieceProcessor(model_proto=model_file)
    for ids, text in df.select("ids", decode_pieces("ids", model_file)).collect():
        assert text == reference.decode(ids or [])


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, model_file):
    docs = with_clashing_columns(
        make_df(spark, [(None, "a b"), (None, "a b")]), "ids", "Parity"
    )
    first, second = encode_pieces(docs, model_file).collect()
    assert first == second and first.n_tokens == 2 and len(first) == 7
    assert encode_pieces(documents(spark, []), model_file).collect() == []


def test_rejects_truncated_or_unsupported_model(model_file):
    for data in model_file[:-9], b"", model_file + field(2, field(24, 1)):
        with pytest.raises(ValueError):
            parse_model(data)
