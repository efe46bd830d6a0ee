from __future__ import annotations

from itertools import accumulate, product
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from geovalue.llm.memo import EncodingCache
from geovalue.llm.queries import WORD_TOKENIZER
from geovalue.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from geovalue.llm.tables import read_tokenizer_file
from geovalue.llm.text_encoder import build_text_encoder
from geovalue.llm.token_files import (
    TokenFile,
    read_token_files,
    write_token_file,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_text,
    with_clashing_columns,
)

RNG = np.random.default_rng(0)


def bits_per_id(ids: np.ndarray) -> float:
    (encoded,) = encode_blocks([ids])
    assert decode_blocks([encoded])[0].tolist() == ids.tolist()
    return 8 * len(encoded) / len(ids)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 5) | st.integers(0, 300_000), min_size=1), min_size=1
    )
)
def test_blocks_round_trip_in_batch_and_individually(blocks):
    encoded = encode_blocks([np.array(ids) for ids in blocks])
    assert [ids.tolist() for ids in decode_blocks(encoded)] == blocks
    assert decode_blocks(encoded[-1:])[0].tolist() == blocks[-1]


def test_separately_encoded_blocks_decode_in_one_batch():
    blocks = [np.array([7]), RNG.integers(0, 50_000, MAX_BLOCK_IDS), np.zeros(900, int)]
    decoded = decode_blocks([encode_blocks([ids])[0] for ids in blocks])
    assert all(map(np.array_equal, decoded, blocks))


def test_each_context_order_improves_compression():
    skewed_ids = RNG.choice(64, 4096, p=[0.5] + [0.5 / 63] * 63)
    order1_ids = np.tile(RNG.permutation(64), 64)
    # Each symbol has several possible successors, but each pair of symbols has exactly one.
    order2_ids = np.tile([0, 0, 1, 0, 2, 0, 3, 1, 1, 2, 1, 3, 2, 2, 3, 3], 256)
    assert bits_per_id(skewed_ids) < 4.7
    assert bits_per_id(order1_ids) < 0.6
    assert bits_per_id(order2_ids) < 0.3


def test_detects_corruption_at_every_byte_offset():
    sink = pa.BufferOutputStream()
    ids = RNG.integers(0, 99, 50).tolist()
    write_token_file(
        sink, [(pa.array([4, 9]), pa.array([ids[:20], ids[20:]]))], block_ids=16
    )
    data = sink.getvalue().to_pybytes()
    assert TokenFile(pa.BufferReader(data)).read(17, 33).tolist() == ids[17:33]
    # Deliberately corrupt the file by flipping one bit at each offset.
    for offset in range(len(data)):
        corrupted = data[:offset] + bytes([data[offset] ^ 0x10]) + data[offset + 1 :]
        with pytest.raises(CorruptBlockError):
            TokenFile(pa.BufferReader(corrupted)).read(0, 50)
    first_block_corrupted = data[:30] + bytes([data[30] ^ 1]) + data[31:]
    assert (
        TokenFile(pa.BufferReader(first_block_corrupted)).read(16, 50).tolist()
        == ids[16:]
    )


def test_per_word_encoding_matches_full_text_encoding():
    tokenizer_json = read_tokenizer_file(WORD_TOKENIZER).decode()
    encode = build_text_encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(st.lists(st.text() | st.text("aAsSİΣé́'.,!?1 \n\x1c "), min_size=1))
    def check(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode(pa.array(texts)).to_pylist() == expected

    check()


def test_non_ascii_characters_match_full_text_encoding():
    tokenizer_json = read_tokenizer_file(WORD_TOKENIZER).decode()
    chars = RNG.choice(list(map(chr, range(0x21, 0x530))), (400, 60, 2))
    texts = [" ".join(map("".join, words)) for words in chars]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert build_text_encoder(tokenizer_json)(pa.array(texts)).to_pylist() == [
        enc.ids for enc in expected
    ]


def test_trailing_punctuation_matches_full_text_encoding():
    tokenizer_json = read_tokenizer_file(WORD_TOKENIZER).decode()
    stems = "", "Word", "Größe", "it's", "b2", "<|endoftext"
    texts = [
        " ".join(map("".join, product([stem], punctuation, punctuation)))
        for stem in stems
    ]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert build_text_encoder(tokenizer_json)(pa.array(texts)).to_pylist() == [
        enc.ids for enc in expected
    ]


@pytest.mark.parametrize("limit, most_calls", [(0, 20_000), (1 << 20, 5100)])
def test_encoding_cache_is_correct_regardless_of_capacity(limit, most_calls):
    cache_misses = []

    def encode(strings: pa.Array) -> pa.ListArray:
        cache_misses.extend(strings.to_pylist())
        return pa.array(
            [list(map(ord, s)) for s in strings.to_pylist()], pa.list_(pa.int32())
        )

    cache = EncodingCache(encode, limit)
    for numbers in RNG.integers(0, 5000, (10, 2000)):
        strings = ["", *map(str, numbers)]
        assert cache(pa.array(strings)).to_pylist() == [
            list(map(ord, s)) for s in strings
        ]
    assert len(cache_misses) <= most_calls


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_corpus_round_trips_in_order(spark, tmp_path, name):
    rows = [(None, "no id"), (-5, "twin"), (-5, "twin"), (-5, "unlike")]
    rows += enumerate(
        [
            *EDGE_CASE_TEXTS,
            random_text(1, 40_000),
            *(random_text(n, 30) for n in range(40)),
        ]
    )
    tokenizer_json = read_tokenizer_file(name).decode()
    output_dir = str(tmp_path / "odd [name] 100%")
    docs = with_clashing_columns(make_df(spark, rows[::-1]), "start", "ids", "file")
    manifest = write_token_files(
        docs, tokenizer_json, 1, output_dir, block_ids=64, text_bytes_per_file=1e5
    )
    assert manifest.count() > 2

    tokenizer = Tokenizer.from_str(tokenizer_json)
    id_lists = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    starts = accumulate(map(len, id_lists), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, id_lists)
    ]
    assert (
        list(map(tuple, read_token_files(spark, output_dir).orderBy("start").collect()))
        == expected
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, tokenizer_json, 1, output_dir)


def test_empty_corpus_writes_no_files(spark, tmp_path):
    tokenizer_json = read_tokenizer_file(WORD_TOKENIZER).decode()
    assert (
        write_token_files(
            documents(spark, []), tokenizer_json, 1, str(tmp_path)
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
