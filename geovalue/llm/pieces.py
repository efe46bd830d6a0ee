"""SentencePiece encoding and decoding of text columns, built on the `tokenizers` library."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from geovalue.llm.arrays import (
    to_list_array,
    to_struct_array,
    from_utf8_buffer,
    list_offsets,
    segment_sums,
    to_utf8_buffer,
)
from geovalue.llm.frames import make_text_udf, with_struct_fields
from geovalue.llm.memo import EncodingCache, encode_all, load_tokenizer
from geovalue.llm.piece_model import (
    SPACE_MARKER,
    PieceModel,
    build_tokenizer,
    parse_model,
)

_ENCODED_SCHEMA = "ids array<int>, n_tokens bigint, parity boolean, round_trip boolean"


class _BatchDecoder:
    """Vectorised decoder that maps token ids to bytes through a lookup table."""

    def __init__(self, model: PieceModel) -> None:
        surfaces = model.surfaces()
        self._count = len(surfaces)
        self._is_silent = np.array([not surface for surface in surfaces])
        strip_leading_space = model.add_dummy_prefix or model.remove_extra_whitespaces
        leading_surfaces = [
            (
                surface[1:]
                if strip_leading_space and piece.text.startswith(SPACE_MARKER)
                else surface
            )
            for piece, surface in zip(model.pieces, surfaces)
        ]
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.binary())

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy().copy()
        offsets = list_offsets(id_lists)
        if len(ids) and not 0 <= ids.min() <= ids.max() < self._count:
            raise ValueError(f"Ids must lie between 0 and {self._count - 1}.")
        starts, stops = offsets[:-1], offsets[1:]
        while len(starts):
            starts, stops = starts[starts < stops], stops[starts < stops]
            is_empty = self._is_silent[ids[starts]]
            ids[starts] += self._count
            starts = starts[is_empty] + 1
            stops = stops[is_empty]
        data, piece_offsets = to_utf8_buffer(self._surfaces.take(ids))
        texts = from_utf8_buffer(data, piece_offsets[offsets], pa.binary())
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array([re.sub(r"[\udc80-\udcff]", "�", text) for text in escaped])


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on the first space after each word.

    The space is dropped because the next segment's dummy prefix replaces it.
    """
    data, offsets = to_utf8_buffer(texts)
    is_split = np.zeros(len(data) + 1, bool)
    prev_bytes = data[:-1]
    is_split[1:-1] = (
        (data[1:] == ord(" "))
        & (prev_bytes != ord(" "))
        & (prev_bytes != SPACE_MARKER.encode()[-1])
    )
    is_split[offsets] = is_split[offsets - 1] = False
    is_start = is_split.copy()
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    removed_counts = np.cumsum(is_split[starts]) - is_split[starts]
    return from_utf8_buffer(
        data[~is_split[:-1]], starts - removed_counts
    ), np.searchsorted(starts, offsets)


def encode_pieces(
    docs_df: DataFrame, model_file: bytes, text_column: str = "text", threads: int = 2
) -> DataFrame:
    """Tokenize texts in batches, using `threads` threads per task, and add `ids` and `n_tokens`.

    `parity` indicates whether the SentencePiece library produces the same ids. If it breaks a score
    tie differently, its ids take precedence. `round_trip` indicates whether the ids decode to the
    original text; it is false if the model normalises the text or the text contains the space
    marker. Both checks run on every row, and no shuffle is required. Null or empty text yields no
    ids.
    """
    model = parse_model(model_file)
    tokenizer_json = build_tokenizer(model).to_str()
    decode = _BatchDecoder(model)
    split_by_word = model.words_are_independent

    def make_encoder():
        tokenizer = load_tokenizer(tokenizer_json, threads)
        sp_processor = SentencePieceProcessor(model_proto=model_file)

        def encode_and_verify(segments: pa.Array) -> pa.Array:
            strings = segments.to_pylist()
            pairs = zip(
                encode_all(tokenizer, strings),
                sp_processor.encode(strings, num_threads=1),
            )
            # Flag a mismatch by caching the bitwise complement of the SentencePiece ids.
            flagged_ids = [
                actual if actual == expected else [~n for n in expected]
                for actual, expected in pairs
            ]
            return pa.array(flagged_ids, pa.list_(pa.int32()))

        cache = EncodingCache(encode_and_verify)

        def encode(texts: pa.Array) -> pa.Array:
            segments, offsets = (
                _split_words(texts)
                if split_by_word
                else (texts, np.arange(len(texts) + 1))
            )
            encoded = cache(segments)
            flagged_ids = encoded.flatten().to_numpy()
            offsets = list_offsets(encoded)[offsets]
            ids = to_list_array(np.maximum(flagged_ids, ~flagged_ids), offsets)
            return to_struct_array(
                ids=ids,
                n_tokens=np.diff(offsets),
                parity=segment_sums(flagged_ids < 0, offsets) == 0,
                round_trip=pc.equal(decode(ids), texts),
            )

        return encode

    return with_struct_fields(
        docs_df, make_text_udf(make_encoder, _ENCODED_SCHEMA)(text_column)
    )


def decode_pieces(ids: Column | str, model_file: bytes) -> Column:
    """Decode an array of token ids to text, returning '' for a null or empty array.

    Control pieces are dropped, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    decoder = _BatchDecoder(parse_model(model_file))

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return decoder(id_lists)

    return decode(ids)
