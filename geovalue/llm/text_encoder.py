"""Encode batches of text with any tokenizer from the `tokenizers` library.

If a tokenizer splits on whitespace and discards it, a word's token ids do not depend on context, so
each distinct word is encoded once and cached. If it is also case-insensitive and splits off
trailing punctuation, as most do, `Word,` is assembled from `word` and `,`. Both properties are
checked on sample inputs, and tokenizers without them fall back to encoding whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial
from itertools import chain, product
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from geovalue.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    from_utf8_buffer,
    list_offsets,
    to_utf8_buffer,
)
from geovalue.llm.memo import Encoder, EncodingCache, encode_all, load_tokenizer

_IDS_TYPE = pa.list_(pa.int32())
# Letters in the Latin, Greek and Cyrillic Unicode blocks.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
# ASCII punctuation, excluding characters that tokenizers often treat as part of a word.
_PUNCTUATION = "".join(mark for mark in punctuation if mark not in "'-_")
_WORDS_PER_SEQUENCE = 250
_WHITESPACE_SAMPLES = [
    space.join(
        [
            "",
            "One",
            "2",
            "3",
            "x's",
            "...",
            "!",
            "é",
            "(two",
            "",
            "3.5)",
            "of",
            "the",
            "",
        ]
    )
    for space in " \t\n\v\f\r"
]
_PUNCTUATION_SAMPLES = list(
    map("".join, product(["", "Th", "Éß"], ascii_letters, [*_PUNCTUATION, ".!!"]))
)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    return pa.array(encode_all(tokenizer, texts.to_pylist()), _IDS_TYPE)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Like `_encode_texts`, but batch words to amortize the cost of each `Encoding` object."""
    words = words.to_numpy(zero_copy_only=False).tolist()
    groups = [
        words[i : i + _WORDS_PER_SEQUENCE]
        for i in range(0, len(words), _WORDS_PER_SEQUENCE)
    ]
    encodings = tokenizer.encode_batch(
        groups, is_pretokenized=True, add_special_tokens=False
    )
    token_counts = [
        np.bincount(np.array(encoding.word_ids, int), minlength=len(group))
        for encoding, group in zip(encodings, groups)
    ]
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )
    return to_list_array(
        ids, sizes_to_offsets(np.concatenate([np.empty(0, int), *token_counts]))
    )


def _build_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter that stays within its word to its normalized, pre-tokenized form."""
    letter_map = {}
    for letter in _LETTERS:
        word = f"x{letter}x"
        word = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        parts = (
            tokenizer.pre_tokenizer.pre_tokenize_str(word)
            if tokenizer.pre_tokenizer
            else []
        )
        if len(parts) == 1 and (match := re.fullmatch("x(.+)x", parts[0][0])):
            letter_map[ord(letter)] = match[1]
    return letter_map


def _contains_only(letters: str, words: pa.Array) -> np.ndarray:
    """Return a mask of the words that are non-empty and consist only of `letters`."""
    trimmed_lengths = pc.binary_length(pc.utf8_ltrim(words, letters)).to_numpy()
    return (trimmed_lengths == 0) & (pc.binary_length(words).to_numpy() > 0)


def _build_stem_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build a word encoder that calls the tokenizer's model directly for words of known letters."""
    letter_map = _build_letter_map(tokenizer)
    tokenize = tokenizer.model.tokenize
    letters = "".join(map(chr, letter_map))
    unchanged_letters = "".join(
        letter for letter in letters if letter_map[ord(letter)] == letter
    )

    def encode_with_model(stems: pa.Array) -> pa.ListArray:
        words = stems.to_numpy(zero_copy_only=False)
        needs_mapping = ~_contains_only(unchanged_letters, stems)
        words[needs_mapping] = [
            word.translate(letter_map) for word in words[needs_mapping]
        ]
        ids, offsets = [], [0]
        for tokens in map(tokenize, words.tolist()):
            for token in tokens:
                ids.append(token.id)
            offsets.append(len(ids))
        return to_list_array(pa.array(ids, pa.int32()), np.array(offsets))

    def encode_stems(stems: pa.Array) -> pa.ListArray:
        is_alpha = _contains_only(letters, stems)
        encoded = _encode_words(tokenizer, stems.filter(~is_alpha)), encode_with_model(
            stems.filter(is_alpha)
        )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_alpha, kind="stable"))
        )

    return encode_stems


def _build_split_encoder(
    split: Callable[[pa.Array], pa.ListArray], encode: Encoder
) -> Encoder:
    cached_encode = EncodingCache(encode)

    def encode_parts(texts: pa.Array) -> pa.ListArray:
        parts = split(texts)
        ids = cached_encode(parts.flatten())
        return to_list_array(ids.flatten(), list_offsets(ids)[list_offsets(parts)])

    return encode_parts


def _split_trailing_punctuation(words: pa.Array) -> pa.ListArray:
    """Split words into [lowercased stem, trailing punctuation], or ['', word] if not alphabetic."""
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    is_alpha = _contains_only(_LETTERS, stems)
    data, offsets = to_utf8_buffer(pc.if_else(is_alpha, pc.ascii_lower(words), words))
    part_offsets = np.repeat(offsets, 2)[:-1]
    part_offsets[1::2] += pc.binary_length(stems).to_numpy() * is_alpha
    return to_list_array(
        from_utf8_buffer(data, part_offsets), np.arange(0, len(part_offsets), 2)
    )


def build_text_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder from texts to token ids, without special tokens, truncation or padding."""
    tokenizer = load_tokenizer(tokenizer_json, threads=1)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_texts = partial(_encode_texts, tokenizer)
    encode_words = partial(_encode_words, tokenizer)

    def matches_reference(encode: Encoder, samples: list[str]) -> bool:
        return encode(pa.array(samples)).equals(encode_texts(pa.array(samples)))

    encode_by_stem = _build_split_encoder(
        _split_trailing_punctuation, _build_stem_encoder(tokenizer)
    )
    if matches_reference(encode_by_stem, _PUNCTUATION_SAMPLES):
        encode_words = encode_by_stem
    encode_by_word = _build_split_encoder(pc.ascii_split_whitespace, encode_words)
    return (
        encode_by_word
        if matches_reference(encode_by_word, _WHITESPACE_SAMPLES)
        else encode_texts
    )
