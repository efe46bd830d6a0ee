"""Parse a SentencePiece model file and convert it to a `tokenizers.Tokenizer`.

Field numbers and defaults follow SentencePiece's published `sentencepiece_model.proto`.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers

SPACE_MARKER = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    charsmap: bytes
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool

    @property
    def words_are_independent(self) -> bool:
        """Whether a text can be split at the space after a word without changing its token ids."""
        return (
            self.add_dummy_prefix
            and (self.remove_extra_whitespaces or not self.charsmap)
            and any(piece.text == SPACE_MARKER for piece in self.pieces)
            and not any(
                SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
            )
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        special_surfaces = {CONTROL: b"", UNKNOWN: self.unknown_surface.encode()}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == BYTE
                else special_surfaces.get(
                    kind, text.replace(SPACE_MARKER, " ").encode()
                )
            )
            for text, _, kind in self.pieces
        ]


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(data[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("The model file is cut short or is no protobuf message.")


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(data, offset)
        else:
            fixed_size = {1: 8, 5: 4}.get(tag & 7)
            size, offset = (
                _read_varint(data, offset) if tag & 7 == 2 else (fixed_size, offset)
            )
            if size is None or offset + size > len(data):
                raise ValueError(
                    "The model file is cut short or is no protobuf message."
                )
            value = data[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def parse_model(data: bytes) -> PieceModel:
    """Parse a `.model` file, rejecting features that `tokenizers` cannot reproduce exactly."""
    pieces, specs = [], {2: {}, 3: {}, 5: {}}
    for field_number, value in _fields(data):
        if field_number == 1:
            piece_fields = dict(_fields(value))
            (score,) = struct.unpack("<f", piece_fields.get(2, bytes(4)))
            pieces.append(
                Piece(piece_fields[1].decode(), score, piece_fields.get(3, NORMAL))
            )
        elif field_number in specs:
            specs[field_number].update(_fields(value))
    trainer, normaliser, denormaliser = specs.values()
    unsupported_checks = {
        "no pieces": not pieces,
        "a word or character model": trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE),
        "the marker at the end of words": trainer.get(24),
        "no marker": not normaliser.get(5, True),
        "a denormaliser": denormaliser.get(2),
        "user-defined or unused pieces": any(
            p.kind in (USER_DEFINED, UNUSED) for p in pieces
        ),
    }
    if unsupported := [
        feature for feature, present in unsupported_checks.items() if present
    ]:
        raise ValueError(
            f"Unsupported SentencePiece model: it has {' and '.join(unsupported)}."
        )
    return PieceModel(
        pieces=tuple(pieces),
        algorithm=trainer.get(3, UNIGRAM),
        byte_fallback=bool(trainer.get(35)),
        unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
        charsmap=normaliser.get(2, b""),
        add_dummy_prefix=bool(normaliser.get(3, True)),
        remove_extra_whitespaces=bool(normaliser.get(4, True)),
    )


def _merges(pieces: tuple[Piece, ...]) -> list[tuple[str, str]]:
    """Return all BPE merges of two pieces into a third, ordered by descending score.

    SentencePiece breaks ties by merging the leftmost pair, which extends a run from the left.
    Ranking the longer left piece first reproduces this behaviour.
    """
    scores = {piece.text: piece.score for piece in pieces if piece.kind == NORMAL}
    ranked_merges = sorted(
        (-score, -split_at, text[:split_at], text[split_at:])
        for text, score in scores.items()
        for split_at in range(1, len(text))
        if text[:split_at] in scores and text[split_at:] in scores
    )
    return [(left, right) for _, _, left, right in ranked_merges]


def _build_normaliser(model: PieceModel) -> normalizers.Normalizer:
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.remove_extra_whitespaces:
        steps.append(
            normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {SPACE_MARKER}]+\z"), "")
        )
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE_MARKER))
    return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer with the model's ids. Control tokens in the input are treated as text."""
    unk_id = next(
        token_id for token_id, piece in enumerate(model.pieces) if piece.kind == UNKNOWN
    )
    if model.algorithm == UNIGRAM:
        # Normalised text has no spaces, so prefixing a piece with one prevents it from matching.
        min_score = min(piece.score for piece in model.pieces if piece.kind == NORMAL)
        vocab = [
            (
                (text, score)
                if kind == NORMAL
                else (text if kind == BYTE else f" {text}", min_score)
            )
            for text, score, kind in model.pieces
        ]
        subword_model = models.Unigram(vocab, unk_id, model.byte_fallback)
    else:
        subword_model = models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(model.pieces)},
            _merges(model.pieces),
            unk_token=model.pieces[unk_id].text,
            fuse_unk=True,
            byte_fallback=model.byte_fallback,
        )
    tokenizer = Tokenizer(subword_model)
    tokenizer.normalizer = _build_normaliser(model)
    tokenizer.decoder = decoders.Sequence(
        [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
            decoders.Strip(" ", int(model.add_dummy_prefix), 0),
        ]
    )
    return tokenizer
