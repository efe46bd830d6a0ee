"""Adaptive context-mixing range coder for blocks of token ids.

Each block starts from a fresh model, so it can be decoded independently. This also allows NumPy to
vectorize across a few thousand blocks, one position at a time, with one array element per block.

Block layout: header (id count, alphabet size in bytes, CRC-32 of the ids), alphabet, range-coded
payload, and a CRC-32 of all preceding bytes. The alphabet lists the block's distinct ids, and the
model operates on indices into it.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence

import numpy as np

from geovalue.llm.arrays import sizes_to_offsets, changes, concat_ranges

MAX_BLOCK_IDS = 1 << 14
_HEADER, _HEADER_BYTES = "<III", 12
# Probabilities are fixed-point, scaled by 2 ** 24. Orders 1 and 2 together get at most 63/64.
_SCALE_BITS = 24
_SCALE = 1 << _SCALE_BITS
_MAX_WEIGHT = _SCALE - _SCALE // 64
_REWEIGHT_INTERVAL = 32
_ORDER_2_SLOTS = 1 << 10
_WORD_RANGE = np.uint64(1 << 32)


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _ContextMixingModel:
    """Model each symbol's probability as a weighted sum of three predictions.

    Order 0 uses the symbol's frequency in the block so far, updated at increasing intervals.
    Orders 1 and 2 each predict the symbol that last followed the same one- or two-symbol context.
    Their weights track their recent hit rates, and order 0 gets the remaining weight. Per-symbol
    state is packed into a single row because cache misses are the bottleneck.
    """

    def __init__(self, alphabet_sizes: Sequence[int]) -> None:
        self._sizes = np.asarray(alphabet_sizes)
        num_blocks = len(alphabet_sizes)
        self._origins = sizes_to_offsets(self._sizes)[:-1]
        table = np.zeros((self._sizes.sum(), 4), np.uint16)
        self._rows = table.view(np.uint64).ravel()
        self._below, self._seen, self._after_one, self._rank = table.T
        self._seen[:], self._rank[:] = 1, concat_ranges(
            np.zeros_like(self._sizes), self._sizes
        )
        self._after_two = np.zeros(num_blocks * _ORDER_2_SLOTS, np.uint16)
        self._slot = self._slot_origins = np.arange(num_blocks) * _ORDER_2_SLOTS
        self._last_place = self._origins
        self._last = np.zeros(num_blocks, np.uint16)
        self._predicted = np.zeros((2, num_blocks), np.uint16)
        self._weights = np.full((2, num_blocks), _SCALE // 16, np.int32)
        self._hits = np.zeros((_REWEIGHT_INTERVAL, 2, num_blocks), bool)
        self._position = 0

    def recount(self, symbols: np.ndarray) -> None:
        """Update the order-0 frequencies with the symbols seen since the last call."""
        indices = (_blocked_transpose(symbols) + self._origins[:, None]).ravel()
        freqs = (
            2 * np.bincount(indices, minlength=len(self._seen)).astype(np.int32)
            + self._seen
        )
        cum_freqs = np.cumsum(freqs, dtype=np.int32) - freqs
        self.count_origins = cum_freqs[self._origins]
        self.totals = np.diff(self.count_origins, append=cum_freqs[-1:] + freqs[-1:])
        self._seen[:], self._below[:] = freqs, cum_freqs - np.repeat(
            self.count_origins, self._sizes
        )
        self._share_out()

    def symbols_by_count(self) -> np.ndarray:
        return np.repeat(self._rank, self._seen)

    def _share_out(self) -> None:
        self._unit = (_SCALE - self._weights[0] - self._weights[1]) // self.totals

    def _reweigh(self) -> None:
        self._hits[:, 0] &= ~self._hits[:, 1]
        hits = self._hits.view(np.uint8).sum(axis=0, dtype=np.uint8)
        self._weights += (
            hits * np.int32(_MAX_WEIGHT // _REWEIGHT_INTERVAL) - self._weights >> 2
        )
        self._share_out()

    def _look_up(self, indices: np.ndarray) -> np.ndarray:
        return self._rows.take(indices, mode="clip").view(np.uint16)

    def locate(self, code_values: np.ndarray) -> np.ndarray:
        """Map each block's code value to an order-0 cumulative frequency of the encoded symbol."""
        (order1, order2), weights = self._predicted, self._weights
        starts = self._unit * self._look_up(self._origins + self._predicted)[:, ::4]
        starts += weights[::-1] * np.array([order2 <= order1, order1 < order2])
        skipped = np.minimum(np.maximum(code_values, starts) - starts, weights)
        return ((code_values - skipped[0] - skipped[1]) / self._unit).astype(np.int32)

    def learn(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model and return each symbol's interval (start, width) before the update."""
        indices = self._origins + symbols
        self._after_one[self._last_place] = self._after_two[self._slot] = symbols
        cum_freqs, freqs, successor, _ = self._look_up(indices).reshape(-1, 4).T
        hits = np.equal(
            symbols,
            self._predicted,
            out=self._hits[self._position % _REWEIGHT_INTERVAL],
        )
        weights_below = self._weights * (symbols > self._predicted)
        hit_weights = self._weights * hits
        start = self._unit * cum_freqs + weights_below[0] + weights_below[1]
        width = self._unit * freqs + hit_weights[0] + hit_weights[1]

        self._slot = self._slot_origins + (
            self._last * 1265 + symbols & _ORDER_2_SLOTS - 1
        )
        self._predicted[0] = successor
        self._after_two.take(self._slot, mode="clip", out=self._predicted[1])
        self._last, self._last_place, self._position = (
            symbols,
            indices,
            self._position + 1,
        )
        if self._position % _REWEIGHT_INTERVAL == 0:
            self._reweigh()
        return start.astype(np.uint64), width.astype(np.uint64)


def _recount_intervals(length: int) -> list[tuple[slice, range]]:
    """Return (positions to count, positions to code next) for each order-0 frequency update."""
    edges = [
        0,
        0,
        *(n for n in (128, 384, 1024, *range(2048, length, 2048)) if n < length),
        length,
    ]
    return [(slice(a, b), range(b, c)) for a, b, c in zip(edges, edges[1:], edges[2:])]


def _encode_symbols(model: _ContextMixingModel, symbols: np.ndarray) -> list[bytes]:
    num_blocks = symbols.shape[1]
    low, carries = np.zeros(num_blocks, np.uint64), np.zeros(num_blocks, np.uint64)
    span = ~low
    block_id_chunks, word_chunks = [], []

    def emit_words(blocks: np.ndarray) -> None:
        block_low = low[blocks]
        block_id_chunks.append(blocks.astype(np.uint16))
        word_chunks.append(carries[blocks] << 32 | block_low >> 32)
        low[blocks], carries[blocks] = block_low << 32, 0
        span[blocks] <<= 32

    for prev_interval, positions in _recount_intervals(len(symbols)):
        model.recount(symbols[prev_interval])
        for position in positions:
            start, width = model.learn(symbols[position])
            span >>= _SCALE_BITS
            start *= span
            low += start
            carries += low < start
            span *= width
            emit_words((span < _WORD_RANGE).nonzero()[0])
    emit_words(np.arange(num_blocks))
    emit_words(np.arange(num_blocks))

    block_ids, words = np.concatenate(block_id_chunks), np.concatenate(word_chunks)
    word_chunks.clear()
    words = words.take(np.argsort(block_ids, kind="stable"))
    while len(overflowing := np.flatnonzero(words >= _WORD_RANGE)):
        words[overflowing] -= _WORD_RANGE
        words[overflowing - 1] += 1
    ends = np.cumsum(np.bincount(block_ids))[:-1]
    return [payload.tobytes() for payload in np.split(words.astype("<u4"), ends)]


def _decode_symbols(
    model: _ContextMixingModel, payloads: Sequence[bytes], length: int
) -> np.ndarray:
    words = np.frombuffer(b"".join(payloads), "<u4")
    cursor = sizes_to_offsets([len(payload) // 4 for payload in payloads])[:-1] + 2
    remainder = words[cursor - 2].astype(np.uint64) << 32 | words[cursor - 1]
    span = ~np.zeros(len(payloads), np.uint64)
    symbols = np.empty((length, len(payloads)), np.uint16)
    for prev_interval, positions in _recount_intervals(length):
        model.recount(symbols[prev_interval])
        symbol_lookup = model.symbols_by_count()
        max_cum_freq = model.totals - 1
        for position in positions:
            span >>= _SCALE_BITS
            # Finished blocks keep decoding garbage, so every lookup is clamped to stay in bounds.
            cum_freqs = model.locate((remainder // span).astype(np.int32) & _SCALE - 1)
            symbols[position] = symbol_lookup.take(
                np.minimum(cum_freqs, max_cum_freq) + model.count_origins
            )
            start, width = model.learn(symbols[position])
            remainder -= start * span
            span *= width
            blocks = (span < _WORD_RANGE).nonzero()[0]
            offsets = cursor[blocks]
            remainder[blocks] = remainder[blocks] << 32 | words.take(
                offsets, mode="clip"
            )
            cursor[blocks] = offsets + 1
            span[blocks] <<= 32
    return symbols


def _pack_alphabet(alphabet: np.ndarray) -> bytes:
    """Delta-encode the sorted ids, split them into byte planes and Huffman-code the result."""
    deltas = alphabet.astype("<u4")
    deltas[1:] -= deltas[:-1].copy()
    compressor = zlib.compressobj(wbits=-9, memLevel=5, strategy=zlib.Z_RLE)
    return (
        compressor.compress(deltas.view(np.uint8).reshape(-1, 4).T.tobytes())
        + compressor.flush()
    )


def _unpack_alphabet(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed, -9), np.uint8).reshape(4, -1)
    return planes.T.copy().view("<u4").cumsum(dtype="<u4")


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, processing rows in chunks that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for row in range(0, len(matrix), 32):
        result[:, row : row + 32] = matrix[row : row + 32].T
    return result


def _checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(4, "little")


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Encode up to 65,536 blocks, each containing 1 to `MAX_BLOCK_IDS` vocabulary ids."""
    if not 0 < len(blocks) <= 1 << 16 or not all(
        0 < len(ids) <= MAX_BLOCK_IDS for ids in blocks
    ):
        raise ValueError("There are too many blocks, or one is empty or too long.")
    symbols = np.zeros((len(blocks), max(map(len, blocks))), np.uint16)
    id_to_symbol = np.empty(max(int(ids.max()) for ids in blocks) + 1, np.uint16)
    prefixes, alphabet_sizes = [], []
    for row, ids in zip(symbols, blocks):
        ids = ids.astype("<u4")
        sorted_ids = np.sort(ids)
        alphabet = sorted_ids.compress(changes(sorted_ids))
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        row[: len(ids)] = id_to_symbol.take(ids)
        packed = _pack_alphabet(alphabet)
        prefixes.append(
            struct.pack(_HEADER, len(ids), len(packed), zlib.crc32(ids)) + packed
        )
        alphabet_sizes.append(len(alphabet))
    payloads = _encode_symbols(
        _ContextMixingModel(alphabet_sizes), _blocked_transpose(symbols)
    )
    return [
        prefix + payload + _checksum(prefix + payload)
        for prefix, payload in zip(prefixes, payloads)
    ]


def decode_blocks(blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Decode any subset of encoded blocks into arrays of unsigned 32-bit ids."""
    headers, alphabets, payloads = [], [], []
    for index, block in enumerate(blocks):
        if len(block) < _HEADER_BYTES + 4 or _checksum(block[:-4]) != block[-4:]:
            raise CorruptBlockError(
                f"The bytes of block {index} do not match their checksum."
            )
        length, packed_size, ids_checksum = struct.unpack_from(_HEADER, block)
        headers.append((length, ids_checksum))
        alphabets.append(
            _unpack_alphabet(block[_HEADER_BYTES : _HEADER_BYTES + packed_size])
        )
        payloads.append(block[_HEADER_BYTES + packed_size : -4])
    symbols = _decode_symbols(
        _ContextMixingModel(list(map(len, alphabets))), payloads, max(headers)[0]
    )
    decoded = []
    for row, alphabet, (length, ids_checksum) in zip(
        _blocked_transpose(symbols), alphabets, headers
    ):
        decoded.append(alphabet.take(row[:length]))
        if zlib.crc32(decoded[-1]) != ids_checksum:
            raise CorruptBlockError(
                f"The ids of block {len(decoded) - 1} do not match their checksum."
            )
    return decoded
