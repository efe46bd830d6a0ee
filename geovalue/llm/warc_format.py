"""WARC 1.1 (ISO 28500) record serialisation and a reader that recovers from corruption."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

MAX_RECORD_BYTES = 1 << 30
_MAX_HEADER_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 13
_READ_AHEAD_BYTES = 1 << 22
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A valid record and its byte range in the archive. Field names are lower-cased."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range with no valid record, and the first validation check that failed in it."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The message identifies the failed check."""


def format_record(
    fields: Mapping[str, object], block: bytes, compress: bool = True
) -> bytes:
    """Serialise a record with its length and block digest, as one gzip member if `compress`."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    return zlib.compress(record, 4, _GZIP_WBITS) if compress else record


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the `Name: value` fields that follow the first line of a WARC or HTTP header."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    parts = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip(" \t")
        for name, colon, value in parts
        if colon
    }


class _BufferedReader:
    """A random-access file reader backed by a single bounded buffer."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self.size = file, file.size()
        self._start, self._buffer = 0, b""

    def read(self, offset: int, count: int) -> bytes:
        stop = min(offset + count, self.size)
        if offset >= stop:
            return b""
        if offset < self._start or stop > self._start + len(self._buffer):
            read_size = min(max(count, _READ_AHEAD_BYTES), self.size - offset)
            self._start, self._buffer = offset, self._file.read_at(read_size, offset)
        return self._buffer[offset - self._start : stop - self._start]


def _digest_matches(labelled_digest: str, block: bytes) -> bool:
    """Check `block` against a base16 or base32 digest. Unknown algorithms always pass."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    if value == digest.hex():
        return True
    return value.rstrip("=") == base64.b32encode(digest).decode().rstrip("=").lower()


def _read_plain_record(reader: _BufferedReader, offset: int, max_bytes: int) -> Record:
    prefix = reader.read(offset, _CHUNK_BYTES)
    if not _VERSION_LINE.match(prefix):
        raise _CorruptRecordError("no_version_line")
    if _BLANK_LINE not in prefix:
        prefix = reader.read(offset, _MAX_HEADER_BYTES)
    header, terminator, _ = prefix.partition(_BLANK_LINE)
    fields = parse_fields(header)
    if (
        not terminator
        or not _REQUIRED_FIELDS <= fields.keys()
        or _VERSION_LINE.search(header, 1)
    ):
        raise _CorruptRecordError("bad_header")
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("bad_length")
    size = int(fields["content-length"])
    block_start = offset + len(header) + len(_BLANK_LINE)
    stop = block_start + size + len(_BLANK_LINE)
    if stop > reader.size:
        raise _CorruptRecordError("truncated")
    if size > max_bytes:
        raise _CorruptRecordError("too_large")
    if reader.read(block_start + size, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("bad_length")
    block = reader.read(block_start, size)
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("bad_digest")
    return Record(offset, stop - offset, fields, block)


def _read_gzip_member(
    reader: _BufferedReader, offset: int, max_bytes: int
) -> list[Record]:
    """Read all records in one gzip member. Each reports the member's offset and length."""
    decompressor, content, stop = zlib.decompressobj(_GZIP_WBITS), bytearray(), offset
    while not decompressor.eof:
        if not (compressed := reader.read(stop, _CHUNK_BYTES)):
            raise _CorruptRecordError("truncated")
        try:
            content += decompressor.decompress(compressed)
        except zlib.error as error:
            raise _CorruptRecordError("bad_gzip") from error
        if len(content) > max_bytes:
            raise _CorruptRecordError("too_large")
        stop += len(compressed) - len(decompressor.unused_data)
    member_reader = _BufferedReader(pa.BufferReader(content))
    records = [_read_plain_record(member_reader, 0, max_bytes)]
    while (next_offset := records[-1].offset + records[-1].length) < member_reader.size:
        records.append(_read_plain_record(member_reader, next_offset, max_bytes))
    return [record._replace(offset=offset, length=stop - offset) for record in records]


def _find_next_record_start(reader: _BufferedReader, offset: int) -> int:
    """Return the offset of the next gzip member or version line, or the file size if none."""
    for chunk_start in range(offset, reader.size, _CHUNK_BYTES):
        if match := _RECORD_START.search(
            reader.read(chunk_start, _CHUNK_BYTES + len(b"WARC/1.1\r\n"))
        ):
            return chunk_start + match.start()
    return reader.size


def recover_records(
    file: pa.NativeFile, max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | Gap]:
    """Yield an archive's valid records and the gaps between them, together covering every byte.

    Validation checks the gzip checksum, version line, required fields, length, trailing blank lines
    and block digest. After a failure, scanning resumes at the next byte, so a corrupt length cannot
    cause later records to be skipped. A record or gzip member larger than `max_bytes` is a gap.
    """
    reader = _BufferedReader(file)
    offset, gap = 0, None
    while offset < reader.size:
        try:
            if reader.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                records = _read_gzip_member(reader, offset, max_bytes)
            else:
                records = [_read_plain_record(reader, offset, max_bytes)]
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_record_start(reader, offset + 1)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from records
        offset, gap = offset + records[0].length, None
    if gap:
        yield gap._replace(length=offset - gap.offset)
