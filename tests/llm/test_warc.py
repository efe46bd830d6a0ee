"""WARC read, write and recovery tests, using synthetic pages and deliberately corrupted archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geovalue.llm.files import create_file
from geovalue.llm.warc import recover_archives, scan_archives, write_archives
from geovalue.llm.warc_format import Gap, Record, format_record, recover_records
from tests.llm.support import random_text, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_record(record_id: int, compress: bool, block: bytes | None = None) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2020-01-01T00:00Z",
    }
    return format_record(
        fields,
        random_text(record_id, 30).encode() if block is None else block,
        compress,
    )


def parse_entries(data: bytes, **options) -> list[str]:
    """Return each record's ID or gap's reason, asserting that the entries cover every input byte."""
    entries = list(recover_records(pa.BufferReader(data), **options))
    spans = list(dict.fromkeys(entry[:2] for entry in entries))
    boundaries = accumulate((length for _, length in spans), initial=0)
    assert [*(offset for offset, _ in spans), len(data)] == list(boundaries)
    return [
        e.reason if isinstance(e, Gap) else e.fields["warc-record-id"] for e in entries
    ]


@settings(max_examples=300, deadline=None)
@given(st.booleans(), st.integers(0, 2500), st.integers(0, 600), st.binary(max_size=40))
def test_recovers_all_intact_records_after_arbitrary_corruption(
    compress, start, length, noise
):
    records = [make_record(record_id, compress) for record_id in range(8)]
    data = b"".join(records)
    offsets = list(accumulate(map(len, records), initial=0))
    intact_ids = {
        str(n)
        for n in range(8)
        if offsets[n + 1] <= start or offsets[n] >= start + length
    }
    assert intact_ids <= set(
        parse_entries(data[:start] + noise + data[start + length :])
    )


@pytest.mark.parametrize(
    "damaged, reason",
    [
        (make_record(1, True)[:-8] + bytes(8), "bad_gzip"),
        (make_record(1, False, b"abc").replace(b"\nabc", b"\nabd"), "bad_digest"),
        (
            make_record(1, False, b"abc").replace(b"Length: 3", b"Length: 90"),
            "bad_length",
        ),
        (
            make_record(1, False, b"abc").replace(b"Length: 3", b"Length: 99999"),
            "truncated",
        ),
        (make_record(1, False).replace(b"WARC-Type", b"WARC-Typo"), "bad_header"),
        (make_record(1, False)[:40], "bad_header"),
        (gzip.compress(b"no record"), "no_version_line"),
        (b"noise" * 5000, "no_version_line"),
        (make_record(1, True, bytes(20_000)), "too_large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_failure_reason(damaged, reason):
    data = make_record(0, True) + damaged + make_record(2, False) + make_record(3, True)
    assert parse_entries(data, max_bytes=10_000) == ["0", reason, "2", "3"]


def test_parses_valid_archive_variants():
    plain_record = make_record(0, False, b"abc")
    sha1 = b"sha1:" + base64.b32encode(hashlib.sha1(b"abc").digest())
    sha1_record = plain_record.replace(
        b"sha256:" + hashlib.sha256(b"abc").hexdigest().encode(), sha1
    )
    folded_header_record = sha1_record.replace(b"WARC/1.1", b"WARC/1.0").replace(
        b"Type: ", b"Type:\r\n "
    )
    assert parse_entries(folded_header_record) == ["0"]
    assert parse_entries(gzip.compress(plain_record + make_record(1, False))) == [
        "0",
        "1",
    ]
    assert parse_entries(make_record(5, False, block=plain_record)) == ["5"]
    assert parse_entries(b"") == []


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_with_revisit_records(
    spark, tmp_path, cluster_limits, compress
):
    duplicate_html = "é" * 50
    short_html = "x" * 99
    long_html = random_text(1, 600_000)
    nested_record = make_record(0, False).decode()
    pages = [
        (7, "http://a/\r\nWARC-Type: x", duplicate_html),
        *[
            (3, None, duplicate_html),
            (3, None, duplicate_html),
            (None, "", duplicate_html),
        ],
        *[
            (8, "http://b/WARC/1.1", short_html),
            (9, "c", short_html),
            (10, "d", None),
            (11, "e", ""),
        ],
        *[(12, "f", long_html), (13, "g", nested_record)],
    ]
    output_dir = tmp_path / "odd [name] 100%"
    pages_df = with_clashing_columns(
        spark.createDataFrame(pages, PAGES_SCHEMA), "digest", "payload"
    )
    manifest = write_archives(
        pages_df, str(output_dir), archive_bytes=1000, compress=compress
    ).collect()
    assert len(manifest) > 2 and sum(row.n_records for row in manifest) == len(pages)

    def expected_row(page_id, _, html):
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 3, None) if page_id == 7 else ("response", None, payload)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        )

    rows = scan_archives(spark, str(output_dir)).collect()
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert Counter(tuple(r[c] for c in columns) for r in rows) == Counter(
        expected_row(*p) for p in pages
    )
    rows_by_page_id = {row.page_id: row for row in rows}
    assert rows_by_page_id[7].fields["warc-refers-to"] == rows_by_page_id[3].record_id


def test_recovery_writes_records_and_reports_gaps(spark, tmp_path):
    (tmp_path / "crawl").mkdir()
    first = make_record(0, True)
    truncated = make_record(1, True)[:90]
    last = make_record(2, True)
    (tmp_path / "crawl" / "one.warc.gz").write_bytes(first + truncated + last)
    records_df, gaps_df = recover_archives(
        spark, str(tmp_path / "crawl"), str(tmp_path / "out")
    )
    assert sorted(row.record_id for row in records_df.collect()) == ["0", "2"]
    assert [(row.offset, row.length) for row in gaps_df.collect()] == [(len(first), 90)]


def test_failed_write_leaves_no_archive_and_can_be_retried(spark, tmp_path):
    path = f"file:{tmp_path}/pages.warc"
    with pytest.raises(ConnectionError), create_file(path) as file:
        file.write(make_record(0, False)[:50])
        raise ConnectionError
    assert not (tmp_path / "pages.warc").exists()
    with create_file(path) as file:
        file.write(make_record(0, False))
    assert [row.record_id for row in scan_archives(spark, str(tmp_path)).collect()] == [
        "0"
    ]
    assert isinstance(
        next(recover_records(pa.OSFile(str(tmp_path / "pages.warc")))), Record
    )


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)).collect()
        == []
    )
    assert scan_archives(spark, str(tmp_path)).collect() == []
