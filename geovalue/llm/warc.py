"""Write web pages to WARC archives and read potentially corrupt archives."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sha2, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geovalue.filesystem import escape_glob
from geovalue.llm.files import (
    commit_manifest,
    create_file,
    open_file,
    require_empty_folder,
)
from geovalue.llm.warc_format import (
    MAX_RECORD_BYTES,
    Gap,
    Record,
    format_record,
    parse_fields,
    recover_records,
)
from geovalue.operators.skew import splittable_join

ARCHIVE_BYTES = 1_000_000_000
MIN_REVISIT_BYTES = 100
ENTRY_SCHEMA = """
    archive string, offset bigint, length bigint, gap_reason string,
    record_type string, record_id string, url string, page_id bigint, refers_to bigint,
    payload_bytes bigint, payload_digest string, fields map<string,string>
"""
_BATCH_BYTES = 4 << 20


def _make_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _sanitise_target_uri(url: str | None) -> str:
    """Escape a URL so it cannot break a header line or be mistaken for a WARC version line."""
    return re.sub(
        r"[\x00-\x20\x7f]|/(?=1\.[01]$)(?<=WARC/)",
        _percent_encode,
        url or "about:blank",
    )


def _percent_encode(match: re.Match) -> str:
    return quote(match[0], safe="")


def _format_page_record(page: dict, date: str, compress: bool) -> bytes:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["url"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _sanitise_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], page["digest"]
            ),
            "WARC-Refers-To-Target-URI": _sanitise_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    return format_record(
        fields, http_header if original else http_header + payload, compress
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an `original` column linking each duplicate to the lowest-id page with its payload."""
    originals = (
        pages.where(f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(
            F.min(struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    joined = splittable_join(pages, originals, ["digest"], "left")
    return joined.withColumn(
        "original", expr("if(original.page_id < page_id, original, NULL)")
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    compress: bool = True,
) -> DataFrame:
    """Write one WARC record per row (`page_id`, `url`, `html`) to an empty or new `folder`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the lowest id is written as a
    response record and higher ids as revisit records. Duplicate rows each produce a record, and a
    row with a null id is always a response. Null html becomes an empty payload, a null URL becomes
    `about:blank`, and other columns are ignored. Output rolls over to a new archive once the
    current one reaches `archive_bytes`. Returns a manifest of `archive`, `n_records` and `n_bytes`.
    """
    folder = require_empty_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    suffix = "warc.gz" if compress else "warc"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        records = (_format_page_record(row, date, compress) for row in rows)
        for file_index, first_record in enumerate(records):
            name = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.{suffix}"
            )
            with create_file(f"{folder}/{name}") as file:
                count, size = 1, file.write(first_record)
                while size < archive_bytes and (record := next(records, None)):
                    count, size = count + 1, size + file.write(record)
            yield pa.record_batch(
                {"archive": [name], "n_records": [count], "n_bytes": [size]}
            )

    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    ).withColumn("digest", sha2("payload", 256))
    records = _with_originals(payloads, min_revisit_bytes)
    # Sort deterministically so that task retries split the records into the same archives.
    manifest = records.sortWithinPartitions("page_id", "digest", "url").mapInArrow(
        write_partition, "archive string, n_records bigint, n_bytes bigint"
    )
    return commit_manifest(manifest, folder)


def _parse_int64(text: str | None) -> int | None:
    value = int(text) if re.fullmatch(r"-?[0-9]{1,19}", text or "") else None
    return value if value is not None and -(1 << 63) <= value < 1 << 63 else None


def _entry_to_row(entry: Record | Gap) -> dict:
    byte_range = {"offset": entry.offset, "length": entry.length}
    if isinstance(entry, Gap):
        return byte_range | {"gap_reason": entry.reason}
    fields = entry.fields
    http_header = b""
    payload = entry.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    if fields["warc-type"] == "revisit":
        digest_match = re.fullmatch(
            r"sha256:(\w{64})", fields.get("warc-payload-digest", "").lower()
        )
        size = _parse_int64(parse_fields(http_header).get("content-length"))
        payload = None
        digest = digest_match and digest_match[1]
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    return byte_range | {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int64(fields.get("page-id")),
        "refers_to": _parse_int64(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "fields": fields,
        "payload": payload,
    }


def scan_archives(
    spark: SparkSession,
    path: str,
    include_payloads: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Return one row per valid record or gap in the `.warc` and `.warc.gz` files under `path`.

    Gap rows contain only a location and a `gap_reason`. `payload_digest` is the hex-encoded SHA-256
    of the payload. Revisit records have no payload and report the size and digest they declare for
    the original. Archives are distributed across tasks by size and streamed one record at a time.
    """
    schema = StructType.fromDDL(
        f"{ENTRY_SCHEMA}, payload binary" if include_payloads else ENTRY_SCHEMA
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (
            name for batch in batches for name in batch["path"].to_pylist()
        ):
            rows, buffered_bytes = [], 0
            with open_file(archive) as file:
                for entry in recover_records(file, max_record_bytes):
                    rows.append({"archive": archive} | _entry_to_row(entry))
                    buffered_bytes += len(rows[-1].get("payload") or b"") + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    archives = reader.option("recursiveFileLookup", True).load(escape_glob(path))
    return archives.select("path").mapInArrow(read_partition, schema)


class RecoveryResult(NamedTuple):
    records: DataFrame
    gaps: DataFrame


def recover_archives(spark: SparkSession, path: str, folder: str) -> RecoveryResult:
    """Scan archives once and write their valid records and a quarantine log of gaps to `folder`.

    The log lists each gap's `archive`, `offset`, `length` and `gap_reason`. The source archives are
    not modified.
    """
    entries = scan_archives(spark, path)
    entries = entries.withColumn(
        "kind", expr("if(gap_reason IS NULL, 'record', 'gap')")
    )
    entries.write.partitionBy("kind").parquet(folder)
    stored_entries = spark.read.schema(entries.schema).parquet(escape_glob(folder))
    return RecoveryResult(
        stored_entries.where("kind = 'record'").drop("kind", "gap_reason"),
        stored_entries.where("kind = 'gap'").select(
            "archive", "offset", "length", "gap_reason"
        ),
    )
