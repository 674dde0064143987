"""Convert ARC records to WARC 1.1 (ISO 28500), and read and write WARC files."""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.llm.support.archives import parse_archives, read_up_to, split_http
from lauter.operators.joins import with_group_totals
from lauter.storage import files

# Maps column names to the header field names in the WARC standard.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "filename": "WARC-Filename",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "truncated": "WARC-Truncated",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
}

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(HEADER_FIELDS, pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def from_arc(records: DataFrame) -> DataFrame:
    """Convert `parse_arc` rows to WARC records, deriving the header fields that ARC lacks.

    Version blocks map to `warcinfo`, HTTP and DNS responses to `response`, and other content to
    `resource`. Bytes without a header are kept as `metadata`, and incomplete records are marked
    as truncated. The record ID is a name-based UUID of the file name, offset, URL and date, so it
    is stable across runs. Dates without seconds are padded, and invalid or missing dates become
    `UNKNOWN_DATE`. Empty input produces empty output.
    """
    url = F.col("url")
    content_type = F.col("content_type")
    is_version_block = url.startswith("filedesc:")
    is_http = F.length("http_head") > 0
    record_type = (
        F.when(url.isNull(), "metadata")
        .when(is_version_block, "warcinfo")
        .when(is_http | url.startswith("dns:"), "response")
        .otherwise("resource")
    )
    uuid_name = F.concat_ws(
        " ", F.substring_index("path", "/", -1), "offset", url, "date"
    )
    fields = {
        "record_type": record_type,
        "record_id": F.concat(F.lit("<urn:uuid:"), _uuid5(uuid_name), F.lit(">")),
        "date": _iso_date(F.col("date")),
        "filename": F.when(is_version_block, F.regexp_replace(url, "^filedesc:/*", "")),
        "target_uri": F.when(
            ~is_version_block, F.replace(url, F.lit(" "), F.lit("%20"))
        ),
        "ip_address": F.when(
            ~F.col("ip_address").isin("-", "0", "0.0.0.0"), F.col("ip_address")
        ),
        "truncated": F.when(F.col("problem") == "cut off", "unspecified"),
        "payload_digest": F.when(~is_version_block, _labelled_sha1(F.col("payload"))),
        "content_type": F.when(is_http, "application/http;msgtype=response")
        .when(content_type.contains("/"), content_type)
        .otherwise("application/octet-stream"),
    }
    header_columns = (value.alias(column) for column, value in fields.items())
    return records.select(*header_columns, "http_head", "payload")


def mark_revisits(
    records: DataFrame, precedence: Column | None = None, min_payload_bytes: int = 0
) -> DataFrame:
    """Deduplicate non-truncated responses by payload, converting duplicates to revisit records.

    The canonical record is the first by `precedence` (default: date), then by ID. A revisit drops
    its payload but keeps its HTTP headers and payload digest. Records with payloads shorter than
    `min_payload_bytes`, or with the canonical record's ID, are not converted. `records` is
    scanned twice.
    """
    is_eligible = (
        (F.col("record_type") == "response")
        & F.col("truncated").isNull()
        & (F.length("payload") >= min_payload_bytes)
    )
    # Use SHA-256 rather than the payload digest, because SHA-1 is open to collision attacks.
    dedup_key = F.when(is_eligible, F.sha2("payload", 256)).otherwise(
        F.col("record_id")
    )
    rank = (F.col("date") if precedence is None else precedence).alias("rank")
    canonical = F.min(F.struct(rank, "record_id", "target_uri", "date")).alias("_first")
    with_canonical = with_group_totals(
        records.withColumn("_content", dedup_key),
        ["_content"],
        [canonical],
        "record_id",
    )
    is_duplicate = F.col("record_id") != F.col("_first.record_id")
    return with_canonical.withColumns(
        {
            "record_type": F.when(is_duplicate, "revisit").otherwise(
                F.col("record_type")
            ),
            "profile": F.when(is_duplicate, IDENTICAL_PAYLOAD),
            "refers_to": F.when(is_duplicate, F.col("_first.record_id")),
            "refers_to_uri": F.when(is_duplicate, F.col("_first.target_uri")),
            "refers_to_date": F.when(is_duplicate, F.col("_first.date")),
            "payload": F.when(is_duplicate, F.lit(b"")).otherwise(F.col("payload")),
        }
    ).drop("_content", "_first")


def write_warc(records: DataFrame, output_dir: str, gzip_level: int = 3) -> None:
    """Write records to `.warc.gz` files in a new directory, with one gzip member per record.

    Headers consist of the non-null `HEADER_FIELDS` columns, plus the block digest and length.
    Files are committed by Spark's built-in writer, so task retries do not create duplicates.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256).to_pylist()
                lines = [
                    _gzip_without_trailing_zero(_serialize(row), gzip_level)
                    for row in rows
                ]
                yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    columns = [name for name in HEADER_FIELDS if name in records.columns]
    lines = records.select(*columns, "http_head", "payload").mapInArrow(
        compress, "line binary"
    )
    lines.select(F.col("line").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )

    def rename_part_file(name: str) -> None:
        new_name = name.removesuffix(".txt") + ".warc.gz"
        files.rename(
            records.sparkSession, f"{output_dir}/{name}", f"{output_dir}/{new_name}"
        )

    file_names = files.list_child_names(records.sparkSession, output_dir)
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(
            pool.map(
                rename_part_file, (name for name in file_names if name.endswith(".txt"))
            )
        )


def parse_warc(archives: DataFrame) -> DataFrame:
    """Parse plain or gzipped WARC files, given as `path` and `content`, into one row per record.

    Returns `path`, the uncompressed `offset`, the `HEADER_FIELDS`, `http_head` and `payload`.
    `problem` flags a truncated record, a SHA-1 digest mismatch, or the point at which a file
    becomes unreadable. Null or empty files produce no records.
    """
    return parse_archives(archives, _read_records, _RECORD_SCHEMA)


def _uuid5(name: Column) -> Column:
    """Build a version 5 UUID in the URL namespace, per RFC 4122."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    pattern = "(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return F.regexp_replace(F.overlay(digest, variant, 17), pattern, "$1-$2-5$3-$4-$5")


def _iso_date(digits: Column) -> Column:
    """Format as ISO 8601 using string operations, so the session time zone has no effect."""
    pattern = "(.{4})(..)(..)(..)(..)(..)"
    iso = F.regexp_replace(F.rpad(digits, 14, "0"), pattern, "$1-$2-$3T$4:$5:$6Z")
    return F.when(F.try_to_timestamp(iso).isNotNull(), iso).otherwise(UNKNOWN_DATE)


def _labelled_sha1(content: Column) -> Column:
    """Compute `_digest` as a column expression. Every 10 hex digits map to 8 base32 digits."""
    hex_chunks = F.regexp_extract_all(F.sha1(content), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda x: F.lpad(F.conv(x, 16, 32), 8, "0")), ""
    )
    return F.concat(
        F.lit("sha1:"), F.translate(digits, "0123456789" + _BASE32[:22], _BASE32)
    )


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _serialize(row: dict) -> bytes:
    block = (row["http_head"] or b"") + (row["payload"] or b"")
    row["block_digest"] = _digest(block)
    lines = [
        f"{field}: {' '.join(row[column].split())}"
        for column, field in HEADER_FIELDS.items()
        if row.get(column) is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def _gzip_without_trailing_zero(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the final zero byte, which the text writer adds as the line separator.

    This is the most significant byte of the record length. It is nonzero for records of 16 MiB or
    more, so an empty gzip member is appended to supply the zero.
    """
    member = gzip.compress(record, level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _read_records(stream: BinaryIO) -> Iterator[dict]:
    while line := stream.readline():
        if not line.strip():
            continue
        offset, is_record, header = (
            stream.tell() - len(line),
            line.startswith(b"WARC/"),
            {},
        )
        while is_record and (line := stream.readline().strip()):
            field, _, value = line.decode(errors="replace").partition(":")
            header[field.lower()] = value.strip()
        if not header.get("content-length", "").isdecimal():
            yield {"offset": offset, "payload": b"", "problem": "no header"}
            return

        row = {
            column: header.get(field.lower()) for column, field in HEADER_FIELDS.items()
        }
        block = read_up_to(stream, length := int(header["content-length"]))
        is_http = (row["content_type"] or "").startswith("application/http")
        http_head, payload = split_http(block) if is_http else (b"", block)
        digest_checks = [(row["block_digest"], block)]
        if row["record_type"] in ("response", "resource"):
            digest_checks.append((row["payload_digest"], payload))
        if len(block) < length:
            row["problem"] = "cut off"
        elif any(
            (expected or "")[:5] == "sha1:" and expected != _digest(data)
            for expected, data in digest_checks
        ):
            row["problem"] = "wrong digest"
        yield dict(row, offset=offset, http_head=http_head, payload=payload)
