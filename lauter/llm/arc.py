"""Parser for ARC files, the web archive format that preceded WARC (Burner and Kahle, 1996).

A record is a header line, whose last field is a length, followed by that many bytes. A file starts
with a `filedesc:` record, whose first content byte gives the version and thus the header layout.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from lauter.llm.support.archives import parse_archives, read_up_to, split_http

# The header fields of both versions. Old crawlers left spaces in URLs and content types.
_COMMON_FIELDS_PATTERN = (
    rb"(?P<url>\S.*?) (?P<ip_address>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
)
_V2_FIELDS_PATTERN = (
    rb" (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>.+?) (?:\d+|-) \S+"
)
_LENGTH_PATTERN = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    2: re.compile(_COMMON_FIELDS_PATTERN + _V2_FIELDS_PATTERN + _LENGTH_PATTERN),
    1: re.compile(_COMMON_FIELDS_PATTERN + _LENGTH_PATTERN),
}

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "version": pa.int32(),
        **dict.fromkeys(("url", "ip_address", "date", "content_type"), pa.string()),
        **dict.fromkeys(("status", "checksum", "location"), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def parse_arc(files: DataFrame) -> DataFrame:
    """Parse plain or gzipped ARC files, given as `path` and `content`, into one row per record.

    Each row has the `path`, the uncompressed `offset`, the `version` and the header fields, of
    which `status`, `checksum` and `location` are null in version 1. The record content is split
    into `http_head`, which is empty unless the content is an HTTP response, and `payload`.

    Corrupt data is reported in `problem` instead of failing the job. Bytes without a header become
    a separate row, up to the next header line, and a truncated record keeps its partial content.
    A null or empty file yields no records, and a duplicate file yields duplicate records.
    """
    return parse_archives(files, _read_records, _RECORD_SCHEMA)


def _read_records(stream: BinaryIO) -> Iterator[dict]:
    version, unparsed = None, bytearray()
    while True:
        offset, line = stream.tell(), stream.readline()
        is_file_header = line.startswith(b"filedesc:")
        header = _parse_header(line, None if is_file_header else version)
        if unparsed and (header or not line):
            yield {
                "offset": offset - len(unparsed),
                "payload": bytes(unparsed),
                "problem": "no header",
            }
            unparsed.clear()
        if not line:
            return
        if header is None:
            unparsed += line if unparsed or line.strip() else b""
            continue

        length = int(header.pop("length"))
        block = read_up_to(stream, length)
        if is_file_header:
            version = {b"1": 1, b"2": 2}.get(block[:1])
        http_head, payload = split_http(block)
        problem = "cut off" if len(block) < length else None
        yield dict(
            header, offset=offset, http_head=http_head, payload=payload, problem=problem
        )


def _parse_header(line: bytes, declared_version: int | None) -> dict | None:
    """Parse a header line using the declared version, or try both if the version is unknown."""
    for version, pattern in _HEADER_PATTERNS.items():
        if declared_version in (None, version) and (match := pattern.fullmatch(line)):
            fields = match.groupdict().items()
            return {"version": version} | {
                name: _percent_encode(value) for name, value in fields
            }
    return None


def _percent_encode(field: bytes) -> str:
    """Percent-encode bytes outside printable ASCII, since ARC does not specify an encoding."""
    return re.sub(rb"[^ -~]", lambda match: b"%%%02X" % match[0][0], field).decode()
