"""The archives in these tests are synthetic, and some are intentionally corrupt."""

import base64
import gzip
import hashlib
import uuid
import zlib

import pytest
from pyspark.sql import functions as F

from lauter.control import create_small_df
from lauter.llm.arc import parse_arc
from lauter.llm.support.archives import read_archive_files
from lauter.llm.warc import (
    UNKNOWN_DATE,
    from_arc,
    mark_revisits,
    parse_warc,
    write_warc,
)
from tests.llm.corpus import collect_sorted_tuples, with_conflicting_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"

# Mimics a record terminator followed by a header line, and is not valid UTF-8.
EDGE_CASE_PAYLOAD = (
    b"\xff\x00\r\n\r\nhttp://fake.example/ 192.0.2.9 19990101000000 text/html 3\nabc\n"
)


def record(header: str, block: bytes) -> bytes:
    return f"{header} {len(block)}\n".encode() + block + b"\n"


ARC_V1_RECORDS = [
    record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
        b"1 0 Crawler\nURL ...\n",
    ),
    record(
        "http://a.example/x y 192.0.2.1 19961104142103 text/html",
        HTTP_HEADER + EDGE_CASE_PAYLOAD,
    ),
    record(
        "dns:a.example 192.0.2.2 199611041421 text/dns", b"a.example. IN A 192.0.2.1"
    ),
    record("ftp://a.example/é 192.0.2.3 19961304142103 no-type", b""),
]
ARC_V2_RECORDS = [
    record(
        "filedesc://two.arc 0.0.0.0 19970101000000 text/plain 200 - - 0 two.arc",
        b"2 0 C\n",
    ),
    record(
        "http://b.example/ 192.0.2.4 19970102030405 text/html 302 f0 /b 9 two.arc",
        HTTP_HEADER + EDGE_CASE_PAYLOAD,
    ),
]


def make_files_df(spark, *files):
    return with_conflicting_columns(
        create_small_df(spark, files, "path string, content binary")
    )


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


@pytest.fixture(scope="module")
def records(spark):
    uncompressed = b"".join(ARC_V1_RECORDS)
    compressed = b"".join(map(gzip.compress, ARC_V2_RECORDS))
    return parse_arc(
        make_files_df(spark, ("d/one.arc", uncompressed), ("two.arc.gz", compressed))
    )


def test_parses_headers_by_version_and_splits_records_by_length(records):
    rows = collect_sorted_tuples(
        records, "version", "offset", "url", "status", "location", "payload"
    )
    assert rows[1] == (
        1,
        len(ARC_V1_RECORDS[0]),
        "http://a.example/x y",
        None,
        None,
        EDGE_CASE_PAYLOAD,
    )
    assert rows[5] == (
        2,
        len(ARC_V2_RECORDS[0]),
        "http://b.example/",
        "302",
        "/b",
        EDGE_CASE_PAYLOAD,
    )
    assert len(rows) == 6


def test_from_arc_derives_ids_dates_types_and_digests(records):
    warc_df = from_arc(records)
    assert collect_sorted_tuples(
        warc_df, "date", "record_type", "target_uri", "filename"
    ) == [
        (UNKNOWN_DATE, "resource", "ftp://a.example/%C3%A9", None),
        ("1996-09-23T14:21:03Z", "warcinfo", None, "one.arc"),
        ("1996-11-04T14:21:00Z", "response", "dns:a.example", None),
        ("1996-11-04T14:21:03Z", "response", "http://a.example/x%20y", None),
        ("1997-01-01T00:00:00Z", "warcinfo", None, "two.arc"),
        ("1997-01-02T03:04:05Z", "response", "http://b.example/", None),
    ]
    expected_uuid = uuid.uuid5(
        uuid.NAMESPACE_URL, "one.arc 0 filedesc://one.arc 19960923142103"
    )
    assert (
        warc_df.filter("filename = 'one.arc'").first().record_id
        == f"<{expected_uuid.urn}>"
    )
    captures = warc_df.filter("filename is null").collect()
    assert all(row.payload_digest == sha1(row.payload) for row in captures)


def test_warc_round_trip_preserves_revisits(spark, records, tmp_path):
    marked_df = mark_revisits(with_conflicting_columns(from_arc(records)))
    write_warc(marked_df, str(tmp_path / "out"))
    stored_df = parse_warc(read_archive_files(spark, str(tmp_path / "out")))
    columns = [name for name in stored_df.columns if name in marked_df.columns]
    assert collect_sorted_tuples(stored_df, *columns) == collect_sorted_tuples(
        marked_df, *columns
    )

    rows_by_uri = {row.target_uri: row for row in stored_df.collect()}
    original = rows_by_uri["http://a.example/x%20y"]
    revisit = rows_by_uri["http://b.example/"]
    assert (revisit.record_type, revisit.refers_to) == ("revisit", original.record_id)
    assert (revisit.http_head, revisit.payload, revisit.payload_digest) == (
        HTTP_HEADER,
        b"",
        sha1(EDGE_CASE_PAYLOAD),
    )
    assert {row.problem for row in rows_by_uri.values()} == {None}

    remaining = b"".join(path.read_bytes() for path in tmp_path.glob("out/*.warc.gz"))
    gzip_members = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        gzip_members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [(m[:10], m[-4:]) for m in gzip_members] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 6


def test_mark_revisits_respects_precedence_and_min_payload_bytes(records):
    def get_revisit_uris(**options) -> list[tuple]:
        marked_df = mark_revisits(from_arc(records.union(records)), **options)
        return collect_sorted_tuples(
            marked_df.filter("record_type = 'revisit'"), "target_uri"
        )

    assert (
        get_revisit_uris(precedence=F.length("target_uri"))
        == [("http://a.example/x%20y",)] * 2
    )
    assert get_revisit_uris(min_payload_bytes=len(EDGE_CASE_PAYLOAD) + 1) == []


def test_large_record_round_trips(spark, tmp_path):
    content = (
        record(
            "http://a.example/ - 20000101000000 text/plain", HTTP_HEADER + b"x" * 2**24
        )
        * 2
    )
    write_warc(
        from_arc(parse_arc(make_files_df(spark, (None, content)))),
        str(tmp_path / "out"),
    )
    stored_df = parse_warc(read_archive_files(spark, str(tmp_path / "out")))
    assert (
        collect_sorted_tuples(stored_df.select(F.length("payload"), "problem"))
        == [(2**24, None)] * 2
    )


def test_corrupt_arc_records_are_flagged_and_retained(spark):
    corrupt_arc = (
        ARC_V1_RECORDS[0]
        + b"stray\n\nlines\n"
        + ARC_V1_RECORDS[2]
        + ARC_V1_RECORDS[1][:-9]
    )
    truncated_gzip = gzip.compress(ARC_V1_RECORDS[0])[:20]
    records_df = parse_arc(
        make_files_df(
            spark, ("a", corrupt_arc), ("b", truncated_gzip), ("c", None), ("d", b"")
        )
    )
    assert collect_sorted_tuples(
        records_df.filter("problem is not null"), "problem", "payload"
    ) == [
        ("broken compression", b""),
        ("cut off", EDGE_CASE_PAYLOAD[:-8]),
        ("no header", b"stray\n\nlines\n"),
    ]
    assert collect_sorted_tuples(from_arc(records_df), "record_type", "truncated") == [
        ("metadata", None),
        ("metadata", None),
        ("response", None),
        ("response", "unspecified"),
        ("warcinfo", None),
    ]


def test_corrupt_warc_records_are_flagged(spark):
    header = (
        f"WARC/1.0\r\nwarc-block-digest: {sha1(b'abc')}\r\nContent-Length: 3\r\n\r\n"
    )
    valid_record = header.encode() + b"abc"
    contents = [
        valid_record,
        valid_record[:-1] + b"x",
        valid_record[:-1],
        b"junk",
        None,
    ]
    records_df = parse_warc(make_files_df(spark, *zip("abcde", contents, strict=True)))
    expected_problems = [None, "wrong digest", "cut off", "no header"]
    assert collect_sorted_tuples(records_df, "path", "problem") == list(
        zip("abcd", expected_problems, strict=True)
    )


def test_no_files(spark, tmp_path):
    write_warc(
        mark_revisits(from_arc(parse_arc(make_files_df(spark)))), str(tmp_path / "out")
    )
    assert parse_warc(read_archive_files(spark, str(tmp_path / "out"))).collect() == []
