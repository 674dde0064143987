"""Tests for page parsing against Python's JSON parser. All malformed pages are synthetic."""

import json
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from lauter.operators.pages import (
    parse_page_records,
    profile_pages,
    parse_records_and_bad_pages,
)
from lauter.plans.raw.pages import (
    json_pages_scan,
    latest_valid_snapshot,
    run_manifest,
    schema_drift_report,
)
from lauter.sources.page_files import (
    read_marker_files,
    read_page_files,
    write_page_files,
)
from tests.builders import (
    body,
    commit,
    make_export_df,
    listing,
    page,
    pointer,
    run,
    write_exports,
)

EDGE_CASE_BODIES = [
    *(
        b"",
        b" ",
        b"null",
        b'""',
        b"7",
        b"{}",
        b'{"id": []}',
        b"[",
        b"]",
        b"[[]",
        b"[]]",
    ),
    *(
        b"[]",
        b" [\r\n\t] ",
        b"[null]",
        b"[[], {}]",
        b'[1, "a", true]',
        '["�"]'.encode(),
    ),
    *(
        b"[] x",
        b"[][]",
        b"[],[]",
        b"[],[]]}",
        b'[]],"x":[[]',
        b"[1,]",
        b"[,1]",
        b"[{},]",
    ),
    *(
        b"['a']",
        b"[NaN]",
        b"[-Infinity]",
        b"[01]",
        b"[+1]",
        b"[.5]",
        b"[1.]",
        b"[{id: 1}]",
    ),
    *(
        b'["\xff"]',
        b'["\xed\xa0\x80"]',
        b'["\xc0\xaf"]',
        b"\xef\xbb\xbf[]",
        b"[]\0",
        b"[/**/]",
    ),
    *(
        b'[{"id": "a\tb"}]',
        b'[{"id": "a\t, "name": "b"}]',
        b'[{"x": "\\q"}]',
        b'[{"id": "\\u1"}]',
    ),
    *(
        b'[{"id": 1, "id": 2}]',
        "[]".encode("utf-16"),
        b"\x0c[]",
        b'[{"id": tru, "name": 1}]',
    ),
]


def count_with_python(content: bytes) -> int | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(content.decode("utf-8"), parse_constant=reject_constant)
    except ValueError:
        return None
    return len(parsed) if isinstance(parsed, list) else None


def generate_mutated_bodies(count: int) -> list[bytes]:
    rng = random.Random(3)
    valid_body = b'[{"id": "a\\n\xc3\xa9", "x": [1.5e3, {"y": null}], "name": -2}, {"city": true}]'
    mutated_bodies = []
    for _ in range(count):
        content = bytearray(valid_body)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(content))
            inserted = rng.choices(b"[]{}\",:\\ \t0-.etn'\x80", k=rng.randint(0, 1))
            content[offset : offset + rng.randint(0, 2)] = inserted
        mutated_bodies.append(bytes(content))
    return mutated_bodies


def make_pages_df(spark, *bodies: bytes):
    return make_export_df(
        spark,
        "raw_pages",
        (page(run(1), n, content) for n, content in enumerate(bodies)),
    )


def test_only_strict_json_arrays_are_readable(spark):
    bodies = EDGE_CASE_BODIES + generate_mutated_bodies(3000)
    pages_df = make_pages_df(spark, *bodies).repartition(4)
    expected = list(map(count_with_python, bodies))
    counts = dict(profile_pages(pages_df).select("page", "n_records").collect())
    assert [
        content for n, content in enumerate(bodies) if counts[n] != expected[n]
    ] == []

    parsed_rows = parse_records_and_bad_pages(pages_df).collect()
    bad_pages = {
        row.page: row.bad_body for row in parsed_rows if row.bad_body is not None
    }
    assert bad_pages == {
        n: content for n, content in enumerate(bodies) if expected[n] is None
    }
    assert len(parsed_rows) - len(bad_pages) == sum(filter(None, expected))


def test_fields_are_parsed_as_strings_and_matched_by_exact_name(spark):
    raw_record = {
        "id": 7,
        "name": "é",
        "City": "x",
        "phone": [1, {"a": True}],
        "y": {"state": 1},
    }
    (record,) = parse_page_records(make_pages_df(spark, body(raw_record))).collect()
    assert (record.id, record.name, record.phone) == ("7", "é", '[1,{"a":true}]')
    assert record.city is record.state is None


@pytest.mark.parametrize("query", [json_pages_scan, latest_valid_snapshot])
def test_numeric_literals_in_string_fields_are_preserved(spark, tmp_path, query):
    literals = [
        "1.50",
        "1e3",
        "1e999",
        "15551234567.0",
        "12345678901234567890.5",
        "-0",
        "7",
    ]
    literals += ['{"latitude":[0.10,"2.0 \\" 3.0,"]}', "[-1E+2]"]
    bodies = [
        f'[{{"name": "a: 1.0, \\\\", "latitude": 4.50, "phone" : {literal} }}]'
        for literal in literals
    ]
    pages = [
        page(run(1), page_no, content.encode())
        for page_no, content in enumerate(bodies)
    ]
    export_dir = write_exports(tmp_path, raw_pages=pages, run_markers=[commit(run(1))])
    records_df = (
        query(spark, export_dir).orderBy("page").select("name", "latitude", "phone")
    )
    assert records_df.collect() == [
        ("a: 1.0, \\", 4.5, literal) for literal in literals
    ]


def test_non_object_elements_yield_null_fields(spark):
    elements = [{"id": 'a"\\'}, 1, None, [{"id": "b"}], '{"id": "c"}', {"id": "d"}]
    records = parse_page_records(
        make_pages_df(spark, json.dumps(elements).encode())
    ).collect()
    assert [record.id for record in records] == ['a"\\', None, None, None, None, "d"]


def test_minimum_volume_is_inclusive(spark, tmp_path):
    counts_by_day = {1: 0, 2: 4999, 3: 5000}
    pages = [
        page(run(day), 1, body(*[{}] * count)) for day, count in counts_by_day.items()
    ]
    pages += [page(run(4), 1, body(*[{}] * 5000)), page(run(4), 2, b"[")]
    manifest_df = run_manifest(spark, write_exports(tmp_path, raw_pages=pages)).orderBy(
        "run_id"
    )
    assert [row.verdict for row in manifest_df.collect()] == [
        "empty",
        "low_volume",
        "ok",
        "bad_page",
    ]


def test_duplicate_json_key_counts_once_with_last_type(spark, tmp_path):
    pages = [
        page(
            run(1),
            1,
            b'[{"id": "1", "x": "{", "id": 1}, {"id": "1", "\\u0078": "true"}]',
        )
    ]
    report = schema_drift_report(
        spark, write_exports(tmp_path, raw_pages=pages)
    ).collect()
    type_counts = {
        (row.field, row.json_type, row.n_records)
        for row in report
        if row.field in "idx"
    }
    assert type_counts == {("id", "number", 1), ("id", "string", 1), ("x", "string", 2)}


@pytest.mark.parametrize("markers", [[], [commit(run(1)), commit(run(2))]])
def test_snapshot_is_empty_without_commit_or_with_bad_page(
    spark, tmp_path, caplog, markers
):
    pages = [page(run(day), 1, body(listing("a"))) for day in (1, 2)] + [
        page(run(2), 2, b"[")
    ]
    export_dir = write_exports(tmp_path, raw_pages=pages, run_markers=markers)
    assert latest_valid_snapshot(spark, export_dir).isEmpty()
    assert "no valid snapshot" in caplog.text


def test_page_and_marker_files_round_trip(spark, tmp_path):
    raw_dir = tmp_path / "raw files"
    pages = [page(run(1), 1, b'[\n"\xff"'), page(run(2, 9), 12, body(listing("a")))]
    pages.append(page(run(1), 2, b""))
    assert (
        write_page_files(make_export_df(spark, "raw_pages", pages), str(raw_dir)) == 3
    )
    markers = [commit(run(1)), pointer(run(2, 9))]
    for marker in markers:
        Path(raw_dir, marker["file_path"]).write_text(marker["marker_text"])

    def project(rows, *columns):
        return {
            tuple(row[name] for name in ("ingestion_date", "run_id", *columns))
            for row in rows
        }

    actual_pages = read_page_files(spark, str(raw_dir)).collect()
    assert project(actual_pages, "page", "body") == project(pages, "page", "body")
    actual_markers = read_marker_files(spark, str(raw_dir)).collect()
    assert project(actual_markers, "marker", "marker_text") == project(
        markers, "marker", "marker_text"
    )


def test_write_page_files_rejects_path_traversal(spark, tmp_path):
    traversal_page = page(run(1), 1, b"[]") | {"file_path": "../page_1.json"}
    with pytest.raises(PythonException, match="outside the target folder"):
        write_page_files(
            make_export_df(spark, "raw_pages", [traversal_page]), str(tmp_path / "raw")
        )


def test_unreadable_files_are_reported(spark, tmp_path, caplog):
    pages = [
        page(run(1), 1, body(listing("a"))),
        page(run(1), 2, b"[{"),
        page(run(1), 3, b""),
    ]
    records_df = json_pages_scan(spark, write_exports(tmp_path, raw_pages=pages))
    assert [record.id for record in records_df.collect()] == ["a"]
    assert "2 unreadable files, from page 2" in caplog.text
