"""Tests for ingestion from recorded and live sources, using fake services and injected faults."""

import io
import json
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
import requests

from lauter.errors import IngestFailed
from lauter.jobs.ingest import ingest
from lauter.jobs.retention import expire
from lauter.operators import request_log
from lauter.operators.runs import Run, is_commit_marker, get_latest_valid_run
from lauter.plans.rehearsals.recovery import Stopped, InterruptedWriteTable
from lauter.scratch import get_shared_root
from lauter.sources.paged_service import LiveSource, RecordedSource, make_http_connector
from lauter.storage import files
from tests.builders import (
    body,
    commit,
    make_export_df,
    listing,
    page,
    pointer,
    response,
    run,
)

TWO_RECORD_BODY = body(listing("a"), listing("b"))


def recorded(spark, *responses) -> RecordedSource:
    return RecordedSource(make_export_df(spark, "api_responses", responses))


def collect_landed_pages(spark, raw) -> list[tuple]:
    return sorted(
        map(tuple, raw.pages.read(spark).select("run_id", "page", "body").collect())
    )


def make_fake_service(n_pages: int, faults: dict[int, list]):
    """Build a source with one record per page. `faults` maps pages to initial replies or errors."""

    @contextmanager
    def connect(_run_id):
        pending_faults = {page_no: list(replies) for page_no, replies in faults.items()}

        def fetch_page(page_no):
            if pending_faults.get(page_no):
                reply = pending_faults[page_no].pop(0)
                if isinstance(reply, Exception):
                    raise reply
                return reply
            return 200, b'[{"id": %d}]' % page_no if page_no <= n_pages else b"[]"

        yield fetch_page

    return LiveSource(
        "https://directory.example",
        retry_pause_seconds=0,
        connections=2,
        first_wave_pages=3,
        connect=connect,
    )


def test_run_date_and_id_derive_from_utc_start_time():
    local_start = datetime(2025, 3, 1, 21, 0, 5, tzinfo=timezone(timedelta(hours=-3)))
    assert Run.starting_at(local_start) == (run(2).ingestion_date, "20250302_000005")


@pytest.mark.parametrize("pages_per_block", [1, 3, 1000])
def test_run_ends_at_first_empty_or_failed_page(spark, monkeypatch, pages_per_block):
    monkeypatch.setattr(request_log, "PAGES_PER_BLOCK", pages_per_block)
    replies_by_day = {
        1: (200, TWO_RECORD_BODY),
        2: (200, b"[]"),
        3: (200, b"{}"),
        4: (400, TWO_RECORD_BODY),
        5: (None, None),
    }
    responses = []
    for day, (status, content) in replies_by_day.items():
        responses += [
            response(run(day), page_no, TWO_RECORD_BODY) for page_no in (1, 2, 6, 8, 9)
        ]
        responses.append(response(run(day), 7, content, http_status=status))
    validated_df = request_log.validate_runs(
        make_export_df(spark, "api_responses", responses), min_records=7
    )
    assert [tuple(row)[1:] for row in validated_df.orderBy("run_id").collect()] == [
        (9, 6, 12, None, None),
        (6, 3, 6, "low_volume", 7),
        (6, 3, 6, "bad_page", 7),
        (6, 3, 6, "fetch_failed", 7),
        (6, 3, 6, "fetch_failed", 7),
    ]


def test_batch_ingest_matches_sequential_ingest(spark, warehouse):
    source = recorded(
        spark,
        response(run(1, 6), 1, body(listing("a"))),
        response(run(1, 7), 1, TWO_RECORD_BODY),
        response(run(1, 8), 1, TWO_RECORD_BODY),
    )
    sequential_raw = replace(
        warehouse, root=f"{warehouse.root}-2", prefix=f"{warehouse.prefix}_2"
    ).raw
    sequential_raw.ensure(spark)
    batch_outcomes = ingest(spark, source, warehouse.raw, source.runs(), min_records=2)
    sequential_outcomes = [
        ingest(spark, source, sequential_raw, [ingest_run], min_records=2)[0]
        for ingest_run in source.runs()
    ]
    assert [outcome.status for outcome in batch_outcomes] == [
        "low_volume",
        "committed",
        "skipped",
    ]
    assert batch_outcomes == sequential_outcomes
    assert collect_landed_pages(spark, warehouse.raw) == collect_landed_pages(
        spark, sequential_raw
    )


def test_commit_updates_pointer_and_is_idempotent(spark, warehouse):
    raw = warehouse.raw
    raw.import_markers(
        make_export_df(spark, "run_markers", [commit(run(1, 9)), pointer(run(1, 9))])
    )
    source = recorded(
        spark, response(run(1, 7), 1, TWO_RECORD_BODY), response(run(1, 8), 1, b"[]")
    )

    def ingest_and_get_statuses():
        outcomes = ingest(
            spark, source, raw, source.runs(), min_records=2, several_per_day=True
        )
        return [outcome.status for outcome in outcomes]

    assert ingest_and_get_statuses() == ["committed", "empty"]
    assert get_latest_valid_run(raw.current_markers(spark)) == run(1, 7)
    assert ingest_and_get_statuses() == ["skipped", "empty"]
    assert raw.marker_log(spark).filter(is_commit_marker()).count() == 2


def test_interrupted_ingest_writes_no_marker_and_restarts_without_duplicates(
    spark, warehouse
):
    raw = warehouse.raw
    source = recorded(
        spark,
        response(run(1), 1, TWO_RECORD_BODY),
        response(run(2), 1, TWO_RECORD_BODY),
    )
    interrupted_raw = replace(raw, pages=InterruptedWriteTable.like(raw.pages))
    with pytest.raises(Stopped):
        ingest(spark, source, interrupted_raw, source.runs(), min_records=2)
    assert (len(collect_landed_pages(spark, raw)), raw.marker_log(spark).count()) == (
        1,
        0,
    )
    ingest(spark, source, raw, source.runs(), min_records=2)
    assert (len(collect_landed_pages(spark, raw)), raw.marker_log(spark).count()) == (
        2,
        6,
    )


def test_live_fetch_retries_and_paginates_in_batches(spark, warehouse):
    source = make_fake_service(
        7, {2: [TimeoutError(), (503, b"[]")], 9: [(500, None)] * 3}
    )
    (outcome,) = ingest(spark, source, warehouse.raw, [run(1)], min_records=7)
    assert outcome.status == "committed"
    expected = [
        (run(1).run_id, page_no, b'[{"id": %d}]' % page_no) for page_no in range(1, 8)
    ]
    assert collect_landed_pages(spark, warehouse.raw) == expected

    manifest = json.loads(
        warehouse.raw.marker_log(spark).filter(is_commit_marker()).first().marker_text
    )
    assert (
        datetime.fromisoformat(manifest.pop("finished_at_utc")).utcoffset()
        == timedelta()
    )
    assert manifest == {
        "ingestion_date": "2025-03-01",
        "run_id": "20250301_060000",
        "total_pages": 7,
        "total_records": 7,
        "per_page": 200,
        "api_url": "https://directory.example",
    }


@pytest.mark.parametrize(
    ("replies", "message"),
    [
        (
            [(500, b""), (500, b""), (429, b"")],
            "fetch_failed.*Page 3, attempt 3: HTTP status 429",
        ),
        (
            [ConnectionError("no such host")] * 3,
            "fetch_failed.*Page 3.*ConnectionError.*such host",
        ),
        ([(200, b"[{")], "bad_page.*Page 3: not a JSON array"),
    ],
)
def test_failed_live_run_leaves_pages_uncommitted(spark, warehouse, replies, message):
    scratch_entries_before = files.list_child_names(spark, get_shared_root(spark))
    (outcome,) = ingest(
        spark,
        make_fake_service(7, {3: replies}),
        warehouse.raw,
        [run(1)],
        min_records=1,
    )
    assert [
        page_no for _, page_no, _ in collect_landed_pages(spark, warehouse.raw)
    ] == [1, 2]
    assert warehouse.raw.marker_log(spark).isEmpty()
    assert (
        files.list_child_names(spark, get_shared_root(spark)) == scratch_entries_before
    )
    with pytest.raises(IngestFailed, match=message):
        outcome.raise_on_failure()


def test_ingest_fails_when_max_pages_is_exceeded(spark, warehouse):
    with pytest.raises(IngestFailed, match="more than 3 pages"):
        ingest(
            spark,
            replace(make_fake_service(99, {}), max_pages=3),
            warehouse.raw,
            [run(1)],
        )


def test_http_requests_set_page_size_and_timeout(monkeypatch):
    sent_requests = []

    def fake_send(_adapter, request, timeout, **_options):
        sent_requests.append((request.url, timeout))
        if len(sent_requests) > 1:
            raise requests.Timeout
        http_response = requests.Response()
        http_response.status_code, http_response.raw = 200, io.BytesIO(b"[\xff]")
        return http_response

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", fake_send)
    with make_http_connector("https://directory.example/v1", 200, 30)(
        run(1).run_id
    ) as fetch_page:
        assert fetch_page(4) == (200, b"[\xff]")
        with pytest.raises(OSError):
            fetch_page(5)
    assert sent_requests[0] == ("https://directory.example/v1?page=4&per_page=200", 30)


def test_expire_deletes_only_data_outside_retention_window(spark, warehouse):
    raw = warehouse.raw
    raw.import_pages(
        make_export_df(
            spark, "raw_pages", [page(run(day), 1, TWO_RECORD_BODY) for day in (1, 2)]
        )
    )
    raw.import_markers(
        make_export_df(spark, "run_markers", [commit(run(1)), commit(run(2))])
    )
    retained_files = [
        path for path in raw.pages.read(spark).inputFiles() if run(2).run_id in path
    ]

    expire(spark, raw, today=run(2).ingestion_date + timedelta(days=30))
    raw.pages.unregister(spark)
    raw.ensure(spark)
    assert raw.pages.read(spark).inputFiles() == retained_files
    assert [row.run_id for row in raw.marker_log(spark).collect()] == [run(2).run_id]

    expire(spark, raw, today=run(3).ingestion_date, keep_days=0)
    assert raw.pages.read(spark).isEmpty() and raw.marker_log(spark).isEmpty()
