"""Tests for the report queries against hand-calculated expected results."""

from datetime import timedelta

import pytest

from lauter.plans.catalog import discover_queries
from tests.builders import (
    NOON,
    make_archive_rows,
    commit,
    day_done,
    listing,
    pointer,
    run,
    write_exports,
)

QUERIES = discover_queries()


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query_name: str, *columns: str, **tables) -> list[tuple]:
        result_df = QUERIES[query_name](spark, write_exports(tmp_path, **tables))
        return sorted(map(tuple, result_df.selectExpr(*columns).collect()), key=repr)

    return run_report


MARKERS = [
    *(commit(run(1, 6)), commit(run(1, 9)), pointer(run(1, 6)), day_done(run(1))),
    *(commit(run(2, 6)), commit(run(2, 7)), pointer(run(2, 9)), day_done(run(2))),
    commit(run(3)),
    day_done(run(4)),
    *(commit(run(5)), pointer(run(5), f" {run(5).run_id}\r\n"), day_done(run(5))),
]


def test_pointer_takes_precedence_only_if_its_run_is_committed(report):
    assert report("latest_run_per_day", "run_id", "chosen_by", run_markers=MARKERS) == [
        ("20250301_060000", "pointer"),
        ("20250302_070000", "fallback"),
        ("20250303_060000", "fallback"),
        ("20250305_060000", "pointer"),
    ]


def test_marker_audit_reports_each_inconsistency(report):
    assert report(
        "marker_audit", "day(ingestion_date)", "issue", run_markers=MARKERS
    ) == [
        (1, "stale_pointer"),
        (2, "dangling_pointer"),
        (3, "no_pointer"),
        (3, "unmarked_day"),
        (4, "stuck_day"),
    ]


HISTORY = {
    "listing_records": make_archive_rows(
        (run(1), [listing("a", brewery_type="planning"), listing("b"), listing("c")]),
        (run(2), [listing("a", brewery_type=None), listing("c")]),
        (run(3), [listing("b")]),
        (run(5), [listing("a"), listing("b")]),
    ),
    "run_markers": [commit(run(day)) for day in (1, 2, 4, 5)],
    "load_requests": [
        {"request_no": days, "requested_at": NOON + timedelta(days)}
        for days in (-1, 3, 4)
    ],
}


def test_presence_ignores_uncommitted_and_unarchived_runs(report):
    assert report("presence_spans", "id", "span", "n_runs", "outcome", **HISTORY) == [
        ("a", 1, 3, "present"),
        ("b", 1, 1, "returned"),
        ("b", 2, 1, "present"),
        ("c", 1, 2, "vanished"),
    ]


def test_reappearing_listing_counts_as_added(report):
    counts = report(
        "run_churn", "run_id", "n_added", "n_removed", "n_changed", **HISTORY
    )
    assert [row[1:] for row in counts] == [(3, 0, 0), (0, 1, 1), (1, 1, 1)]


def test_type_transitions_ignore_null_types(report):
    assert report("type_transitions", "*", **HISTORY) == [
        ("planning", "micro", 1, 4.0, 1.0)
    ]


def test_daily_counts_forward_fill_days_without_runs(report):
    columns = ("day(as_of_date)", "brewery_count", "brewery_type")
    counts = report("daily_listing_counts", *columns, **HISTORY)
    assert counts == [(4, 1, None), (4, 2, "micro"), (5, 3, "micro")]


def test_clusters_link_phones_and_websites_transitively_ignoring_placeholders(report):
    contacts = {
        "a": ("555 0101", "none"),
        "b": ("555-0101", "https://www.x.example/"),
        "c": ("555 0102", "X.example"),
        "d": ("0000000", "x.example/d"),
        "e": ("0000000", "none"),
    }
    records = [
        listing(key, phone=phone, website_url=url)
        for key, (phone, url) in contacts.items()
    ]
    columns = ("cluster_id", "cluster_size", "phone")
    assert report(
        "golden_records", *columns, listing_records=make_archive_rows((run(1), records))
    ) == [
        ("a", 3, "5550101"),
        ("d", 1, "0000000"),
        ("e", 1, "0000000"),
    ]


def test_hotspots_merge_across_antimeridian(report):
    points = [("-0.7", "179.9"), ("-0.6", "180"), ("-0.4", "-179.95")] * 3 + [
        ("-0.5", "180")
    ] * 2
    records = [
        listing(str(n), latitude=lat, longitude=lon)
        for n, (lat, lon) in enumerate(points)
    ]
    assert report(
        "geo_hotspots", "*", listing_records=make_archive_rows((run(1), records))
    ) == [
        (-4, -1800, 3, -4, -1800, 1, 3),
        (-6, -1800, 3, -7, 1799, 2, 6),
        (-7, 1799, 3, -7, 1799, 2, 6),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "approx_hot_locations",
        "classify_changes",
        "daily_listing_counts",
        "distribution_drift",
        "golden_records",
        "json_pages_scan",
        "nearest_listing",
        "run_churn",
        "stream_location_summary",
        "summary_rollup",
    ],
)
def test_empty_tables_yield_no_rows(report, name):
    assert report(name, "*") == []
