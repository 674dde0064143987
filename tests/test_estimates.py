"""Tests that approximate aggregations stay within their stated error bounds."""

from collections import Counter, defaultdict

import pytest

from lauter.jobs.growth import (
    estimate_directory_growth,
    write_run_sketches,
    sketch_table,
)
from lauter.plans.estimates import sketches
from lauter.plans.rehearsals.sandbox import create_sandbox_tables
from tests.builders import archive, listing, run
from tests.comparison import run_equivalent_sql


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def records(tables) -> list[dict]:
    columns = "id, run_id, country, state, city, brewery_type, has_proper_encoding"
    return run_equivalent_sql(tables, "dimension_rows", f"SELECT {columns} FROM result")


def test_approx_location_counts_are_within_tolerance(spark, tables, records):
    ids_by_group = defaultdict(list)
    for record in records:
        if record["id"] is not None and record["has_proper_encoding"]:
            ids_by_group[
                record["country"], record["state"], record["brewery_type"]
            ].append(record["id"])
    actual = {
        row[:3]: row[3:]
        for row in sketches.approx_location_counts(spark, tables).collect()
    }
    assert actual == {
        group: (len(ids), pytest.approx(len(set(ids)), rel=0.03))
        for group, ids in ids_by_group.items()
    }


def test_approx_directory_growth_is_within_tolerance(spark, tables, records):
    def expected_distinct_count(run_filter) -> object:
        exact_count = len(
            {record["id"] for record in records if run_filter(record["run_id"])}
            - {None}
        )
        return pytest.approx(exact_count, rel=0.02)

    actual = {
        row[0]: row[1:]
        for row in sketches.approx_directory_growth(spark, tables).collect()
    }
    assert actual == {
        run_id: (
            n_records,
            expected_distinct_count(run_id.__eq__),
            expected_distinct_count(run_id.__ge__),
        )
        for run_id, n_records in Counter(record["run_id"] for record in records).items()
    }


def test_run_sketches_are_added_incrementally(spark):
    (table,) = create_sandbox_tables(spark, sketch_table)
    write_run_sketches(
        archive(spark, (run(1), map(listing, ["", "a", "a", None]))), table
    )
    write_run_sketches(archive(spark, (run(2), map(listing, "ab"))), table)
    growth = estimate_directory_growth(table.read(spark)).orderBy("run_id").collect()
    assert [row[1:] for row in growth] == [(4, 2, 2), (2, 2, 3)]


def test_approx_hot_locations_finds_heavy_hitters(spark, tables, records):
    exact_counts = Counter(
        (record["country"], record["state"], record["city"]) for record in records
    )
    actual = {
        row[:3]: row[3:]
        for row in sketches.approx_hot_locations(spark, tables).collect()
    }
    total = len(records)
    assert {
        location for location, count in exact_counts.items() if count >= 0.01 * total
    } <= actual.keys()
    for location, counts in actual.items():
        assert exact_counts[location] >= 0.005 * total
        assert counts == (
            pytest.approx(exact_counts[location], abs=0.002 * total),
            total,
        )


def test_approx_latency_percentiles_are_within_tolerance(spark, tables):
    latencies_by_date = defaultdict(list)
    for attempt in run_equivalent_sql(
        tables, "fetch_attempts", "SELECT ingestion_date, elapsed_ms FROM result"
    ):
        latencies_by_date[attempt["ingestion_date"]].append(attempt["elapsed_ms"])
    actual = sketches.approx_fetch_latency(spark, tables).collect()
    assert len(actual) == len(latencies_by_date)
    for row in actual:
        latencies = latencies_by_date[row.ingestion_date]
        assert (row.n_requests, row.max_ms) == (len(latencies), max(latencies))
        for name, quantile in sketches.LATENCY_QUANTILES.items():
            assert row[name] in latencies
            assert sum(ms < row[name] for ms in latencies) <= (quantile + 0.001) * len(
                latencies
            )
            assert sum(ms <= row[name] for ms in latencies) >= (quantile - 0.001) * len(
                latencies
            )
