"""Tests for archiving raw runs. The malformed pages are synthetic."""

from datetime import date

import pytest

from lauter.jobs.archive import archive_runs
from lauter.jobs.retention import expire
from lauter.operators.pages import cast_coordinates
from lauter.plans.history.presence import run_churn
from lauter.plans.rehearsals.ingestion import archive_runs_job
from lauter.plans.rehearsals.recovery import Stopped, InterruptedWriteTable
from lauter.plans.rehearsals.sandbox import create_populated_table
from tests.builders import (
    archive,
    body,
    commit,
    make_export_df,
    listing,
    page,
    run,
    write_exports,
)
from tests.comparison import assert_same_rows, rows_of, run_equivalent_sql

ARCHIVABLE_RECORDS_SQL = """
SELECT * FROM result
WHERE run_id IN (SELECT run_id FROM run_markers WHERE marker = '_SUCCESS')
    AND run_id NOT IN (SELECT run_id FROM listing_records)
"""


def land(spark, warehouse, pages: list[dict], *committed_runs) -> None:
    warehouse.raw.import_pages(make_export_df(spark, "raw_pages", pages))
    warehouse.raw.import_markers(
        make_export_df(spark, "run_markers", map(commit, committed_runs))
    )


def test_archive_is_idempotent_and_adds_only_new_committed_readable_runs(
    spark, warehouse
):
    archive_table = create_populated_table(
        warehouse.archive, archive(spark, (run(1), [listing("old")]))
    )
    initial_files = set(archive_table.read(spark).inputFiles())
    pages = [
        page(run(1), 1, body(listing("held"))),
        page(run(2), 9, body(listing("c"))),
        page(run(2), 2, body(listing("b"), listing(None), listing("b"))),
        page(run(3), 1, body(listing("beside a bad page"))),
        page(run(3), 2, b"[{"),
        page(run(4), 1, body(listing("uncommitted"))),
        page(run(5), 1, b"[]"),
    ]
    land(spark, warehouse, pages, run(1), run(2), run(3), run(5), run(6))

    assert archive_runs(spark, warehouse.raw, archive_table) == (
        {run(2).run_id: 4},
        {run(3).run_id: 1},
    )
    assert archive_runs(spark, warehouse.raw, archive_table).added == {}
    ids = dict(archive_table.read(spark).select("record_no", "id").collect())
    assert [ids[record_no] for record_no in sorted(ids)] == ["old", "b", None, "b", "c"]
    assert initial_files < set(archive_table.read(spark).inputFiles())


def test_preserves_raw_number_format_and_last_value_of_duplicate_keys(spark, tmp_path):
    pages = [
        page(run(1), 1, b'[{"latitude": 1.50, "longitude":4e-07}]'),
        page(
            run(1), 2, b'[7, {"id": "a", "id": "b", "latitude": "1", "latitude": null}]'
        ),
    ]
    export_dir = write_exports(tmp_path, raw_pages=pages, run_markers=[commit(run(1))])
    added_df = archive_runs_job(spark, export_dir).orderBy("record_no")
    assert added_df.select(
        "page", "position", "id", "latitude", "longitude"
    ).collect() == [
        (1, 1, None, "1.50", "4e-07"),
        (2, 1, None, None, None),
        (2, 2, "b", None, None),
    ]


def test_archive_is_atomic_per_run_and_preserves_history_after_pages_expire(
    spark, warehouse
):
    pages = [
        page(run(day), n, body(listing(f"{day + n}"))) for day in (1, 2) for n in (1, 2)
    ]
    land(spark, warehouse, pages, run(1), run(2))
    churn = sorted(run_churn(spark, warehouse.root).collect())

    with pytest.raises(Stopped):
        archive_runs(
            spark, warehouse.raw, InterruptedWriteTable.like(warehouse.archive)
        )
    assert warehouse.archive.read_files(spark).count() == 2
    archive_runs(spark, warehouse.raw, warehouse.archive)
    assert warehouse.archive.read(spark).count() == 4

    expire(spark, warehouse.raw, date(2026, 1, 1))
    assert warehouse.raw.pages.read(spark).isEmpty()
    assert sorted(run_churn(spark, warehouse.root).collect()) == churn
    assert [row.n_added for row in churn] == [2, 1]


def test_archived_sample_runs_match_equivalent_sql(spark, data_dir):
    profile = run_equivalent_sql(data_dir, "page_profile")
    corrupt_run_ids = {row["run_id"] for row in profile if row["status"] == "bad"}
    records = run_equivalent_sql(data_dir, "json_pages_scan", ARCHIVABLE_RECORDS_SQL)
    expected = [row for row in records if row["run_id"] not in corrupt_run_ids]
    actual = rows_of(cast_coordinates(archive_runs_job(spark, data_dir)))
    assert_same_rows(actual, expected, list(expected[0]))
    assert len({row["record_no"] for row in actual}) == len(actual)
