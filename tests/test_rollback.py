"""Tests for merge rollback and failed writes."""

import pytest
from lauter.plans.rehearsals.recovery import (
    rollback_load_job,
    safe_publish_job,
)
from lauter.storage.compaction import compact
from lauter.storage.undo_log import list_undoable_merges
from tests.builders import archive, make_archive_rows, listing, run, write_exports


def content(spark, table) -> list:
    return sorted(table.read(spark).collect(), key=repr)


def test_rollback_job_reports_action_for_each_row(spark, tmp_path):
    records = make_archive_rows(
        (run(1), [listing("same"), listing("back", name="Old")]),
        (run(2), [listing(None, name="Early")]),
        (
            run(3),
            [listing("back", name="New"), listing("late"), listing(None, name="Early")],
        ),
        (
            run(4),
            [listing("back", name="Old"), listing("late", name="New"), listing("same")],
        ),
    )
    report_df = rollback_load_job(
        spark, write_exports(tmp_path, listing_records=records)
    )
    assert sorted(
        map(tuple, report_df.select("action", "id", "name").collect()), key=repr
    ) == [
        ("kept", "same", "Brewery same"),
        ("kept", None, "Early"),
        ("removed", "late", None),
        ("removed", None, None),
        ("restored", "back", "Old"),
    ]


def test_safe_publish_job_handles_empty_input(spark, tmp_path):
    steps = safe_publish_job(spark, write_exports(tmp_path)).collect()
    assert steps == [(step, step in (3, 6), 0, 0, 0, 0) for step in range(1, 7)]
