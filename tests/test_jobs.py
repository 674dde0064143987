"""Tests for the jobs from the raw layer to the summary. Corrupt text and pages are synthetic."""

from datetime import UTC, datetime, time

import pytest

from lauter.errors import ChecksFailed, NoCommittedRun, UnwritablePartition
from lauter.jobs import history, quarantine
from lauter.jobs.backfill import backfill
from lauter.jobs.curate import curate
from lauter.jobs.daily import daily_load
from lauter.operators.cleaning import dimension_rows
from lauter.operators.snapshots import latest_listings
from lauter.plans.rehearsals.recovery import setup_tables_job
from lauter.plans.rehearsals.sandbox import create_sandbox_tables
from lauter.schemas import DIMENSION, SUMMARY
from lauter.sources.paged_service import RecordedSource
from lauter.storage.staging import overwrite_table
from tests import builders
from tests.builders import (
    archive,
    body,
    commit,
    make_export_df,
    listing,
    page,
    response,
    run,
)
from tests.comparison import assert_same_rows, rows_of


def land_and_commit(spark, warehouse, ingest_run, *bodies: bytes) -> None:
    pages = (
        page(ingest_run, page_no, content) for page_no, content in enumerate(bodies, 1)
    )
    warehouse.raw.import_pages(make_export_df(spark, "raw_pages", pages))
    warehouse.raw.import_markers(
        make_export_df(spark, "run_markers", [commit(ingest_run)])
    )


def store_listings(spark, warehouse, *records: dict) -> None:
    overwrite_table(
        warehouse.dimension, dimension_rows(archive(spark, (run(1), records)))
    )


def collect_city_counts(spark, warehouse) -> dict:
    return {
        row.city: row.brewery_count for row in warehouse.summary.read(spark).collect()
    }


def test_curate_requires_committed_run(spark, warehouse):
    with pytest.raises(NoCommittedRun):
        curate(spark, warehouse.raw, warehouse.dimension)


@pytest.mark.parametrize(
    ("contents", "check"),
    [
        ([b"[]"], "non_empty"),
        ([body(listing("b")), body(listing("b"))], "unique_id"),
        ([body(listing("b", name="�"))], "has_proper_encoding"),
        ([body(listing("b", address_1=None))], "has_address"),
        ([body(listing("b"), listing("c")), b""], "readable_pages"),
    ],
)
def test_failed_check_leaves_dimension_unchanged(spark, warehouse, contents, check):
    land_and_commit(spark, warehouse, run(2), *contents)
    with pytest.raises(ChecksFailed) as exc_info:
        curate(spark, warehouse.raw, warehouse.dimension, strict_address=True)
    assert check in exc_info.value.check_names
    assert warehouse.dimension.read(spark).isEmpty()


def test_backfill_matches_incremental_curation(spark, warehouse):
    runs = [
        (
            run(1),
            [
                listing("back"),
                listing("blank", phone=None),
                listing("gone"),
                listing(None),
            ],
        ),
        (run(2), [listing("back", state_province="South"), listing("blank", phone="")]),
        (run(3), [listing("twice"), listing("twice")]),
        (run(4), [listing("back"), listing(None)]),
    ]
    for ingest_run, records in runs:
        if ingest_run != run(3):
            land_and_commit(spark, warehouse, ingest_run, body(*records))
            load_time = datetime.combine(ingest_run.ingestion_date, time(), UTC)
            curate(spark, warehouse.raw, warehouse.dimension, load_time)
    incremental_rows = rows_of(warehouse.dimension.read(spark))

    markers_df = make_export_df(
        spark, "run_markers", [commit(ingest_run) for ingest_run, _ in runs]
    )
    records = archive(spark, *runs, (run(5), [listing("uncommitted")]))
    assert backfill(records, markers_df, warehouse.dimension) == {
        run(3).run_id: ["unique_id"]
    }
    assert len(incremental_rows) == 5
    assert_same_rows(
        rows_of(warehouse.dimension.read(spark)), incremental_rows, DIMENSION.names
    )


def test_overlong_partition_value_fails_job_without_blocking_later_loads(
    spark, warehouse
):
    store_listings(spark, warehouse, listing("old"))
    invalid_batch = [listing("a"), listing("b", state_province="x" * 260)]
    markers_df = make_export_df(spark, "run_markers", [commit(run(2))])
    with pytest.raises(UnwritablePartition):
        backfill(
            archive(spark, (run(2), invalid_batch)), markers_df, warehouse.dimension
        )

    responses = [
        response(run(2), 1, body(*invalid_batch)),
        response(run(3), 1, body(listing("c"))),
    ]
    source = RecordedSource(make_export_df(spark, "api_responses", responses))
    failure = daily_load(spark, source, warehouse, run(2), min_records=1)
    assert isinstance(failure.error, UnwritablePartition)
    assert daily_load(spark, source, warehouse, run(3), min_records=1) is None
    assert sorted(row.id for row in warehouse.dimension.read(spark).collect()) == [
        "c",
        "old",
    ]


def test_daily_load_reports_failed_stage_and_continues_after_skipped_ingest(
    spark, warehouse
):
    responses = [
        response(run(1, 6), 1, b"[]"),
        response(run(1, 7), 1, body(listing("a"))),
        response(run(2), 1, body(listing("b"), listing("b"))),
    ]
    source = RecordedSource(make_export_df(spark, "api_responses", responses))
    alerts = []

    def load(ingest_run):
        return daily_load(
            spark, source, warehouse, ingest_run, min_records=1, alert=alerts.append
        )

    assert load(run(1, 6)).stage == "ingest"
    assert load(run(1, 7)) is None
    overwrite_table(warehouse.summary, spark.createDataFrame([], SUMMARY))
    assert load(run(1, 8)) is None
    assert load(run(2)).stage == "curate"
    assert collect_city_counts(spark, warehouse) == {"Alderport": 1}
    assert [alert.run for alert in alerts] == [run(1, 6), run(2)]


def test_daily_load_alerts_and_raises_on_unexpected_error(spark, warehouse):
    alerts = []
    with pytest.raises(AttributeError):
        daily_load(spark, RecordedSource(None), warehouse, run(1), alert=alerts.append)
    assert [alert.stage for alert in alerts] == ["ingest"]


def test_soft_delete_records_first_missing_run_and_clears_on_reappearance(spark):
    (table,) = create_sandbox_tables(spark, history.active_listings_table)

    def merge(day: int, keys: str) -> dict:
        snapshot_df = latest_listings(archive(spark, (run(day), map(listing, keys))))
        history.merge_snapshot(snapshot_df, run(day).run_id, table)
        return {
            row.id: (row.is_active, row.removed_in_run)
            for row in table.read(spark).collect()
        }

    active = (True, None)
    removed = (False, run(2).run_id)
    merge(1, "abc")
    assert merge(2, "a") == {"a": active, "b": removed, "c": removed}
    assert merge(3, "ab") == {"a": active, "b": active, "c": removed}


def test_quarantine_preserves_raw_values_of_rejected_records(spark):
    tables = create_sandbox_tables(
        spark, quarantine.accepted_table, quarantine.quarantine_table
    )
    raw_records = [listing(None), listing("a"), listing("a", name="�"), listing("")]
    records_df = archive(
        spark, (run(1), [record | {"city": " UPPER "} for record in raw_records])
    )
    for _ in range(2):
        quarantine.write_accepted_and_quarantined(records_df, *tables)
    accepted, rejected = (
        table.read(spark).orderBy("record_no").collect() for table in tables
    )
    assert [(row.id, row.city) for row in accepted] == [("", "Upper")]
    assert [row.reason for row in rejected] == ["null_id", "superseded", "bad_encoding"]
    assert {row.city for row in rejected} == {" UPPER "}


def test_tables_are_fully_recovered_after_catalog_loss(spark, tmp_path):
    raw_records = [
        listing("a"),
        listing("b"),
        listing("c", country=None, state_province="a/é"),
    ]
    export_dir = builders.write_exports(
        tmp_path, listing_records=builders.make_archive_rows((run(1), raw_records))
    )
    partition_columns = {("dimension", "country"), ("dimension", "state")}
    assert set(map(tuple, setup_tables_job(spark, export_dir).collect())) == {
        (
            role,
            field.name,
            field.dataType.simpleString(),
            (role, field.name) in partition_columns,
            True,
            n_rows,
        )
        for role, schema, n_rows in (
            ("dimension", DIMENSION, 3),
            ("summary", SUMMARY, 2),
        )
        for field in schema
    }
