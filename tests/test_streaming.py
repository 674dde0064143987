"""Tests for streaming jobs with out-of-order data, restarts and replayed micro-batches."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lauter.plans.rehearsals.recovery import Stopped
from lauter.plans.rehearsals.sandbox import create_sandbox_tables
from lauter.sources.exports import EXPORT_SCHEMAS
from lauter.streaming import keyed_log, listings, monitors, pages
from lauter.streaming.schedule import Schedule
from tests.builders import (
    NOON,
    make_archive_rows,
    body,
    commit,
    make_export_df,
    listing,
    page,
    response,
    run,
)


class FailsBeforeCommit(Schedule):
    """Fails after writing a micro-batch but before committing it, so a restart replays it."""

    def start(self, stream_df, write_batch, mode="append"):
        def write_then_fail(batch_df, batch_no):
            write_batch(batch_df, batch_no)
            raise Stopped

        return super().start(stream_df, write_then_fail, mode)


class StreamingJobRunner:
    """Restarts a streaming job from its checkpoint for each new set of input rows."""

    def __init__(self, spark, folder: Path, job, *table_names: str):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.table_names = table_names

    def deliver(self, *rows_per_table: list[dict], twice: bool = False) -> None:
        for name, rows in zip(self.table_names, rows_per_table, strict=True):
            input_df = make_export_df(self.spark, name, rows).coalesce(1)
            input_df.write.parquet(f"{self.folder}/{name}", mode="append")
        if twice:
            with pytest.raises(StreamingQueryException, match="Stopped"):
                self._run(FailsBeforeCommit)
        self._run(Schedule)

    def _run(self, schedule_cls: type[Schedule]) -> None:
        streams = (
            self.spark.readStream.schema(EXPORT_SCHEMAS[name]).parquet(
                f"{self.folder}/{name}"
            )
            for name in self.table_names
        )
        self.job(
            *streams, schedule=schedule_cls(f"{self.folder}/progress")
        ).awaitTermination()


def values(spark, table, *columns: str) -> list[tuple]:
    return sorted(map(tuple, table.read(spark).select(*columns).collect()))


def test_page_parser_is_idempotent_on_batch_replay(spark, tmp_path):
    records, bad_pages = create_sandbox_tables(
        spark, pages.record_table, pages.bad_page_table
    )
    job = partial(pages.start_page_parser, records=records, bad_pages=bad_pages)
    runner = StreamingJobRunner(spark, tmp_path, job, "raw_pages")
    runner.deliver([page(run(1), 1, body(listing("a")))])
    # The truncated page is synthetic test data.
    runner.deliver(
        [page(run(1), 2, body(listing("a"))), page(run(1), 3, b"[{")], twice=True
    )
    assert values(spark, records, "page", "id", "latitude") == [
        (1, "a", 50.5),
        (2, "a", 50.5),
    ]
    assert values(spark, bad_pages, "page", "body") == [(3, b"[{")]


def test_pages_are_released_only_after_run_commit(spark, tmp_path):
    (released,) = create_sandbox_tables(spark, pages.released_page_table)
    job = partial(pages.start_page_release, released=released)
    runner = StreamingJobRunner(spark, tmp_path, job, "raw_pages", "run_markers")
    runner.deliver([page(run(1), 1, b""), page(run(3), 3, b"")], [commit(run(2))])
    assert values(spark, released, "page") == []
    runner.deliver(
        [page(run(2), 2, b"", NOON + timedelta(days=9))], [commit(run(1))], twice=True
    )
    assert values(spark, released, "page", "is_late") == [(1, False), (2, True)]


def test_upsert_keeps_latest_record_regardless_of_arrival_order(spark, tmp_path):
    (dimension,) = create_sandbox_tables(spark, listings.live_dimension_table)
    job = partial(listings.start_dimension_upsert, dimension=dimension)
    runner = StreamingJobRunner(spark, tmp_path, job, "listing_records")
    old_a, old_b, new_a, new_b = make_archive_rows(
        (run(1), [listing("a", state_province="South"), listing("b")]),
        (run(2), [listing("a"), listing("b")]),
    )
    runner.deliver([new_a, old_b])
    initial_files = set(dimension.read(spark).inputFiles())
    runner.deliver([old_a, new_b], twice=True)
    latest_df = keyed_log.read_latest_rows(spark, dimension).select(
        "record_no", "state"
    )
    assert sorted(latest_df.collect()) == [(2, "North"), (3, "North")]
    assert initial_files < set(dimension.read(spark).inputFiles())


def test_membership_log_is_compacted_to_one_row_per_listing(spark, monkeypatch):
    monkeypatch.setattr(keyed_log, "MAX_BATCHES", 2)
    members, counts = create_sandbox_tables(
        spark, listings.membership_table, listings.live_counts_table
    )
    for batch_no, keys in enumerate(["ab", "a", "b"]):
        records = [listing(key, city=f"City {batch_no}") for key in keys]
        batch_df = make_export_df(
            spark, "listing_records", make_archive_rows((run(batch_no + 1), records))
        )
        listings.update_counts(batch_df, batch_no, members, counts)
    assert values(spark, members, "batch_no", "id") == [(1, "a"), (1, "b"), (2, "b")]
    assert values(spark, counts, "city", "brewery_count") == [
        ("City 1", 1),
        ("City 2", 1),
    ]


def test_counts_update_when_listings_change_group(spark, tmp_path):
    members, counts = create_sandbox_tables(
        spark, listings.membership_table, listings.live_counts_table
    )
    job = partial(listings.start_location_counts, members=members, counts=counts)
    runner = StreamingJobRunner(spark, tmp_path, job, "listing_records")
    runner.deliver(
        make_archive_rows(
            (run(2), [listing("a", city="Old"), listing("b"), listing("c")])
        )
    )
    assert values(spark, counts, "city", "brewery_count") == [
        ("Alderport", 2),
        ("Old", 1),
    ]
    # The name with an encoding error is synthetic test data.
    updates = [listing("a", city="New"), listing("b", name="�"), listing(None)]
    runner.deliver(
        make_archive_rows((run(3), updates), (run(1), [listing("c", city="Late")])),
        twice=True,
    )
    assert values(spark, counts, "city", "brewery_count") == [
        ("Alderport", 1),
        ("New", 1),
    ]


def test_each_version_is_emitted_once(spark, tmp_path):
    (feed,) = create_sandbox_tables(spark, listings.version_feed_table)
    job = partial(listings.start_version_feed, feed=feed)
    runner = StreamingJobRunner(spark, tmp_path, job, "listing_records")
    records = make_archive_rows(
        *((run(day), [listing("a", city=city)]) for day, city in enumerate("XYx", 1))
    )
    runner.deliver(records[2:])
    runner.deliver(records[:2], twice=True)
    assert values(spark, feed, "record_no", "run_id") == [
        (1, run(2).run_id),
        (2, run(3).run_id),
    ]
    assert "RocksDBStateStoreProvider" in (tmp_path / "progress/offsets/0").read_text()


def test_late_records_update_their_window_and_can_clear_an_alert(
    spark, tmp_path, caplog
):
    (report,) = create_sandbox_tables(spark, monitors.quality_window_table)
    job = partial(monitors.start_quality_monitor, report=report)
    runner = StreamingJobRunner(spark, tmp_path, job, "listing_records")
    next_week_listing = listing("z", loaded_at=NOON + timedelta(days=7))
    runner.deliver(
        make_archive_rows((run(1), [listing("a", website_url=None), next_week_listing]))
    )
    assert "1 windows break a tolerance" in caplog.text
    runner.deliver(make_archive_rows((run(1), [listing("b")])), twice=True)
    assert values(spark, report, "total", "no_website", "alert") == [
        (1, 0, False),
        (2, 1, False),
    ]


def test_late_failure_merges_two_outages_without_rewriting_other_runs(spark, tmp_path):
    failures, outages = create_sandbox_tables(
        spark, monitors.failure_table, monitors.outage_table
    )
    job = partial(monitors.start_outage_monitor, failures=failures, outages=outages)
    runner = StreamingJobRunner(spark, tmp_path, job, "api_responses")
    first, middle, last = (
        response(
            run(1),
            n,
            None,
            http_status=500,
            requested_at=NOON + timedelta(seconds=60 * n),
        )
        for n in (1, 2, 3)
    )
    runner.deliver([first, last, response(run(2), 1, None, http_status=None)])
    assert values(spark, outages, "n_failures", "n_timeouts") == [
        (1, 0),
        (1, 0),
        (1, 1),
    ]
    initial_files = set(outages.read(spark).inputFiles())
    runner.deliver([middle, first], twice=True)
    assert values(spark, outages, "n_failures", "n_timeouts") == [(1, 1), (3, 0)]
    (unchanged_file,) = initial_files & set(outages.read(spark).inputFiles())
    assert run(2).run_id in unchanged_file
