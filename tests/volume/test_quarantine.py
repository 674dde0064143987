"""Test that any sort needed to write records partitioned by run fits in task memory."""

from pyspark.sql import functions as F

from lauter.jobs import quarantine
from lauter.operators.cleaning import dimension_rows
from lauter.plans.rehearsals.sandbox import create_sandbox_tables
from lauter.sources.exports import read_archive
from lauter.storage.compaction import get_partition_file_stats
from tests.builders import archive, listing, run
from tests.volume.support import (
    BULK_BYTES,
    N_LISTINGS,
    URL_BYTES,
    require_small_splits,
    make_incompressible_text,
    shuffling_under,
    require_unbuffered_write,
)


def test_records_are_sorted_in_small_splits_and_compressed(plain, bulky_dir):
    tables = create_sandbox_tables(
        plain, quarantine.accepted_table, quarantine.quarantine_table
    )
    quarantine.write_accepted_and_quarantined(
        require_small_splits(read_archive(plain, bulky_dir)), *tables
    )
    assert [table.read(plain).count() for table in tables] == [5001, 0]
    assert (
        get_partition_file_stats(plain, tables[0]).agg(F.sum("n_bytes")).first()[0]
        < 0.7 * 5001 * URL_BYTES
    )


def test_accepted_records_are_partitioned_by_run_without_a_sort(plain, bulky_dir):
    (accepted,) = create_sandbox_tables(plain, quarantine.accepted_table)
    records_df = require_unbuffered_write(
        read_archive(plain, bulky_dir), accepted.location
    )
    accepted.overwrite_partitions(dimension_rows(records_df))
    run_counts_df = accepted.read(plain).groupBy("run_id").count()
    assert [n_records for _, n_records in sorted(run_counts_df.collect())] == [5000, 1]


def test_unique_ids_are_not_shuffled(spark):
    listings = [listing(make_incompressible_text(i)) for i in range(N_LISTINGS)]
    records_df = archive(spark, (run(1), [*listings, listings[7]]), (run(2), listings))
    with shuffling_under(spark, BULK_BYTES / 4):
        rejected = (
            quarantine.with_rejection_reason(records_df)
            .filter("reason IS NOT NULL")
            .collect()
        )
    assert [(row.record_no, row.reason) for row in rejected] == [(7, "superseded")]
