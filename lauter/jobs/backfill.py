"""Backfill: rebuild the dimension from the archive, with the same result as the daily merges."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.control import collect_bounded
from lauter.operators.checks import run_batch_checks, blocks_publish
from lauter.operators.cleaning import dimension_rows
from lauter.operators.runs import select_daily_runs
from lauter.operators.snapshots import list_run_ids, build_scd2_history
from lauter.scratch import workspace
from lauter.storage.staging import overwrite_table
from lauter.storage.tables import Table

log = logging.getLogger(__name__)


def backfill(
    records: DataFrame, markers: DataFrame, dimension: Table
) -> dict[str, list[str]]:
    """Overwrite the dimension with the result of merging each day's selected run, oldest first.

    Runs that fail a blocking check are skipped and returned with the failed check names. If the
    write fails, the dimension is unchanged.

    Merging run by run would rewrite the table once per day of history. The result would be the
    first row of each id's latest version, which can instead be computed in a single shuffle.
    Those rows are materialized first so that diagnosing a failed write does not repeat the shuffle.
    """
    run_ids = list_run_ids(select_daily_runs(markers))
    cleaned_df = dimension_rows(records)
    check_results = run_batch_checks(
        cleaned_df.filter(F.col("run_id").isin(run_ids)), by=["run_id"]
    )
    failures = check_results.filter(blocks_publish()).groupBy("run_id")
    skipped_runs = dict(
        collect_bounded(failures.agg(F.sort_array(F.collect_list("check_name"))))
    )
    for run_id, check_names in sorted(skipped_runs.items()):
        log.warning("Skipping run %s, which fails %s", run_id, ", ".join(check_names))

    valid_df = cleaned_df.filter(
        F.col("run_id").isin([run for run in run_ids if run not in skipped_runs])
    )
    current_df = build_scd2_history(valid_df.filter(F.col("id").isNotNull())).filter(
        "is_current"
    )
    null_id_df = valid_df.filter(F.col("id").isNull())
    merged_df = current_df.select(*null_id_df.columns).union(null_id_df)
    with workspace(records.sparkSession) as checkpoint:
        overwrite_table(
            dimension, checkpoint(merged_df.select(*dimension.schema.names))
        )
    return skipped_runs
