"""Curation: clean and validate the latest committed run, and merge it into the dimension."""

import logging
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import SparkSession

from lauter.functions.dates import processing_time
from lauter.operators.checks import FLAG_TOLERANCES, run_batch_checks, enforce_checks
from lauter.operators.cleaning import dimension_rows
from lauter.operators.merge import FINGERPRINT, fingerprint_differs
from lauter.operators.pages import readable_pages, parse_records_and_bad_pages
from lauter.operators.runs import Run, get_latest_valid_run
from lauter.scratch import workspace
from lauter.storage.raw_layer import RawLayer
from lauter.storage.staging import recover_interrupted_publishes
from lauter.storage.tables import Table
from lauter.storage.upsert import MergeCounts, upsert

log = logging.getLogger(__name__)


def curate(
    spark: SparkSession,
    raw: RawLayer,
    dimension: Table,
    clock: datetime | Callable[[Run], datetime] | None = None,
    tolerances: Mapping[str, float] = FLAG_TOLERANCES,
    strict_address: bool = False,
) -> MergeCounts | None:
    """Upsert the latest valid run: insert new ids, update changed rows and delete nothing.

    Written rows are timestamped with `clock`, which may be a function of the run. Raises
    `JobFailed` before any write if no run is committed, a page is unreadable or a check fails.
    There is no fallback to an older run.

    If a merge of this run was interrupted, the job only completes it and returns None. Merging
    again would duplicate records with a null id.
    """
    recovered_run_ids = recover_interrupted_publishes(spark, dimension)
    run = get_latest_valid_run(raw.current_markers(spark))
    if run.run_id in recovered_run_ids:
        return None

    records = parse_records_and_bad_pages(run.rows_of(raw.pages.read(spark)))
    processed_at = processing_time(clock(run) if callable(clock) else clock)
    cleaned_df = dimension_rows(records, processed_at, strict_address)
    with workspace(spark) as checkpoint:
        batch_df = checkpoint(cleaned_df.select(*dimension.schema.names, "bad_body"))
        check_results = run_batch_checks(
            batch_df, tolerances=tolerances, also=[readable_pages()]
        )
        enforce_checks(check_results, f"Run {run.run_id}")
        counts = upsert(
            dimension,
            batch_df,
            ["id"],
            fingerprint_differs(),
            label=run.run_id,
            compared=FINGERPRINT,
        )
    log.info("Merged run %s: %s", run.run_id, counts)
    return counts
