"""Compare the archive table, which is partitioned by run, with the raw layer."""

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.operators.archiving import Backlog, get_backlog
from lauter.operators.runs import Run
from lauter.storage.tables import Table


def list_archived_runs(spark: SparkSession, archive: Table) -> list[Run]:
    """List the runs that have a partition directory in the archive."""
    keys = map(json.loads, archive.partition_keys(spark))
    return [Run(date.fromisoformat(day), run_id) for day, run_id in keys]


def get_archive_backlog(
    pages_df: DataFrame, markers_df: DataFrame, archive: Table
) -> Backlog:
    """Return the committed runs missing from `archive`, continuing its `record_no` sequence.

    Only the archive's partition names and `record_no` column are read. It need not exist yet.
    """
    spark = pages_df.sparkSession
    archived_run_ids = {run.run_id for run in list_archived_runs(spark, archive)}
    max_record_no = (
        archive.read_files(spark).agg(F.max("record_no")).first()[0]
        if archived_run_ids
        else None
    )
    return get_backlog(
        pages_df,
        markers_df,
        archived_run_ids,
        0 if max_record_no is None else max_record_no + 1,
    )
