"""Rollback: revert a bad load in the dimension and summary tables."""

import logging
from datetime import datetime

from pyspark.sql import SparkSession

from lauter.jobs.summarize import in_doubt, recount
from lauter.storage.tables import Table
from lauter.storage.upsert import undo_merges

log = logging.getLogger(__name__)


def roll_back(
    spark: SparkSession,
    dimension: Table,
    summary: Table,
    n_merges: int = 1,
    clock: datetime | None = None,
) -> int:
    """Undo the last `n_merges` into the dimension, recompute the summary, return the number undone.

    Neither raw pages nor the archive are read. Merges from before a backfill cannot be undone. If
    the job is interrupted between the two tables, call it with `n_merges=0` to resync the summary.

    The bad run stays committed, so curation merges it again until a newer run is committed.
    """
    with in_doubt(spark, summary):
        n_undone = undo_merges(spark, dimension, ["id"], n_merges)
        log.info("Undid %d merges into %s", n_undone, dimension.name)
        recount(spark, dimension, summary, clock)
    return n_undone
