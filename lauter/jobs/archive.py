"""Archiving: retain records of committed runs for historical reports after raw pages expire."""

import logging
from typing import NamedTuple

from pyspark.sql import SparkSession

from lauter.storage.archive import get_archive_backlog
from lauter.storage.raw_layer import RawLayer
from lauter.storage.staging import recover_interrupted_publishes, staged
from lauter.storage.tables import Table

log = logging.getLogger(__name__)


class ArchiveOutcome(NamedTuple):
    """Counts of records per archived run (`added`) and bad pages per skipped run (`left_out`)."""

    added: dict[str, int]
    left_out: dict[str, int]


def archive_runs(spark: SparkSession, raw: RawLayer, archive: Table) -> ArchiveOutcome:
    """Append every committed run not yet archived, even if it is not its day's selected run.

    Each run is published atomically by a single directory rename, so reruns and restarts are
    idempotent. Files from earlier runs are not modified. Records are written by the tasks that
    parse them, without a shuffle.
    """
    archive.ensure(spark)
    recover_interrupted_publishes(spark, archive)
    backlog = get_archive_backlog(
        raw.pages.read(spark), raw.current_markers(spark), archive
    )
    for run_id, n_pages in backlog.bad_pages.items():
        log.error(
            "Run %s is not archived: %d of its pages cannot be read", run_id, n_pages
        )
    if backlog.n_records:
        with staged(archive, backlog.records, arranged=True) as staged_write:
            staged_write.publish()
        log.info("Archived these runs, with this many records: %s", backlog.n_records)
    return ArchiveOutcome(backlog.n_records, backlog.bad_pages)
