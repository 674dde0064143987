"""The raw layer: pages partitioned by date and run, plus markers identifying committed runs."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.control import create_small_df
from lauter.functions.dates import processing_time
from lauter.operators.ranking import first_per_group
from lauter.operators.runs import LATEST_MARKER, RUN_KEYS, SUCCESS_MARKER, Run
from lauter.storage.staging import recover_interrupted_publishes
from lauter.storage.tables import Table

IMPORTED_COMMIT_NO = 0


def get_current_markers(marker_log_df: DataFrame) -> DataFrame:
    """Return the latest log entry for each marker."""
    newest_first = [F.desc("commit_no"), F.desc("written_at")]
    return first_per_group(marker_log_df, [*RUN_KEYS, "marker"], newest_first)


@dataclass(frozen=True)
class RawLayer:
    """Storage for raw pages and run markers.

    Pages are stored as Parquet rows rather than individual files, so a large run produces only a
    few large files. Markers form an append-only log in which the entry with the highest
    `commit_no` for each marker is current.
    """

    pages: Table
    markers: Table

    def ensure(self, spark: SparkSession) -> None:
        """Register both tables if they do not exist."""
        self.pages.ensure(spark)
        self.markers.ensure(spark)

    def import_pages(self, pages_df: DataFrame) -> None:
        """Import complete runs that were landed externally."""
        self.pages.overwrite_partitions(pages_df)

    def import_markers(self, markers_df: DataFrame) -> None:
        """Append the markers of imported runs. Later commits take precedence over them."""
        self.markers.append(
            markers_df.withColumn("commit_no", F.lit(IMPORTED_COMMIT_NO))
        )

    def marker_log(self, spark: SparkSession) -> DataFrame:
        """Read all unexpired markers (only three per run) into one partition to avoid shuffles."""
        recover_interrupted_publishes(spark, self.markers)
        return self.markers.read(spark).coalesce(1)

    def current_markers(self, spark: SparkSession) -> DataFrame:
        """Read the latest log entry for each marker."""
        return get_current_markers(self.marker_log(spark))

    def land(self, pages_df: DataFrame, landed_at: datetime | None = None) -> None:
        """Write pages to their date and run partitions, overwriting any interrupted attempt."""
        self.pages.overwrite_partitions(
            pages_df.withColumn("landed_at", processing_time(landed_at))
        )

    def commit(
        self,
        spark: SparkSession,
        manifests: Mapping[Run, Mapping],
        committed_at: datetime,
    ) -> None:
        """Commit landed runs, mark their dates as complete and record each date's latest run.

        All markers are written to one file, so a date cannot be complete without a committed run.
        """
        marker_texts = {}
        for run, manifest in sorted(manifests.items()):
            day = run.ingestion_date
            marker_texts[day, run.run_id, SUCCESS_MARKER] = marker_texts[
                day, None, SUCCESS_MARKER
            ] = json.dumps(manifest)
            marker_texts[day, None, LATEST_MARKER] = run.run_id
        commit_no = (
            self.marker_log(spark).agg(F.max("commit_no")).first()[0]
            or IMPORTED_COMMIT_NO
        ) + 1
        rows = [
            (*key, text, committed_at, commit_no) for key, text in marker_texts.items()
        ]
        markers_df = create_small_df(spark, rows, self.markers.schema).coalesce(1)
        markers_df.write.insertInto(self.markers.name)
