"""Write-audit-publish for Parquet tables: a failed write leaves the table unchanged.

New rows are written once to a sibling staging directory with the table's layout, so data errors
surface before the table is modified. Publishing writes a manifest, renames the staged partitions
into the table, and marks the manifest as published. A crash before the manifest is written leaves
the table untouched; after that, `recover_interrupted_publishes` completes the remaining renames.
Readers may see a mix of old and new partitions during the renames, but no rows are lost.
"""

import json
import logging
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from lauter.errors import UnwritablePartition, WriteFailed
from lauter.storage import files, undo_log
from lauter.storage.tables import Table

log = logging.getLogger(__name__)

# Maximum directory name length on local file systems and, by default, on HDFS.
MAX_NAME_BYTES = 255

_WRITE_ERRORS = (OSError, Py4JJavaError, PySparkException)


def _format_error_cause(error: Exception) -> str:
    """Return the first line of the error message, without the stack trace."""
    message = str(error.java_exception if isinstance(error, Py4JJavaError) else error)
    return message.strip().partition("\n")[0]


@dataclass(frozen=True)
class StagedWrite:
    """A staged write to a set of partitions or to an entire unpartitioned table."""

    spark: SparkSession
    table: Table
    folder: str

    @property
    def _note(self) -> str:
        return f"{self.folder}/publishing.json"

    @property
    def _rows(self) -> str:
        return f"{self.folder}/rows"

    def write(self, arranged: DataFrame) -> None:
        """Write rows to staging. On failure, raise `WriteFailed` with the table name and cause."""
        table = self.table
        try:
            table.write_files(arranged, self._rows)
        except _WRITE_ERRORS as error:
            if key := self._overlong_partition(arranged):
                cause = f"{key} is too long to name a folder"
                raise UnwritablePartition(table.name, cause) from error
            raise WriteFailed(table.name, _format_error_cause(error)) from error

    def _overlong_partition(self, rows: DataFrame) -> str | None:
        # This re-evaluates a DataFrame that just failed, so it may fail again.
        with suppress(*_WRITE_ERRORS):
            for key in sorted(self.table.partitions_of(rows)):
                dir_names = self.table.partition_path(key).encode().split(b"/")
                if max(map(len, dir_names)) > MAX_NAME_BYTES:
                    return key
        return None

    def attach(self, rows: DataFrame) -> str:
        """Stage sidecar data for the table and return its directory to pass to `publish`."""
        sidecar_dir = f"{self.folder}/attached"
        try:
            rows.write.parquet(sidecar_dir)
        except _WRITE_ERRORS as error:
            raise WriteFailed(self.table.name, _format_error_cause(error)) from error
        return sidecar_dir

    def rows(self) -> DataFrame:
        """Read the staged rows. Only valid until they are published."""
        return self.spark.read.schema(self.table.schema).parquet(self._rows)

    def is_publishing(self) -> bool:
        """Return whether a publish has started but not completed."""
        return files.exists(self.spark, self._note)

    def publish(
        self,
        vacated: Collection[str] = (),
        append_keys: Collection[str] = (),
        label: str = "",
        renames: Mapping[str, str] | None = None,
    ) -> None:
        """Replace the corresponding table partitions with the staged ones.

        Partitions in `append_keys` are appended to instead. Partitions in `vacated` are dropped if
        nothing was staged for them. `label` lets a restarted job identify its own write.
        `renames` maps additional directories to new paths, applied as part of the same publish.
        """
        staged_paths = set(self.table.partition_paths(self.spark, self._rows))
        manifest = {
            "label": label,
            "staged": sorted(staged_paths),
            "extended": sorted(map(self.table.partition_path, append_keys)),
            "emptied": sorted(
                set(map(self.table.partition_path, vacated)) - staged_paths
            ),
            "renames": dict(renames or {}),
        }
        files.write_text_atomic(self.spark, self._note, json.dumps(manifest))
        self.finish()

    def finish(self) -> str:
        """Apply the manifest's remaining operations and return its label."""
        spark, table = self.spark, self.table
        manifest = json.loads(files.read_text_file(spark, self._note))
        version = f"{datetime.now(UTC):%Y%m%d_%H%M%S}-{uuid.uuid4().hex[:8]}"
        append_paths = set(manifest["extended"])
        for path in manifest["staged"]:
            if files.exists(spark, self._rows + path):
                if path not in append_paths:
                    table.set_aside(spark, path, version)
                table.move_in(spark, self._rows, path)
        for path in manifest["emptied"]:
            table.set_aside(spark, path, version)
        for old_path, new_path in manifest.get("renames", {}).items():
            if files.exists(spark, old_path):
                files.rename(spark, old_path, new_path)
        table.update_catalog(
            spark, added=manifest["staged"], dropped=manifest["emptied"]
        )
        files.rename(spark, self._note, f"{self.folder}/published.json")
        return manifest["label"]


def _staging_root(table: Table) -> str:
    return f"{table.location}.staging"


@contextmanager
def staged(
    table: Table, rows: DataFrame, arranged: bool = False
) -> Iterator[StagedWrite]:
    """Stage `rows` for `table`, deleting the staging directory on exit unless recovery needs it.

    Set `arranged` to skip the shuffle when the rows are already partitioned for writing.
    """
    spark = rows.sparkSession

    def needs_recovery(staging_dir: str) -> bool:
        return StagedWrite(spark, table, staging_dir).is_publishing()

    with files.working_folder(
        spark, _staging_root(table), keep_if=needs_recovery
    ) as staging_dir:
        staged_write = StagedWrite(spark, table, staging_dir)
        staged_write.write(rows if arranged else table.balanced(rows))
        yield staged_write


def overwrite_table(table: Table, rows: DataFrame, arranged: bool = False) -> None:
    """Overwrite all rows, preserving table comments and properties.

    A failed write leaves the existing rows intact. After a successful overwrite, earlier merges
    can no longer be undone.
    """
    spark = rows.sparkSession
    recover_interrupted_publishes(spark, table)
    with staged(table, rows, arranged) as staged_write:
        undo_renames = undo_log.plan_close_renames(
            table, undo_log.list_undoable_merges(spark, table)
        )
        staged_write.publish(vacated=table.partition_keys(spark), renames=undo_renames)


def recover_interrupted_publishes(spark: SparkSession, table: Table) -> list[str]:
    """Complete any interrupted publishes and return their labels.

    Jobs call this before using the table.
    """
    root, labels = _staging_root(table), []
    for name in files.list_child_names(spark, root):
        staged_write = StagedWrite(spark, table, f"{root}/{name}")
        if staged_write.is_publishing():
            labels.append(staged_write.finish())
            log.warning("Finished an interrupted write to %s", table.name)
    return labels
