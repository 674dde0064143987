"""Table names and storage locations for a deployment."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import SparkSession

from lauter.operators.runs import RUN_KEYS
from lauter.schemas import (
    ARCHIVE,
    DIMENSION,
    RAW_MARKERS,
    RAW_PAGES,
    STATE_KEYS,
    SUMMARY,
)
from lauter.scratch import scratch_folder
from lauter.storage import files
from lauter.storage.raw_layer import RawLayer
from lauter.storage.tables import Namespace, Table

GOVERNANCE_PROPERTIES = {
    "update_frequency": "daily",
    "sensitive_data": "no",
    "needs_masking": "no",
}

# Spark reserves the property `owner` for the user who created a table.
OWNER_PROPERTY = "data_owner"

# A page is about 80 kB. Small row groups keep read batches small and the files splittable.
PAGE_FILE_OPTIONS = {"compression": "zstd", "parquet.block.row.count.limit": "64"}


@dataclass(frozen=True)
class Warehouse:
    """Three namespaces under the absolute path `root`, named `<prefix>_<layer>`.

    Setup applies `properties`, such as `source`, to the dimension and summary tables.
    The `owner` property is stored as `OWNER_PROPERTY`.
    """

    root: str
    prefix: str = "directory"
    properties: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def sandbox(cls, spark: SparkSession) -> Self:
        """Return a new, empty warehouse in the shared scratch directory."""
        root = files.qualify_path(spark, scratch_folder(spark, "warehouse"))
        return cls(root, f"sandbox_{uuid.uuid4().hex[:12]}")

    def namespace(self, layer: str) -> Namespace:
        """Return the namespace for the 'raw', 'curated' or 'summary' layer."""
        return Namespace(f"{self.prefix}_{layer}", f"{self.root.rstrip('/')}/{layer}")

    @property
    def raw(self) -> RawLayer:
        """The raw layer's page and marker tables."""
        namespace = self.namespace("raw")
        return RawLayer(
            pages=Table(
                namespace,
                "pages",
                RAW_PAGES,
                "Pages of the directory as the source sent them",
                partition_by=RUN_KEYS,
                options=PAGE_FILE_OPTIONS,
            ),
            markers=Table(
                namespace, "markers", RAW_MARKERS, "Log of commits and day pointers"
            ),
        )

    @property
    def archive(self) -> Table:
        """The archive table, with one row per record of each archived run."""
        return Table(
            self.namespace("raw"),
            "records",
            ARCHIVE,
            "Records of earlier runs, parsed but not cleaned",
            partition_by=RUN_KEYS,
        )

    @property
    def dimension(self) -> Table:
        """The dimension table, with one row per listing."""
        return Table(
            self.namespace("curated"),
            "listings",
            DIMENSION,
            "Latest checked values of every listing that the directory has held",
            partition_by=STATE_KEYS,
            properties=self._described("incremental"),
            undoable=True,
        )

    @property
    def summary(self) -> Table:
        """The summary table, with one row per location and type."""
        return Table(
            self.namespace("summary"),
            "location_counts",
            SUMMARY,
            "Listings per country, state, city and type",
            properties=self._described("full refresh"),
        )

    def _described(self, load_type: str) -> dict[str, str]:
        overrides = {
            OWNER_PROPERTY if k == "owner" else k: v for k, v in self.properties.items()
        }
        return {**GOVERNANCE_PROPERTIES, "load_type": load_type, **overrides}
