"""External Parquet tables: definition, catalog registration and basic writes."""

import json
import re
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lauter.control import collect_bounded
from lauter.session import scoped_setting, limit_split_size, unsorted_writes
from lauter.storage import files

_OVERWRITE_MODE_SETTING = "spark.sql.sources.partitionOverwriteMode"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_PARTITIONS_REGISTERED_KEY = "partitions_registered"

# Spark stores these partition values in the same directory as null.
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_NULL_PARTITION_VALUES = ("", _NULL_PARTITION_NAME)

# Characters that Spark percent-encodes in partition directory names.
_PATH_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str | None) -> str:
    if text is None:
        return "NULL"
    # Escape the dollar sign so that Spark does not substitute ${...} inside the value.
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{_quote_literal(key)} = {_quote_literal(value)}"
        for key, value in properties.items()
    )


def _escape_partition_value(value: str) -> str:
    return _PATH_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)


def _parse_partition_values(path: str) -> list[str | None]:
    values = (unquote(segment.partition("=")[2]) for segment in path.split("/")[1:])
    return [None if value == _NULL_PARTITION_NAME else value for value in values]


@contextmanager
def _scoped_write_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the split size and default to Zstandard compression.

    Zstandard halves the size of hex hashes, unlike Snappy. A table's `options` take precedence.
    """
    with limit_split_size(spark), scoped_setting(spark, _CODEC_SETTING, "zstd"):
        yield


@dataclass(frozen=True)
class Namespace:
    """A catalog database and the directory that holds its tables."""

    name: str
    folder: str

    def ensure(self, spark: SparkSession) -> None:
        """Create the namespace if it does not exist.

        Dropping a namespace deletes its location, so the location is a sibling of the table
        directories rather than their parent.
        """
        if not spark.catalog.databaseExists(_quote_identifier(self.name)):
            name = _quote_identifier(self.name)
            location = _quote_literal(f"{self.folder}/managed")
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {location}")


@dataclass(frozen=True)
class Table:
    """An external table, whose files outlive its catalog entry. Assumes a single writer.

    A partition is identified by its *key*, a JSON array of its values as strings, or by its *path*
    relative to the table location, such as `/country=A/state=B`. Upserts into an `undoable` table
    record the rows they replace in an undo log.
    """

    namespace: Namespace
    short_name: str
    schema: StructType
    comment: str
    partition_by: tuple[str, ...] = ()
    properties: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)
    undoable: bool = False

    @property
    def name(self) -> str:
        """The quoted, qualified table name."""
        return f"{_quote_identifier(self.namespace.name)}.{_quote_identifier(self.short_name)}"

    @property
    def location(self) -> str:
        """The directory that holds the data files."""
        return f"{self.namespace.folder}/{self.short_name}"

    def ddl(self) -> str:
        """Return the table's CREATE TABLE IF NOT EXISTS statement."""
        optional_clauses = {
            "OPTIONS": _format_properties(self.options),
            "PARTITIONED BY": ", ".join(map(_quote_identifier, self.partition_by)),
            "TBLPROPERTIES": _format_properties(self.properties),
        }
        return "\n".join(
            [
                f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) USING parquet",
                *(
                    f"{clause} ({items})"
                    for clause, items in optional_clauses.items()
                    if items
                ),
                f"LOCATION {_quote_literal(self.location)} COMMENT {_quote_literal(self.comment)}",
            ]
        )

    def ensure(self, spark: SparkSession) -> None:
        """Register the table if it is not in the catalog, and recover any existing partitions.

        A table property, set last, marks partition recovery as complete. Without it, an interrupted
        registration would leave a table that looks empty, and the next merge would overwrite
        existing rows. On a registered table, missing or changed `properties` are set and all
        others are preserved.
        """
        if not spark.catalog.tableExists(self.name):
            self.namespace.ensure(spark)
            files.make_folder(spark, self.location)
            spark.sql(self.ddl())
        stored = (
            self.stored_properties(spark)
            if self.partition_by or self.properties
            else {}
        )
        updates = {
            key: value
            for key, value in self.properties.items()
            if stored.get(key) != value
        }
        if self.partition_by and _PARTITIONS_REGISTERED_KEY not in stored:
            if files.list_child_names(spark, self.location):
                spark.catalog.recoverPartitions(self.name)
            updates[_PARTITIONS_REGISTERED_KEY] = "true"
        if updates:
            spark.sql(
                f"ALTER TABLE {self.name} SET TBLPROPERTIES ({_format_properties(updates)})"
            )

    def unregister(self, spark: SparkSession) -> None:
        """Drop the catalog entry. The table is external, so its files are not deleted."""
        spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def stored_properties(self, spark: SparkSession) -> dict[str, str]:
        """Return the table properties stored in the catalog."""
        return dict(spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table in schema column order, refreshing it to see other sessions' writes."""
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name).selectExpr(
            *map(_quote_identifier, self.schema.names)
        )

    def read_files(self, spark: SparkSession) -> DataFrame:
        """Read the table's Parquet files directly, bypassing the catalog."""
        df = spark.read.schema(self.schema).parquet(self.location)
        return df.selectExpr(*map(_quote_identifier, self.schema.names))

    def read_partitions(self, spark: SparkSession, keys: Collection[str]) -> DataFrame:
        """Read the given partitions. Per-column filters enable metastore partition pruning."""
        df = self.read(spark)
        for name, values in zip(self.partition_by, zip(*map(json.loads, keys))):
            literals = [
                F.lit(v).cast(self.schema[name].dataType) for v in set(values) - {None}
            ]
            predicate = F.col(name).isin(literals)
            df = df.filter(
                predicate | F.col(name).isNull() if None in values else predicate
            )
        return df.filter(self.partition_key().isin(list(keys)))

    def partition_key(self, get_column: Callable[[str], Column] = F.col) -> Column:
        """Build the partition key expression, which is constant for an unpartitioned table."""
        string_cols = (get_column(name).cast("string") for name in self.partition_by)
        values = [
            F.when(~col.isin(*_NULL_PARTITION_VALUES), col) for col in string_cols
        ]
        return F.to_json(F.array(*values)) if values else F.lit("[]")

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Normalize partition values to null wherever Spark would read them back as null."""
        for name in self.partition_by:
            is_non_default = ~F.col(name).cast("string").isin(*_NULL_PARTITION_VALUES)
            df = df.withColumn(name, F.when(is_non_default, F.col(name)))
        return df

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition keys in `df`."""
        keys_df = df.select(*self.partition_by).distinct().select(self.partition_key())
        return {key for (key,) in collect_bounded(keys_df)}

    def partition_keys(self, spark: SparkSession) -> list[str]:
        """List the partition keys from the directory layout, without opening any files."""
        partitions = map(
            _parse_partition_values, self.partition_paths(spark, self.location)
        )
        return [
            json.dumps(p, ensure_ascii=False, separators=(",", ":")) for p in partitions
        ]

    def partition_path(self, key: str) -> str:
        """Return the partition path for `key`, or an empty string for an unpartitioned table."""
        values = zip(self.partition_by, json.loads(key), strict=True)
        return "".join(
            f"/{name}={_escape_partition_value(value or _NULL_PARTITION_NAME)}"
            for name, value in values
        )

    def partition_paths(self, spark: SparkSession, root: str) -> list[str]:
        """List the partition paths under `root`, which must use the table's partition layout."""
        paths = [""]
        for column in self.partition_by:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in files.list_child_names(spark, root + path)
                if name.startswith(f"{column}=")
            ]
        return paths

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` so a small partition is written by one task and a large one by many."""
        return df.hint("rebalance", *self.partition_by)

    def write_files(self, df: DataFrame, output_dir: str) -> None:
        """Write `df` to a new directory with the table's partition layout, without shuffling."""
        writer = df.to(self.schema).write.options(**self.options)
        with _scoped_write_settings(df.sparkSession):
            writer.parquet(output_dir, partitionBy=list(self.partition_by))

    def append(self, df: DataFrame, arranged: bool = False) -> None:
        """Append `df`. Set `arranged` to skip the rebalance if it is already partitioned."""
        insert_df = self._in_stored_order(df if arranged else self.balanced(df))
        with _scoped_write_settings(df.sparkSession):
            insert_df.write.insertInto(self.name)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in `df`. The write is idempotent.

        An unpartitioned table is fully overwritten. Rows are not shuffled here: each task writes
        one file per table partition that it holds.
        """
        spark = df.sparkSession
        with (
            _scoped_write_settings(spark),
            unsorted_writes(spark),
            scoped_setting(spark, _OVERWRITE_MODE_SETTING, "dynamic"),
        ):
            self._in_stored_order(df).write.insertInto(self.name, overwrite=True)

    def clear_partitions(self, spark: SparkSession, keys: Collection[str]) -> None:
        """Truncate and drop the given partitions.

        Dropping a partition of an external table leaves its files, so the rows would reappear when
        the table is registered again. Each partition is therefore overwritten with no rows first.
        """
        nulls = ", ".join(["NULL"] * (len(self.schema) - len(self.partition_by)))
        for key in sorted(keys):
            partition = self._partition_clause(self.partition_path(key))
            spark.sql(
                f"INSERT OVERWRITE {self.name} {partition} SELECT {nulls} WHERE false"
            )
            spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition}")

    def set_aside(self, spark: SparkSession, path: str, version: str) -> None:
        """Move a partition, if it exists, to a versioned backup directory next to the table."""
        if files.exists(spark, self.location + path):
            files.rename(
                spark, self.location + path, f"{self.location}.previous/{version}{path}"
            )

    def move_in(self, spark: SparkSession, source_root: str, path: str) -> None:
        """Move a partition's files from `source_root` into the table, without copying them."""
        source = source_root + path
        target = self.location + path
        if not files.exists(spark, target):
            files.rename(spark, source, target)
        for name in files.list_child_names(spark, source):
            if not name.startswith(("_", ".")):
                files.rename(spark, f"{source}/{name}", f"{target}/{name}")

    def update_catalog(
        self, spark: SparkSession, added: Collection[str], dropped: Collection[str]
    ) -> None:
        """Add and drop the given partition paths in the catalog, then refresh the table."""
        if self.partition_by and added:
            partitions = " ".join(map(self._partition_clause, added))
            spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partitions}")
        if dropped:
            partitions = ", ".join(map(self._partition_clause, dropped))
            spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partitions}")
        spark.catalog.refreshTable(self.name)

    def _partition_clause(self, path: str) -> str:
        values = zip(self.partition_by, _parse_partition_values(path), strict=True)
        spec = ", ".join(
            f"{_quote_identifier(name)} = {_quote_literal(value)}"
            for name, value in values
        )
        return f"PARTITION ({spec})"

    def _in_stored_order(self, df: DataFrame) -> DataFrame:
        """Put partition columns last to match the catalog, since inserts resolve by position."""
        data_columns = (
            name for name in self.schema.names if name not in self.partition_by
        )
        return df.selectExpr(
            *map(_quote_identifier, (*data_columns, *self.partition_by))
        )
