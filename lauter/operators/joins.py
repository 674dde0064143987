"""Many-to-one join helpers for nullable or skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.functions.flags import all_of
from lauter.scratch import materialize

N_SALTS = 1024
MEMBERS_PER_TILE = 1024

MAX_BROADCAST_BYTES = 64 * 2**20

# Per-row memory overhead in a join's hash table, excluding column values.
_ROW_OVERHEAD_BYTES = 64


def prefix_columns(rows: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix all column names except those in `keep`, to disambiguate a self-join."""
    return rows.toDF(
        *(name if name in keep else prefix + name for name in rows.columns)
    )


def row_bytes(columns: Sequence[str]) -> Column:
    """Return a conservative estimate of the broadcast size of one row of `columns`, in bytes."""
    return (
        2 * F.octet_length(F.concat_ws("", *columns)).cast("long") + _ROW_OVERHEAD_BYTES
    )


def _estimate_total_bytes(rows: DataFrame) -> int:
    return rows.agg(F.sum(row_bytes(rows.columns))).first()[0] or 0


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan `rows` and return whether their estimated size is within the broadcast limit."""
    return _estimate_total_bytes(rows) <= MAX_BROADCAST_BYTES


def exceeds_broadcast_row_limit(rows: DataFrame) -> bool:
    """Return whether the row count alone rules out a broadcast. The scan stops at the limit."""
    return bool(
        rows.select().offset(MAX_BROADCAST_BYTES // _ROW_OVERHEAD_BYTES).take(1)
    )


def broadcast_if_small(rows: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if `rows` fit the size limit; larger inputs use a shuffle join.

    Adaptive query execution makes the same choice, but only after shuffling the other side. Unless
    `n_bytes` (the sum of `row_bytes`) is given, the rows are materialized and measured first.
    """
    if n_bytes is None:
        rows = materialize(rows)
        n_bytes = _estimate_total_bytes(rows)
    return F.broadcast(rows) if n_bytes <= MAX_BROADCAST_BYTES else rows


def prefilter_by_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop unmatched rows with a broadcast semi-join, ahead of a join with `other_df`.

    `other_df` is read twice. If its keys exceed the broadcast limit, all rows are returned.
    """
    keys_df = other_df.select(*keys)
    if not fits_broadcast(keys_df):
        return rows
    return rows.join(F.broadcast(keys_df), list(keys), "left_semi")


def tile_skewed_keys(
    probes: DataFrame, members: DataFrame, key: str, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a many-to-many join on `key` and `tile` to split skewed keys across tasks.

    Each member gets one tile of its key; probes are replicated to all. `members` is read twice.
    """
    tile_counts = members.groupBy(key).agg(
        F.ceil(F.count("*") / MEMBERS_PER_TILE).alias("tile")
    )
    skewed_keys = materialize(tile_counts.filter(F.col("tile") > 1))
    if not (n_bytes := _estimate_total_bytes(skewed_keys)):
        return probes.withColumn("tile", F.lit(0)), members.withColumn("tile", F.lit(0))
    skewed_keys = broadcast_if_small(skewed_keys, n_bytes)
    n_tiles = F.coalesce("tile", F.lit(1))
    all_tiles = F.explode(F.sequence(F.lit(0), n_tiles - 1))
    hashed_tile = F.pmod(F.hash(spread_by), n_tiles)
    return (
        probes.join(skewed_keys, key, "left").withColumn("tile", all_tiles),
        members.join(skewed_keys, key, "left").withColumn("tile", hashed_tile),
    )


def look_up(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup_df` to `rows` using null-safe equality on `keys`.

    Null-safe keys force a dedicated shuffle on both sides, even if `lookup_df` was just grouped
    by the same columns. That plan lets adaptive query execution split a skewed key across
    tasks, or broadcast `lookup_df` if runtime statistics show that it is small.
    """
    renamed_df = lookup_df.withColumnsRenamed({key: f"_entry_{key}" for key in keys})
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(f"_entry_{key}")) for key in keys
    )
    return rows.join(renamed_df, join_condition, how).drop(
        *(f"_entry_{key}" for key in keys)
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Perform a many-to-one inner join, salting the keys to spread skew across tasks.

    Each lookup row is replicated only to the salts that its key uses. `rows` is read twice.
    """
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(N_SALTS)).cast("int")
    )
    salted_lookup = (
        salted_rows.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_rows.join(salted_lookup, [*keys, "_salt"]).drop("_salt")


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add the group aggregates `agg_exprs` to each row, without shuffling a group to one task.

    Rows are salted by `spread_by`. A group's aggregates are replicated only to the salts that its
    rows use, so a skewed group is spread across tasks while a singleton still costs one row.
    Groups that do not satisfy `having` are dropped. `rows` is read twice.
    """
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(N_SALTS)))
    totals = salted_rows.groupBy(*keys).agg(
        *agg_exprs, F.collect_set("_salt").alias("_salt")
    )
    filtered_totals = totals if having is None else totals.filter(having)
    salted_totals = filtered_totals.withColumn("_salt", F.explode("_salt"))
    return look_up(salted_rows, salted_totals, [*keys, "_salt"], "inner").drop("_salt")
