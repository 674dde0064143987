"""Views of the archive: the latest row of each listing, overall and per run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lauter.control import collect_bounded
from lauter.operators.cleaning import (
    dimension_rows,
    prepare_for_storage,
    normalize,
    resolve_fields,
)
from lauter.operators.key_filter import key_filter, key_hash, repeated_keys, split_by
from lauter.operators.ranking import first_per_group
from lauter.schemas import DIMENSION
from lauter.scratch import materialize
from lauter.session import limit_shuffle_partition_size


def get_latest_records(records: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the last record of the latest run for each non-null id and value of `per`."""
    with_id = records.filter(F.col("id").isNotNull())
    return first_per_group(
        with_id, ["id", *per], [F.desc("run_id"), F.desc("record_no")]
    )


def prune_outdated_records(records: DataFrame) -> DataFrame:
    """Return a superset of `get_latest_records`, shuffling only keys.

    Runs are snapshots, so most listings were last seen in the same run. That run is kept in full
    and the others are pruned with a key filter. This is useful before steps that need most columns.
    """
    with_id = records.filter(F.col("id").isNotNull())
    keys = ["id", "run_id"]
    with limit_shuffle_partition_size(records.sparkSession):
        latest_keys = materialize(
            get_latest_records(with_id).select("run_id", key_hash(keys))
        )
    in_main_run = F.col("run_id").eqNullSafe(
        latest_keys.agg(F.mode("run_id")).first()[0]
    )
    other_runs, _ = split_by(
        with_id.filter(~in_main_run), key_filter(latest_keys.filter(~in_main_run)), keys
    )
    return with_id.filter(in_main_run).union(other_runs)


def get_latest_dimension_rows(
    records: DataFrame, strict_address: bool = False
) -> DataFrame:
    """Return each listing's latest dimension row, deduplicating before normalizing and hashing."""
    return prepare_for_storage(
        normalize(get_latest_records(resolve_fields(records, strict_address)))
    )


def latest_listings(records: DataFrame) -> DataFrame:
    """Return `get_latest_dimension_rows` projected to the dimension schema."""
    return get_latest_dimension_rows(records).select(*DIMENSION.names)


def deduplicate_merge_batch(records: DataFrame) -> DataFrame:
    """Deduplicate a run for an unchecked merge, keeping the last row per id and all null-id rows.

    Only records whose id may be duplicated are shuffled.
    """
    with_id = records.filter(F.isnotnull("id"))
    without_id = records.filter(F.isnull("id"))
    possible_duplicates, unique = split_by(
        with_id, repeated_keys(with_id, ["id"]), ["id"]
    )
    passthrough = dimension_rows(unique.union(without_id)).select(*DIMENSION.names)
    return latest_listings(possible_duplicates).union(passthrough)


def build_observations(records: DataFrame, per: str = "run_id") -> DataFrame:
    """Return each listing's latest dimension row per run, or per value of `per`.

    The archive's own columns are retained. Rows are partitioned by id alone, so windows over a
    listing's history can reuse the shuffle. Skewed ids are deduplicated map-side first.
    """
    with_id = records.filter(F.col("id").isNotNull())
    if skewed_ids := _find_skewed_ids(with_id):
        is_skewed = F.col("id").isin(skewed_ids)
        with_id = with_id.filter(~is_skewed).union(
            get_latest_records(with_id.filter(is_skewed), [per])
        )
    arrival_window = Window.partitionBy("id").orderBy(
        *dict.fromkeys([per, "run_id", "record_no"])
    )
    is_last = ~F.lead(per).over(arrival_window).eqNullSafe(F.col(per))
    return (
        dimension_rows(with_id)
        .withColumn("_is_last", is_last)
        .filter("_is_last")
        .drop("_is_last")
    )


def _find_skewed_ids(records: DataFrame) -> list[str]:
    """Sample the keys to find ids that occur roughly 10,000 times or more in a run.

    The result only affects the query plan. It is capped at the 1,000 most frequent ids, as any
    other id accounts for under 0.1% of the rows.
    """
    sample_counts = (
        records.select("id", "run_id")
        .sample(0.001, seed=0)
        .groupBy("id", "run_id")
        .count()
    )
    return [
        row.id
        for row in sample_counts.filter("count >= 10")
        .orderBy(F.desc("count"))
        .take(1000)
    ]


def listing_history_window() -> WindowSpec:
    """Return a window over each listing's observations in chronological order.

    A listing has at most one observation per run, so there are no hot keys.
    """
    return Window.partitionBy("id").orderBy("run_id")


def previous(column_name: str) -> Column:
    """Return a column's value in the listing's previous observation."""
    return F.lag(column_name).over(listing_history_window())


def filter_version_starts(observations: DataFrame) -> DataFrame:
    """Keep each listing's first observation and any whose hash differs from the previous one."""
    with_previous_hash = observations.withColumn("_hash_before", previous("hash_merge"))
    is_unchanged = F.col("hash_merge").eqNullSafe(F.col("_hash_before"))
    return with_previous_hash.filter(~is_unchanged).drop("_hash_before")


def build_scd2_history(observations: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: one row per listing version with its valid run range."""
    return (
        filter_version_starts(observations)
        .withColumns(
            {
                "version": F.row_number().over(listing_history_window()).cast("long"),
                "valid_from_run": F.col("run_id"),
                "valid_to_run": F.lead("run_id").over(listing_history_window()),
            }
        )
        .withColumn("is_current", F.col("valid_to_run").isNull())
    )


def list_run_ids(records: DataFrame) -> list[str]:
    """Return the ids of the runs that have records, oldest first."""
    return sorted(
        row.run_id for row in collect_bounded(records.select("run_id").distinct())
    )


def split_latest_run(records: DataFrame) -> tuple[DataFrame, DataFrame, str | None]:
    """Return the records of earlier runs, the records of the latest run and the latest run id."""
    latest_run_id = records.agg(F.max("run_id")).first()[0]
    run_id = F.col("run_id")
    return (
        records.filter(run_id < latest_run_id),
        records.filter(run_id == latest_run_id),
        latest_run_id,
    )
