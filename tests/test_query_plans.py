"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.operators import joins
from lauter.operators.cleaning import dimension_rows
from lauter.operators.pages import parse_page_records, parse_records_and_bad_pages
from lauter.operators.snapshots import build_observations
from lauter.operators.summary import REQUIRED_FLAGS, build_summary
from lauter.plans.catalog import discover_queries
from lauter.sources.exports import read_export
from lauter.storage.staging import overwrite_table
from tests.builders import archive, listing, run

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("row_fingerprint", 0),
        ("page_profile", 0),
        ("current_listings", 1),
        ("presence_spans", 1),
        ("quality_by_region", 1),
        ("location_summary", 2),
        ("column_change_log", 1),
        ("column_profile", 2),
        ("schema_drift_report", 2),
    ],
)
def test_shuffle_count_and_no_python_udfs_or_cross_joins(
    spark, data_dir, plan_of, name, shuffles
):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)


def test_ids_are_partially_deduplicated_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["current_listings"](spark, data_dir))
    assert re.search(
        r"Exchange hashpartitioning\(id.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.mark.parametrize("name", ["run_churn", "partition_moves", "type_transitions"])
def test_history_queries_shuffle_archive_once(spark, data_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(id#", plan)) == 1


def test_skewed_id_is_deduplicated_per_run_before_shuffle(spark, plan_of):
    records_df = archive(
        spark, (run(1), [listing("a")] * 30_000), (run(2), map(listing, "aab"))
    )
    observations_df = build_observations(records_df).select("id", "record_no")
    assert re.search("WindowGroupLimit.*Partial", plan_of(observations_df))
    assert sorted(observations_df.collect()) == [
        ("a", 29_999),
        ("a", 30_001),
        ("b", 30_002),
    ]


def test_summary_prunes_unused_columns(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["location_summary"](spark, data_dir), "formatted")
    assert "id" in get_scanned_columns(plan)
    assert not get_scanned_columns(plan) & {
        "latitude",
        "phone",
        "website_url",
        "postal_code",
        "page",
    }
    assert "sha2" not in plan


def test_filters_are_pushed_down_to_dimension_scan(spark, warehouse, plan_of):
    records = [listing("a"), listing("b", state_province="South")]
    overwrite_table(
        warehouse.dimension, dimension_rows(archive(spark, (run(1), records)))
    )
    north_df = warehouse.dimension.read_partitions(spark, ['["Examplia","North"]'])
    plan = plan_of(build_summary(north_df), "formatted")
    assert re.search(r"PushedFilters: .*has_proper_encoding", plan)
    assert "state=North" in plan and "state=South" not in plan
    assert get_scanned_columns(plan) == {"id", "city", "brewery_type", *REQUIRED_FLAGS}


def test_bad_page_detection_does_not_reparse_json(spark, data_dir, plan_of):
    pages_df = read_export(spark, data_dir, "raw_pages")
    baseline_plan = plan_of(parse_page_records(pages_df))
    detection_plan = plan_of(parse_records_and_bad_pages(pages_df))
    assert detection_plan.count("from_json") == baseline_plan.count("from_json") > 0


def test_lookup_against_own_aggregate_splits_skewed_partition(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    skewed_key = F.when(F.col("id") % 20 == 0, F.col("id"))
    df = session.range(0, 200_000, 1, 8).withColumn("key", skewed_key)
    totals_df = df.groupBy("key").count()
    joined_df = joins.look_up(df, totals_df, ["key"]).agg(F.sum("id"), F.max("count"))
    assert joined_df.collect()[0][1] == 190_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(("n_keys", "fits"), [(10, True), (1000, False)])
def test_keys_are_broadcast_only_below_size_limit(
    spark, monkeypatch, plan_of, n_keys, fits
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(5000)
    keys_df = session.range(n_keys)
    for joined_df in (
        df.join(joins.broadcast_if_small(keys_df), "id"),
        joins.prefilter_by_keys(df, keys_df, ["id"]).join(keys_df, "id"),
    ):
        assert ("Broadcast" in plan_of(joined_df), joined_df.count()) == (fits, n_keys)
