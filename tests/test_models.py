"""Tests for model quality on held-out rows and behaviour on degenerate training data."""

import hashlib
from collections import Counter
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from lauter.control import create_small_df
from lauter.models import pair_matching, regions
from lauter.models.listing_state import predict_states
from lauter.models.listing_type import predict_types
from lauter.models.pair_matching import score_pairs
from lauter.models.regions import assign_regions
from lauter.operators.snapshots import latest_listings
from lauter.plans.cleaning.records import current_listings
from lauter.plans.predictions import listings as predictions
from lauter.sources.exports import read_export
from tests.builders import (
    archive,
    make_archive_rows,
    make_export_df,
    listing,
    run,
    write_exports,
)
from tests.comparison import run_equivalent_sql


def is_held_out(key: str) -> bool:
    return hashlib.sha256(key.encode()).hexdigest()[0] in "012"


HELD_OUT_IDS = [key for key in map(str, range(60)) if is_held_out(key)]
TRAINING_IDS = [key for key in map(str, range(60)) if not is_held_out(key)]


def query_ids(export_dir: str, relation: str) -> list[str]:
    return sorted(
        row["id"]
        for row in run_equivalent_sql(export_dir, relation, "SELECT id FROM result")
    )


def to_unit_vectors(points) -> np.ndarray:
    lat, lon = np.radians(points).T
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1
    )


def test_type_model_beats_majority_class_baseline(spark, data_dir):
    rows = predictions.predict_brewery_type(spark, data_dir).collect()
    assert sorted(row.id for row in rows) == query_ids(data_dir, "current_listings")
    label_counts = Counter(row.label for row in rows if row.role == "train")
    assert all(
        row.predicted_type in label_counts and 0 <= row.confidence <= 1 for row in rows
    )

    test_rows = [row for row in rows if row.role == "test"]
    assert test_rows == [row for row in rows if row.label and is_held_out(row.id)]
    baseline = mean(row.label == label_counts.most_common(1)[0][0] for row in test_rows)
    assert mean(row.predicted_type == row.label for row in test_rows) >= baseline + 0.15


def test_type_model_handles_high_cardinality_labels(spark):
    labels = [first + second for first in "abcdefgh" for second in "abcdefghij"]
    records = [
        listing(str(n), name=label, brewery_type=label)
        for n, label in enumerate(labels * 12)
    ]
    rows = predict_types(latest_listings(archive(spark, (run(1), records)))).collect()
    assert [row.predicted_type for row in rows] == [row.label for row in rows]


@pytest.mark.parametrize(
    ("model", "passes", "query"),
    [
        (pair_matching, 2, predictions.match_listing_pairs),
        (regions, 0, predictions.geo_regions),
    ],
)
def test_fit_raises_when_not_converged(
    spark, data_dir, monkeypatch, model, passes, query
):
    monkeypatch.setattr(model, "MAX_PASSES", passes)
    with pytest.raises(ArithmeticError, match="had not settled"):
        query(spark, data_dir)


def test_type_model_learns_from_training_rows_only(spark):
    non_training_records = [listing(key, brewery_type="bar") for key in HELD_OUT_IDS]
    non_training_records.append(listing("blank", brewery_type=" ", name=None))
    untrained_predictions = predict_types(
        latest_listings(archive(spark, (run(1), non_training_records)))
    ).collect()
    assert {(row.predicted_type, row.confidence) for row in untrained_predictions} == {
        (None, None)
    }
    assert {row.role for row in untrained_predictions} == {"test", "unlabelled"}

    records_df = archive(
        spark,
        (
            run(1),
            [*non_training_records, listing(TRAINING_IDS[0], brewery_type=" Micro")],
        ),
    )
    assert {
        row.predicted_type
        for row in predict_types(latest_listings(records_df)).collect()
    } == {"micro"}


def test_state_model_meets_accuracy_threshold(spark, data_dir):
    rows = predictions.predict_state(spark, data_dir).collect()
    assert sorted(row.id for row in rows) == query_ids(data_dir, "located_listings")
    assert {row[4:] for row in rows} <= {
        row[2:4] for row in rows if row.role == "train"
    }
    assert mean(row[4:] == row[2:4] for row in rows if row.role == "test") >= 0.85


@pytest.mark.parametrize(
    ("training", "state"), [([], None), (TRAINING_IDS[:1], "North")]
)
def test_state_model_handles_points_far_from_training_data(spark, training, state):
    distant_records = [
        listing(key, latitude="-90", longitude="180", state_province="Ice")
        for key in HELD_OUT_IDS
    ]
    located_df = latest_listings(
        archive(spark, (run(1), [*distant_records, *map(listing, training)]))
    )
    assert {row.predicted_state for row in predict_states(located_df).collect()} == {
        state
    }


def test_pair_model_meets_accuracy_threshold_and_is_symmetric(spark, data_dir):
    rows = predictions.match_listing_pairs(spark, data_dir).collect()
    assert (
        mean(row.predicted_same == row.same_place for row in rows if row.role == "test")
        >= 0.9
    )

    pairs_df = read_export(spark, data_dir, "match_labels")
    swapped_df = pairs_df.withColumns(
        {"left_id": F.col("right_id"), "right_id": F.col("left_id")}
    )
    swapped_rows = score_pairs(swapped_df, current_listings(spark, data_dir)).collect()
    scores = {row.pair_no: row.score for row in rows}
    assert {row.pair_no: row.score for row in swapped_rows} == pytest.approx(scores)


def test_pair_model_returns_neutral_score_for_single_class_training_data(spark):
    a, b = TRAINING_IDS[:2]
    pairs = [
        {"pair_no": pair_no, "left_id": a, "right_id": right_id, "same_place": label}
        for pair_no, (right_id, label) in enumerate(
            [(b, True), (b, None), ("unknown", False)]
        )
    ]
    listings_df = latest_listings(archive(spark, (run(1), [listing(a), {"id": b}])))
    scored_rows = (
        score_pairs(make_export_df(spark, "match_labels", pairs), listings_df)
        .orderBy("pair_no")
        .collect()
    )
    assert scored_rows == [
        (0, "train", True, 0.5, True),
        (1, "unlabelled", None, 0.5, True),
    ]


def test_region_clusters_are_compact_and_converged(spark, data_dir):
    rows = predictions.geo_regions(spark, data_dir).collect()
    assert sorted(row.id for row in rows) == query_ids(data_dir, "located_listings")
    region_ids = np.array([row.region for row in rows])
    region_centroids = sorted({row[3:] for row in rows})
    assert [region for region, *_ in region_centroids] == list(range(12))

    points = to_unit_vectors([row[1:3] for row in rows])
    centroids = to_unit_vectors([centroid for _, *centroid in region_centroids])
    costs = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_costs = costs[np.arange(len(rows)), region_ids]
    assert assigned_costs == pytest.approx(costs.min(axis=1))

    def min_cluster_cost(members: np.ndarray) -> float:
        return 2 * (len(members) - np.linalg.norm(members.sum(axis=0)))

    assert assigned_costs.sum() <= 1.01 * sum(
        min_cluster_cost(points[region_ids == n]) for n in range(12)
    )
    assert assigned_costs.sum() <= 0.02 * min_cluster_cost(points)


@pytest.mark.parametrize(
    ("points", "n_regions"),
    [
        ([], 0),
        ([(5.0, 180.0), (5.0, -180.0), (90.0, 1.0), (90.0, 2.0), (-90.0, 0.0)], 3),
        ([(48.0, 11.0)] * 50 + [(48.0 + n / 1e6, 11.0) for n in range(8)], 4),
    ],
)
def test_region_count_does_not_exceed_distinct_points(spark, points, n_regions):
    located_df = create_small_df(spark, points, "latitude double, longitude double")
    region_ids = [row.region for row in assign_regions(located_df, 4).collect()]
    assert (len(region_ids), set(region_ids)) == (len(points), set(range(n_regions)))


def test_injected_anomalies_rank_first_with_expected_reason(spark, tmp_path):
    anomalies = [
        listing(
            "position", name="Brewery", latitude="4.25", longitude="50.5", phone="1"
        ),
        listing("postal_pattern", name="Brewery", postal_code="n/a"),
        listing("name_length", name="Long " * 500),
        listing("flagged", name="Long " * 500, website_url=None),
    ]
    inliers = [listing(str(n), name="Brewery", phone="1" * (n % 3)) for n in range(200)]
    export_dir = write_exports(
        tmp_path, listing_records=make_archive_rows((run(1), anomalies + inliers))
    )
    rows = (
        predictions.listing_anomaly_scores(spark, export_dir)
        .orderBy("anomaly_rank")
        .collect()
    )
    assert len(rows) == 203
    assert all(row.main_reason == row.id and row.score > 4 for row in rows[:3])
    assert {(row.score, row.main_reason, row.anomaly_rank) for row in rows[3:]} == {
        (0, None, 4)
    }
