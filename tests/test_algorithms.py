"""Compare the distributed algorithms with brute-force reference implementations."""

import itertools
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from lauter.control import create_small_df
from lauter.functions.geo import EARTH_RADIUS_KM
from lauter.operators import joins, similarity
from lauter.operators.components import connected_components
from lauter.operators.joins import with_group_totals
from lauter.operators.medians import compute_median_points
from lauter.operators.neighbours import find_nearest_neighbours
from lauter.session import scoped_setting

POINTS_SCHEMA = "id string, latitude double, longitude double"


def test_group_totals_handle_skewed_and_null_keys(spark):
    keys = ["hot"] * 3000 + [None] * 5 + ["alone"]
    df = create_small_df(spark, enumerate(keys), "n long, key string")
    group_size = F.count("*").alias("size")
    totals_df = with_group_totals(
        df, ["key"], [group_size], "n", having=F.col("size") > 1
    )
    expected = [(n, key, keys.count(key)) for n, key in enumerate(keys[:-1])]
    assert sorted(map(tuple, totals_df.collect())) == expected


def test_median_points_match_median_low(spark):
    rng = random.Random(1)
    groups = {
        f"{size} within {spread}": [
            [round(centre + rng.uniform(-spread, spread), 6) for centre in (0, -90)]
            for _ in range(size)
        ]
        for size in (1, 2, 5, 6, 400)
        for spread in (0, 0.000003, 0.03, 80)
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    actual = compute_median_points(
        create_small_df(spark, rows, POINTS_SCHEMA), ["id"]
    ).collect()
    assert {row.id: tuple(row)[1:] for row in actual} == {
        name: (len(points), *map(statistics.median_low, zip(*points)))
        for name, points in groups.items()
    }


def test_connected_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(100)]
    edges += [(1000 + n, 1000) for n in range(1, 200)] * 2
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(90)]
    expected: list[set] = []
    for edge in map(set, edges):
        overlapping = [component for component in expected if component & edge]
        expected = [c for c in expected if c not in overlapping] + [
            edge.union(*overlapping)
        ]

    edges_df = create_small_df(spark, [*edges, (-1, -1)], "a long, b long")
    labels_df = connected_components(edges_df)
    actual = labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in actual)


def generate_points() -> list[tuple[str, float, float]]:
    rng = random.Random(4)
    # Each area is (centre lat, centre lon, lat spread, lon spread). They range from city-block to
    # regional scale and cover the antimeridian and both poles, down to millimetre distances.
    areas = [(48, 11, spread, spread) for spread in (0, 0.00001, 0.001, 0.1, 4)]
    areas += [(-17, 180, 0.2, 0.2), (90, 0, 0.5, 180), (-89.99999, 0, 0.00001, 2)]
    points = [
        (10.0, 180.0),
        (10.0, -180.0),
        (0.0, 20.0),
        (0.0, 20.22483),
        (0.0, 20.449661),
    ]
    for latitude, longitude, lat_spread, lon_spread in areas:
        for _ in range(150):
            wrapped_lon = (
                longitude + rng.uniform(-lon_spread, lon_spread) + 180
            ) % 360 - 180
            points.append(
                (min(latitude + rng.uniform(-lat_spread, lat_spread), 90), wrapped_lon)
            )
    rng.shuffle(points)
    return [
        (f"{n:04}", round(lat, 6), round(lon, 6)) for n, (lat, lon) in enumerate(points)
    ]


def test_skewed_join_key_is_split_across_tiles(spark):
    cell = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("cell")
    members_df = spark.range(60_000).select(cell, F.col("id").alias("first_id"))
    probes_df = spark.range(-1, 2).toDF("cell")
    probes_df, members_df = joins.tile_skewed_keys(
        probes_df, members_df, "cell", "first_id"
    )
    max_tile_size = (
        members_df.groupBy("cell", "tile").count().agg(F.max("count")).first()[0]
    )
    assert max_tile_size < 1.2 * joins.MEMBERS_PER_TILE
    assert sorted(probes_df.collect()) == [
        *((-1, tile) for tile in range(20)),
        (0, 0),
        (1, 0),
    ]


def test_nearest_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "MEMBERS_PER_TILE", 8)
    points = generate_points()
    lat, lon = np.radians([point[1:] for point in points]).T
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    distances_km = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine.clip(max=1)))
    np.fill_diagonal(distances_km, np.inf)
    distances_mm = np.floor(distances_km * 1e6 + 0.5)

    with scoped_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        actual = find_nearest_neighbours(
            create_small_df(spark, points, POINTS_SCHEMA), 25.0
        ).collect()
    assert len(actual) == len(points)
    for row in actual:
        index = int(row.id)
        nearest_index = distances_mm[index].argmin()
        if distances_mm[index, nearest_index] > 25e6:
            assert row.nearest_id is row.distance_km is None
        else:
            assert row.nearest_id == points[nearest_index][0]
            assert row.distance_km == pytest.approx(
                distances_km[index, nearest_index], abs=1e-9
            )


@pytest.mark.parametrize(
    ("threshold", "max_bucket"), [(0.5, 999), (0.7, 999), (0.7, 6), (1.0, 1)]
)
def test_similar_pairs_match_brute_force(spark, monkeypatch, threshold, max_bucket):
    monkeypatch.setattr(similarity, "MAX_BUCKET", max_bucket)
    monkeypatch.setattr(similarity, "MAX_SPLIT_SIZE", 28)
    monkeypatch.setattr(similarity, "TILE_SIZE", 4)
    monkeypatch.setattr(joins, "MEMBERS_PER_TILE", 4)
    rng = random.Random(5)
    texts = ["aaa", "aaaa", "ab", None] + ["copperkettle"] * 15 + ["copperkettles"] * 6
    for length in (3, 4, 5, 8, 12, 20, 30, 45, 60, 70, 90, 300):
        base = "".join(rng.choices("abcdefg𝔥", k=length))
        for _ in range(25):
            offset = rng.randrange(length)
            edit_length = rng.randint(0, 1 + length // 4)
            texts.append(
                base[:offset]
                + "".join(rng.choices("abc", k=edit_length))
                + base[offset + edit_length // 2 :]
            )
    rows = [(f"{n:04}", rng.choice("xxy"), text) for n, text in enumerate(texts)]

    def get_trigrams(text: str | None) -> set[str]:
        return {text[i : i + 3] for i in range(len(text or "") - 2)}

    trigram_sets = [
        (key, block, get_trigrams(text))
        for key, block, text in rows
        if get_trigrams(text)
    ]
    expected = [
        (left, right, len(a & b) / len(a | b))
        for (left, block, a), (right, other_block, b) in itertools.combinations(
            trigram_sets, 2
        )
        if block == other_block and len(a & b) / len(a | b) >= threshold
    ]
    df = create_small_df(spark, rows, "id string, area string, text string")
    assert (
        sorted(similarity.find_similar_pairs(df, ["area"], threshold).collect())
        == expected
    )
