"""Texts with no similar match are excluded from the clustering joins."""

import itertools
import random

from lauter.control import create_small_df
from lauter.operators import joins, similarity
from lauter.operators.similarity import find_similar_groups
from tests.volume.support import (
    BULK_BYTES,
    N_LISTINGS,
    make_incompressible_text,
    shuffling_under,
)


def test_unclustered_text_ids_are_shuffled_once(spark):
    rows = [
        (make_incompressible_text(n), "x", make_incompressible_text(n, 20))
        for n in range(N_LISTINGS)
    ]
    rows += [("a", "x", "millstone"), ("b", "x", "millstone"), ("c", "x", "millstones")]
    df = create_small_df(spark, rows, "id string, area string, text string")
    with shuffling_under(spark, 1.5 * BULK_BYTES):
        groups = find_similar_groups(df, ["area"], 0.7).select(
            "id", "group_id", "cluster_size"
        )
        assert sorted(groups.collect()) == [("a", "a", 3), ("b", "a", 3), ("c", "c", 3)]


def test_large_block_trigrams_are_not_shuffled(plain):
    plain.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (str(n), "x", make_incompressible_text(n, 30))
        for n in range(3 * similarity.MAX_BUCKET)
    ]
    rows += [("a", "x", "millstone"), ("b", "x", "millstones")]
    df = create_small_df(plain, rows, "id string, area string, text string")
    with shuffling_under(plain, 200 * len(rows)):
        groups = find_similar_groups(df, ["area"], 0.7).select("id", "cluster_id")
        assert sorted(groups.collect()) == [("a", "a"), ("b", "a")]


def test_finds_all_pairs_in_single_task_and_oversized_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "MAX_BLOCK_LENGTH", 2000)
    monkeypatch.setattr(similarity, "MAX_BUCKET", 6)
    monkeypatch.setattr(similarity, "MAX_SPLIT_SIZE", 28)
    monkeypatch.setattr(joins, "MEMBERS_PER_TILE", 4)
    rng, rows = random.Random(7), []
    for length in (3, 5, 12, 20, 30, 45, 70):
        base_text = "".join(rng.choices("abcdefgh", k=length))
        for area in ["oversized"] * 25 + ["fitting"] * 8:
            pos = rng.randrange(length)
            rows.append(
                (
                    f"{len(rows):04}",
                    area,
                    base_text[:pos] + rng.choice("abc") + base_text[pos:],
                )
            )
    trigram_sets = [
        (key, area, {t[i : i + 3] for i in range(len(t) - 2)}) for key, area, t in rows
    ]
    expected = [
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, area, a), (right_id, other_area, b) in itertools.combinations(
            trigram_sets, 2
        )
        if area == other_area and len(a & b) / len(a | b) >= 0.7
    ]
    df = create_small_df(spark, rows, "id string, area string, text string")
    assert (
        sorted(similarity.find_similar_pairs(df, ["area"], 0.7).collect()) == expected
    )
