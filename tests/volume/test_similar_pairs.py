"""Texts with no similar match are excluded from the joins that generate pairs."""

from lauter.control import create_small_df
from lauter.operators.similarity import find_similar_pairs
from tests.volume.support import (
    BULK_BYTES,
    N_LISTINGS,
    make_incompressible_text,
    shuffling_under,
)


def test_unmatched_text_ids_are_shuffled_once(spark):
    rows = [
        (make_incompressible_text(n), "x", make_incompressible_text(n, 20))
        for n in range(N_LISTINGS)
    ]
    rows += [("a", "x", "millstone"), ("b", "x", "millstone"), ("c", "x", "millstones")]
    df = create_small_df(spark, rows, "id string, area string, text string")
    with shuffling_under(spark, 1.5 * BULK_BYTES):
        pairs = find_similar_pairs(df, ["area"], 0.7)
        assert sorted(pairs.collect()) == [
            ("a", "b", 1.0),
            ("a", "c", 0.875),
            ("b", "c", 0.875),
        ]
