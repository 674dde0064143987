import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from lauter.llm.near_dedup import Similarity, find_near_duplicates
from lauter.llm.setsketch import JointLikelihood, band_width, merge, compute_sketches
from lauter.llm.support.arrays import lengths_to_bounds, splitmix64
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    collect_sorted_tuples,
    words_of,
)


def sketches_of(sets: list[range]) -> np.ndarray:
    hashes = splitmix64(
        np.array([element for elements in sets for element in elements], np.uint64)
    )
    return compute_sketches(
        hashes, lengths_to_bounds([len(elements) for elements in sets]), 256
    )


def test_merged_sketches_equal_sketch_of_union():
    a, b, union, singleton, empty = sketches_of(
        [range(70), range(40, 900), range(900), [5], []]
    )
    assert (merge(a, b) == union).all()
    assert (merge(a, singleton) == a).all()
    assert singleton.all() and not empty.any()
    assert (sketches_of([range(70)])[0] == a).all()


@pytest.mark.parametrize("shared, may_reach", [(80, 1.0), (50, 0.0)])
def test_joint_estimates_are_unbiased_with_no_false_negatives(shared, may_reach):
    starts = range(0, 300_000, 1_000)
    sizes = np.full(300, 90)
    a, b = (
        sketches_of([range(s + k, s + k + 90) for s in starts])
        for k in (0, 90 - shared)
    )
    likelihood = JointLikelihood(a, b, sizes, sizes)
    assert likelihood.estimate().mean() == pytest.approx(
        shared / (180 - shared), abs=0.005
    )
    assert likelihood.estimate().std() < 0.035
    assert likelihood.may_reach(0.8, 1e-6).mean() == may_reach


def test_band_width_is_largest_allowed_by_false_negative_rate():
    assert [band_width(256, threshold, 1e-6) for threshold in (0.8, 0.85, 1.0)] == [
        5,
        7,
        256,
    ]


def brute_force_near_dedup(
    texts: list[str | None], n: int, threshold: str
) -> list[tuple]:
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    shingle_sets = []
    for words in (words_of((text or "").translate(lowercase_table)) for text in texts):
        shingle_sets.append(
            {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} - {()}
        )
    component_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and len(a & b) >= Fraction(threshold) * len(a | b):
            old_id, new_id = max(component_ids[i], component_ids[j]), min(
                component_ids[i], component_ids[j]
            )
            component_ids = [
                new_id if component_id == old_id else component_id
                for component_id in component_ids
            ]
    return [
        (i, len(shingle_sets[i]), component_id, i == component_id)
        for i, component_id in enumerate(component_ids)
    ]


@pytest.mark.parametrize("n, threshold, crowded_above", [(3, "0.85", 8), (5, "0.8", 1)])
def test_clusters_match_brute_force(spark, n, threshold, crowded_above):
    rng = random.Random(n)
    base_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 90)]
    texts = [
        apply_random_edits(rng, base_text, rng.randrange(12)) for _ in range(90)
    ] + [base_text.upper()] * 20
    texts += [
        f"{generate_text(rng, rng.randrange(2, 25))} {boilerplate}" for _ in range(60)
    ]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts += [*edit_chain, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "É", "é"]
    rng.shuffle(texts)

    similarity = Similarity(n, float(threshold))
    clusters_df = find_near_duplicates(
        make_documents_df(spark, enumerate(texts)), similarity, crowded_above
    )
    assert collect_sorted_tuples(clusters_df) == brute_force_near_dedup(
        texts, n, threshold
    )


def test_threshold_is_inclusive_and_duplicate_ids_share_one_node(spark):
    def make_numbered_text(n: int, prefix: str) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n))

    rows = [
        (1, make_numbered_text(22, "a")),
        (2, make_numbered_text(19, "a")),
        (2, make_numbered_text(19, "a")),
    ]
    rows += [
        (3, make_numbered_text(22, "b")),
        (4, make_numbered_text(18, "b")),
        (4, "c"),
        (5, "c"),
        (None, "c"),
    ]
    clusters_df = find_near_duplicates(
        make_documents_df(spark, rows), Similarity(3, 0.85)
    )
    assert collect_sorted_tuples(
        clusters_df, "doc_id", "n_shingles", "component_id"
    ) == [
        (1, 20, 1),
        (2, 17, 1),
        (2, 17, 1),
        (3, 20, 3),
        (4, 1, 4),
        (4, 16, 4),
        (5, 1, 4),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
