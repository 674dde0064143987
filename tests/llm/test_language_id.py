import random
from itertools import pairwise, product

import numpy as np
import pytest

from lauter.control import create_small_df
from lauter.llm.crf import Lattice
from lauter.llm.language_id import UNDETERMINED, identify_languages, train_tagger
from lauter.llm.support.arrays import lengths_to_bounds
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_language_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(3)
    rows = [
        (n, generate_language_text(rng, lang, 90), lang)
        for n, lang in enumerate([*SYLLABLES] * 60)
    ]
    rows += [
        (900, None, "aa"),
        (901, "12 34", "zz"),
        (902, "kaki", None),
        (None, "taku", "aa"),
    ]
    return train_tagger(
        with_conflicting_columns(
            create_small_df(spark, rows + rows[:2], LABELLED_SCHEMA)
        )
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    bounds = lengths_to_bounds([3, 0, 5, 1, 5])
    emissions = rng.normal(size=(14, 3)) * 2
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((14, 3))
    transition_counts = np.zeros((3, 3))
    for tokens in (
        np.arange(start, end) for start, end in pairwise(bounds) if start < end
    ):
        paths = np.array(list(product(range(3), repeat=len(tokens))))
        scores = emissions[tokens, paths].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        for path, probability in zip(
            paths, np.exp(scores) / np.exp(scores).sum(), strict=True
        ):
            marginals[tokens, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)

    lattice = Lattice(emissions, transitions, bounds)
    assert lattice.marginals() == pytest.approx(marginals)
    assert lattice.expected_transitions() == pytest.approx(transition_counts)


def test_predicts_language_of_held_out_documents(spark, tagger):
    rng = random.Random(4)
    languages = [*SYLLABLES] * 40
    documents_df = make_documents_df(
        spark,
        enumerate(generate_language_text(rng, lang, 6).upper() for lang in languages),
    )
    predicted = collect_sorted_tuples(
        identify_languages(documents_df, tagger), "doc_id", "lang_pred"
    )
    assert predicted == list(enumerate(languages))
    assert tagger.languages == tuple(SYLLABLES)


def test_context_disambiguates_shared_word_in_code_switched_text(spark, tagger):
    segments = [
        "kaki tani ma kuta niki",
        "Schölung berein ma zukeit einber",
        "доми стаков ренуда",
    ]
    text = "🙂 " + ", ".join(segments) + "!"
    documents_df = make_documents_df(spark, enumerate(["öö", text]), partitions=1)
    _, row = sorted(identify_languages(documents_df, tagger).collect())
    assert [(lang, text[start:end]) for lang, start, end in row.spans] == [
        *zip(SYLLABLES, segments)
    ]
    assert row.score == pytest.approx(5 / 13, abs=0.03)


def test_handles_edge_case_texts(spark, tagger):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "12 + 3 = 15", "́"]),
        (3, "one"),
        (None, "kaki"),
    ]
    results = collect_sorted_tuples(
        identify_languages(make_documents_df(spark, rows), tagger)
    )
    assert [row[0] for row in results if row[1:] == (UNDETERMINED, 0.0, [])] == [
        0,
        1,
        2,
        10,
        11,
    ]
    assert len(results) == 13 and results[3] == results[4]
    assert all(row[1] in SYLLABLES and 0 < row[2] <= 1 for row in results[3:11])


def test_handles_empty_input_and_empty_training_set(spark, tagger):
    assert identify_languages(make_documents_df(spark, []), tagger).collect() == []
    untrained_tagger = train_tagger(create_small_df(spark, [], LABELLED_SCHEMA))
    for model, text in ((untrained_tagger, "kaki"), (tagger, None)):
        result_df = identify_languages(make_documents_df(spark, [(1, text)]), model)
        assert collect_sorted_tuples(result_df) == [(1, UNDETERMINED, 0.0, [])]
