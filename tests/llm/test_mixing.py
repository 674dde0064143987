import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lauter.control import create_small_df
from lauter.llm.domains import predict_domain_posteriors, train_classifier
from lauter.llm.mixing import sample_copy_counts, fit_sampling_rates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, domain string"
MEMBERSHIPS_SCHEMA = "doc_id long, n_tokens long, posteriors map<string,double>"


@pytest.fixture(scope="module")
def memberships(spark):
    rng = np.random.default_rng(7)
    posteriors = rng.dirichlet([0.5, 0.2, 0.1], 600).tolist()
    rows = [
        (n, int(rng.integers(1, 900)), [*zip("xyz", p)])
        for n, p in enumerate(posteriors)
    ]
    rows += [(600, None, [("x", 1.0)]), (601, 5, None), (None, 0, []), rows[0]]
    return with_conflicting_columns(create_small_df(spark, rows, MEMBERSHIPS_SCHEMA))


def expected_tokens(rates_df) -> list[float]:
    rows = [row for row in rates_df.collect() if row.n_tokens and row.posteriors]
    return [
        sum(r.rate * r.n_tokens * r.posteriors.get(domain, 0) for r in rows)
        for domain in "xyz"
    ]


def test_expected_tokens_match_targets(memberships):
    weights = {"x": 2, "y": 3, "z": 5, "absent": 9}
    rates_df = fit_sampling_rates(
        memberships, weights, total_tokens=100_000, max_rate=3.0
    )
    assert expected_tokens(rates_df) == pytest.approx(
        [20_000, 30_000, 50_000], rel=0.01
    )
    assert rates_df.filter("rate between 0 and 3").count() == 604


def test_infeasible_targets_yield_closest_mixture(spark):
    rows = [(1, 100, [("x", 1.0)]), (2, 10, [("y", 1.0)]), (3, 50, [("z", 1.0)])]
    rates_df = fit_sampling_rates(
        create_small_df(spark, rows, MEMBERSHIPS_SCHEMA),
        {"x": 1, "y": 1},
        total_tokens=80,
    )
    assert expected_tokens(rates_df) == pytest.approx([40, 10, 0], abs=0.01)


def test_raises_when_fit_does_not_converge(memberships):
    with pytest.raises(ArithmeticError):
        fit_sampling_rates(memberships, {"x": 1, "z": 4}, tolerance=1e-9, max_steps=1)


def test_mean_copy_count_matches_sampling_rate(spark):
    rates_df = spark.range(30_000).select(
        F.col("id").alias("doc_id"),
        F.get(F.lit([0.0, 1.0, 2.25]), F.col("id") % 3).alias("rate"),
    )
    stats_df = (
        sample_copy_counts(rates_df)
        .groupBy("rate")
        .agg(F.avg("copies"), F.max("copies"))
    )
    assert collect_sorted_tuples(stats_df) == [
        (0, 0, 0),
        (1, 1, 1),
        (2.25, pytest.approx(2.25, abs=0.02), 3),
    ]


def test_held_out_posteriors_are_confident_with_markers_and_uncertain_without(spark):
    rng = random.Random(7)
    markers = ["def ();", "HEREBY", "", ""]
    domains = ["code", "law", "law", "talk"]
    texts = [
        f"{generate_text(rng, 40, vocabulary=200)} {markers[n % 4]}" for n in range(800)
    ]
    documents_df = make_documents_df(
        spark, [*enumerate([*texts, *EDGE_CASE_TEXTS]), (803, "one"), (None, "x")]
    )
    labels = [(n, domains[n % 4]) for n in range(600)] + [
        (0, "code"),
        (1, None),
        (9_999, "lost"),
    ]
    classifier = train_classifier(
        documents_df, create_small_df(spark, labels, LABELS_SCHEMA)
    )

    result_df = predict_domain_posteriors(documents_df, classifier)
    rows = sorted(result_df.collect(), key=lambda row: row.doc_id)
    assert all(row.posteriors["code"] > 0.99 for row in rows[600:800:4])
    assert all(row.posteriors["law"] > 0.99 for row in rows[601:800:4])
    for row in rows[602:800:4] + rows[800:]:
        assert row.posteriors == pytest.approx(
            {"code": 0, "law": 0.5, "talk": 0.5}, abs=0.01
        )
    assert [row.n_tokens for row in rows[799:805]] == [40, 0, 0, 0, 2, 1]


def test_rare_words_jointly_predict_domain(spark):
    rng = random.Random(7)
    texts = [generate_text(rng, 40, vocabulary=200) for _ in range(1_200)]
    for n in range(120):
        texts[10 * n] += "".join(f" rare{(4 * n + k) % 100}" for k in range(4))
    documents_df = make_documents_df(spark, enumerate(texts))
    labels = [(n, "clean" if n % 10 else "toxic") for n in range(1_000)]
    classifier = train_classifier(
        documents_df, create_small_df(spark, labels, LABELS_SCHEMA)
    )

    held_out_df = predict_domain_posteriors(
        documents_df.filter("doc_id >= 1000"), classifier
    )
    toxic_df = held_out_df.filter("posteriors.toxic > 0.5")
    assert collect_sorted_tuples(toxic_df, "doc_id") == [
        (n,) for n in range(1_000, 1_200, 10)
    ]


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, None)]])
def test_samples_each_document_once_without_labels(spark, rows):
    documents_df = make_documents_df(spark, rows)
    classifier = train_classifier(
        documents_df, create_small_df(spark, [], LABELS_SCHEMA)
    )
    sampled_df = sample_copy_counts(
        fit_sampling_rates(
            predict_domain_posteriors(documents_df, classifier), {"x": 1}
        )
    )
    assert collect_sorted_tuples(sampled_df, "doc_id", "posteriors", "copies") == [
        (n, {}, 1) for n, _ in rows
    ]
