"""Soft domain membership from a table of labels: Bernoulli naive Bayes in SQL functions.

Features are the hashed tokens that a text has. Naive Bayes adds up the noise of thousands of weak
features, so each weight is shrunk by the probability that its feature is a *marker*: one that a
domain has several times as often as the others. No feature is dropped, so rare ones add up. A text
without markers stays a soft member of several domains.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.control import collect_bounded
from lauter.llm.support.frames import select_texts
from lauter.scratch import materialize

# Bounds the model, and so its broadcast, whatever the vocabulary.
N_FEATURES = 2**20

# Before its counts are seen, a feature marks a given domain with these odds, by one of these lifts.
_MARKER_ODDS = 0.001
_LIFTS = (4, 16, 64)


@dataclass(frozen=True)
class DomainClassifier:
    """The log-odds of each domain without markers, and what each `feature` adds as `weights`."""

    domains: Sequence[str]
    baselines: Sequence[float]
    markers: DataFrame


def tokens(text: Column | str) -> Column:
    """The lower-cased runs of letters and numbers, and the runs of other visible characters."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(r"[\p{L}\p{N}]++|[^\s\p{L}\p{N}]++"), 0
    )


def train_classifier(
    documents: DataFrame, labels: DataFrame, max_labelled: int = 10_000
) -> DomainClassifier:
    """Learn from the documents of a random sample of `max_labelled` labels (`doc_id`, `domain`).

    Labels with a null or without a document are unused, and repeated ones count once.
    """
    texts = select_texts(documents)
    known = (
        labels.select("doc_id", "domain")
        .dropna()
        .distinct()
        .join(texts, "doc_id", "left_semi")
    )
    sample = materialize(
        known.orderBy(F.xxhash64("doc_id", "domain")).limit(max_labelled)
    )
    sizes = dict(sorted(collect_bounded(sample.groupBy("domain").count())))
    n_labelled = sum(sizes.values())

    features = _extract_features(texts.join(F.broadcast(sample), "doc_id"))
    uses = (
        features.select("doc_id", "domain", "feature").repartition("feature").distinct()
    )
    counts = materialize(
        uses.groupBy("feature").agg(
            F.count("*").alias("total"),
            *(
                F.count_if(F.col("domain") == name).alias(f"n{i}")
                for i, name in enumerate(sizes)
            ),
        )
    )
    by_domain = [F.col(f"n{i}") for i in range(len(sizes))]
    n_uses, *domain_uses = counts.agg(F.sum("total"), *map(F.sum, by_domain)).first()
    chance = _marker_probability(by_domain, [n / n_uses for n in domain_uses])

    pooled = F.col("total") / (n_labelled + 1)
    rates = [
        (n + pooled) / (size + 1)
        for n, size in zip(by_domain, sizes.values(), strict=True)
    ]
    markers = counts.withColumn("chance", chance).select(
        "feature",
        F.array(*(F.col("chance") * F.log(rate / (1 - rate)) for rate in rates)).alias(
            "weights"
        ),
        F.array(*(F.col("chance") * F.log1p(-rate) for rate in rates)).alias(
            "if_absent"
        ),
    )
    absences = [F.sum(F.col("if_absent")[i]) for i in range(len(sizes))]
    _, *if_all_absent = markers.agg(F.count("*"), *absences).first()
    baselines = [
        math.log(size) + (absent or 0.0)
        for size, absent in zip(sizes.values(), if_all_absent, strict=True)
    ]
    return DomainClassifier(tuple(sizes), baselines, markers.drop("if_absent"))


def predict_domain_posteriors(
    documents: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """A row per `doc_id`, with `n_tokens` and `posteriors`, a map from domain to probability.

    Rows that share an id add up their tokens and their evidence. A null or empty text has no
    tokens and no markers. The map is empty if the classifier saw no labels.
    """
    marked = _extract_features(select_texts(documents)).join(
        F.broadcast(classifier.markers), "feature", "left"
    )
    log_odds = [
        baseline + F.coalesce(F.sum(F.col("weights")[i]), F.lit(0.0))
        for i, baseline in enumerate(classifier.baselines)
    ]
    scored = marked.groupBy("doc_id").agg(
        F.sum(F.when(F.col("position") == 0, F.col("n_tokens")).otherwise(0)).alias(
            "n_tokens"
        ),
        F.array(*log_odds).cast("array<double>").alias("log_odds"),
    )
    odds = [
        F.exp(F.col("log_odds")[i] - F.array_max("log_odds"))
        for i in range(len(log_odds))
    ]
    posteriors = F.map_from_arrays(
        F.array(*map(F.lit, classifier.domains)).cast("array<string>"),
        F.array(*(value / sum(odds) for value in odds)).cast("array<double>"),
    )
    return scored.select("doc_id", "n_tokens", posteriors.alias("posteriors"))


def _marker_probability(counts: Sequence[Column], shares: Sequence[float]) -> Column:
    """The probability that a feature with these `counts` per domain is a marker.

    The `total` uses of any other feature fall to the domains by their `shares` of all uses.
    """
    likelihood_ratios = (
        F.exp(count * math.log(lift) - F.col("total") * math.log1p((lift - 1) * share))
        for count, share in zip(counts, shares, strict=True)
        for lift in _LIFTS
    )
    odds = _MARKER_ODDS * sum(likelihood_ratios, F.lit(0.0)) / len(_LIFTS)
    return 1 - 1 / (1 + odds)


def _extract_features(texts: DataFrame) -> DataFrame:
    """A row per distinct token of each text, or one row for a text without tokens."""
    return (
        texts.withColumn("tokens", tokens("text"))
        .withColumns(
            {"n_tokens": F.array_size("tokens"), "tokens": F.array_distinct("tokens")}
        )
        .select("*", F.posexplode_outer("tokens").alias("position", "token"))
        .withColumn("feature", F.pmod(F.hash("token"), F.lit(N_FEATURES)))
    )
