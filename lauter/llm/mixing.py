"""Fit per-document sampling rates to a target domain mix, given probabilistic domain membership.

A document with n tokens, rate r and posterior p for a domain adds r * n * p to that domain's
expected token count. Projected gradient descent minimizes the squared errors against the targets,
each divided by the domain's available tokens. The rates stay in a DataFrame: each step runs one
aggregation and collects only a few values per domain to the driver.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.control import collect_bounded
from lauter.scratch import materialize

# The gradient is scaled so that a step size of 1 always descends. Each pass also tries larger ones.
_STEP_SIZES = (1.0, 2.0, 4.0, 16.0, 64.0, 256.0)
_STEPS_PER_CHECKPOINT = 8


def fit_sampling_rates(
    memberships: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-3,
    max_steps: int = 500,
) -> DataFrame:
    """Add a `rate` from 0 to `max_rate` to rows of `doc_id`, `n_tokens` and `posteriors`.

    Each domain's target is its normalized weight times `total_tokens`. The default total samples
    the highest-weighted domain exactly once in full. Domains without a weight have a target of 0,
    and domains without tokens are excluded from normalization. If no weighted domain has tokens,
    fitting is skipped and every rate is `min(1, max_rate)`. Infeasible targets give the closest
    achievable mix. Null token counts or posteriors count as 0. Empty input gives an empty result.

    The fit converges when a step improves by less than `tolerance`, as a fraction of the total
    tokens. Raises `ArithmeticError` if it does not converge within `max_steps`.
    """
    if min(weights.values(), default=0) < 0 or max_rate <= 0:
        raise ValueError(
            "Weights must not be negative, and the largest rate must be positive"
        )
    df = materialize(memberships.select("doc_id", "n_tokens", "posteriors"))
    exploded = df.select(
        "n_tokens", F.explode("posteriors").alias("domain", "posterior")
    )
    domain_totals = exploded.groupBy("domain").agg(
        F.sum(F.col("n_tokens") * F.col("posterior"))
    )
    available_tokens = {
        domain: tokens
        for domain, tokens in sorted(collect_bounded(domain_totals))
        if tokens
    }
    domain_weights = {domain: weights.get(domain, 0.0) for domain in available_tokens}
    if not any(domain_weights.values()):
        return df.withColumn("rate", F.lit(min(1.0, max_rate)))

    shares = {
        domain: weight / sum(domain_weights.values())
        for domain, weight in domain_weights.items()
    }
    if total_tokens is None:
        top_domain = max(shares, key=shares.get)
        total_tokens = available_tokens[top_domain] / shares[top_domain]
    targets = [share * total_tokens for share in shares.values()]
    sizes = list(available_tokens.values())
    posteriors = [
        F.coalesce(F.try_element_at("posteriors", F.lit(d)), F.lit(0.0))
        for d in available_tokens
    ]

    def scaled_residuals(totals: Sequence[float]) -> list[float]:
        return [
            (total - target) / size
            for total, target, size in zip(totals, targets, sizes, strict=True)
        ]

    def loss(totals: Sequence[float]) -> float:
        return sum(
            size * residual**2
            for size, residual in zip(sizes, scaled_residuals(totals), strict=True)
        )

    def expected_totals(rate: Column) -> Column:
        return F.array(*(F.sum(rate * F.col("n_tokens") * p) for p in posteriors))

    initial_rate = min(total_tokens / sum(sizes), max_rate)
    df, totals = df.withColumn("rate", F.lit(float(initial_rate))), [
        initial_rate * size for size in sizes
    ]
    for step in range(1, max_steps + 1):
        gradient_terms = zip(posteriors, scaled_residuals(totals), strict=True)
        df = df.withColumn(
            "gradient", sum(p * round(residual, 12) for p, residual in gradient_terms)
        )
        candidate_rates = [
            _projected_step(step_size, max_rate) for step_size in _STEP_SIZES
        ]
        candidate_totals = df.agg(*map(expected_totals, candidate_rates)).first()
        best_rate, best_totals = min(
            zip(candidate_rates, candidate_totals, strict=True),
            key=lambda candidate: loss(candidate[1]),
        )
        df = df.withColumn("rate", best_rate).drop("gradient")
        improvement, totals = loss(totals) - loss(best_totals), best_totals
        if (
            math.sqrt(max(min(improvement, loss(totals)), 0) * sum(sizes))
            <= tolerance * total_tokens
        ):
            return df
        if step % _STEPS_PER_CHECKPOINT == 0:
            df = materialize(df)
    raise ArithmeticError(f"The rates had not settled after {max_steps} steps")


def sample_copy_counts(rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add `copies` by stochastically rounding `rate`, reproducibly for a `doc_id` and `seed`."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.lit(seed), "doc_id"), 24)
        / 2.0**40
    )
    return rates.withColumn("copies", F.floor(F.col("rate") + uniform))


def _projected_step(step_size: float, max_rate: float) -> Column:
    unclipped_rate = F.col("rate") - step_size * F.col("gradient")
    return F.least(F.greatest(unclipped_rate, F.lit(0.0)), F.lit(float(max_rate)))
