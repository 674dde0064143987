"""SetSketch (Ertl, VLDB 2021): mergeable sketches with 16-bit registers for similarity estimation.

Each element generates an exponentially distributed value per register. The register stores the
minimum, quantized to a power of `BASE`. The probability that two sets collide in a register is at
least their Jaccard similarity, and the sketch of a union is the element-wise maximum of sketches.
"""

import numpy as np

from lauter.llm.support.arrays import bounds_to_row_indices, splitmix64

BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")


def compute_sketches(
    elements: np.ndarray, bounds: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. Empty sets get all zeros.

    Each element draws values in ascending order, with exponential spacings, and assigns each to a
    random register. It stops once it cannot lower any register, so most need one or two draws.
    """
    minima = np.full((len(bounds) - 1, n_registers), np.inf)
    set_ids = bounds_to_row_indices(bounds)
    last_values = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        draws = np.arange(n_drawn, n_drawn + n_drawn // 3 + 1, dtype=np.uint64)
        bits = splitmix64(elements + splitmix64(draws)[:, None]).view(np.int64)
        spacings = -np.log(((bits & 2**48 - 1) + 0.5) * 2.0**-48)
        spacings[0] += last_values
        values = np.cumsum(spacings, axis=0) if len(draws) > 1 else spacings
        register_indices = set_ids * n_registers + (
            (bits >> 48 & 0xFFFF) * n_registers >> 16
        )
        np.minimum.at(minima.reshape(-1), register_indices.ravel(), values.ravel())

        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_values = values[-1, active]
        n_drawn += len(draws)
    exponents = np.floor(1 - np.log(minima / (n_registers * RATE)) / np.log(BASE))
    return np.clip(exponents, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sketches of two sets into the sketch of their union."""
    return np.maximum(a, b)


def band_width(n_registers: int, threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width with a false negative rate <= `miss_rate` at `threshold`."""
    for width in range(n_registers, 0, -1):
        if (1 - threshold**width) ** (n_registers // width) <= miss_rate:
            return width
    raise ValueError(
        f"{n_registers} registers are too few for a threshold of {threshold}"
    )


class JointLikelihood:
    """Likelihood of the Jaccard similarity for paired sketch rows `a` and `b`, given set sizes."""

    def __init__(
        self, a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray
    ):
        self._outcomes = np.stack(
            [(a > b).sum(axis=1), (a < b).sum(axis=1), (a == b).sum(axis=1)]
        )
        self._shares = np.stack([a_sizes, b_sizes]) / (a_sizes + b_sizes)
        self._ceiling = np.minimum(a_sizes, b_sizes) / np.maximum(a_sizes, b_sizes)

    def at(self, jaccard: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the greater, smaller and equal register counts."""
        exclusive_shares = self._shares - self._shares[::-1] * jaccard
        unequal_probs = -np.log1p(-exclusive_shares * (BASE - 1) / BASE) / np.log(BASE)
        probs = np.vstack([unequal_probs, 1 - unequal_probs.sum(axis=0)])
        return (self._outcomes * np.log(np.maximum(probs, 1e-300))).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Estimate Jaccard similarity, maximizing the concave log-likelihood by ternary search."""
        low = np.zeros_like(self._ceiling)
        high = self._ceiling
        while (step := (high - low) / 3).max(initial=0) > 1e-5:
            increasing = self.at(low + step) < self.at(high - step)
            low = np.where(increasing, low + step, low)
            high = np.where(increasing, high, high - step)
        return (low + high) / 2

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Return False where sizes or a likelihood ratio below `miss_rate` rule out `threshold`."""
        mle = self.estimate()
        is_plausible = self.at(np.maximum(mle, threshold)) - self.at(mle) >= np.log(
            miss_rate
        )
        return is_plausible & (self._ceiling >= threshold)
