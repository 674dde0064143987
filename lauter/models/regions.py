"""Cluster geographic points into compact regions using spherical k-means.

Lloyd's algorithm runs in Spark over all points. Initialization matters more than iteration count,
so the initial centres come from the best of several restarts on a bounded, weighted grid summary.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.control import collect_bounded
from lauter.functions.geo import canonical_longitude, unit_vector
from lauter.scratch import materialize

# The summary starts with 200 km cells and is refined only while it has fewer than MIN_CELLS, so it
# never exceeds MIN_CELLS * GRID_REFINEMENT_FACTOR**3 cells.
INITIAL_CELLS_PER_RADIUS = 32
GRID_REFINEMENT_FACTOR = 8
MIN_CELLS = 100

N_STARTS = 16
PASSES_PER_START = 20
MAX_PASSES = 200

# Convergence threshold: stop once updating the centres would reduce the cost by less than this
# fraction. Reaching MAX_PASSES first raises an error.
MIN_GAIN = 0.002

_AXES = ("x", "y", "z")

# The square of a micrometre on the unit sphere; a smaller gain per point is rounding noise.
_COST_EPSILON = 2.5e-26


def assign_regions(
    geocoded_listings: DataFrame, n_regions: int, seed: int = 0
) -> DataFrame:
    """Add the `region`, `centre_latitude` and `centre_longitude` of each point's nearest centre.

    Regions are never empty. There are `n_regions` of them unless there are fewer distinct points.
    """
    points = materialize(
        geocoded_listings.withColumns(unit_vector(longitude=canonical_longitude()))
    )
    cells, weights = _summarize_grid(points, max(MIN_CELLS, n_regions))
    if k := min(n_regions, len(cells)):
        rng = np.random.default_rng(seed)
        trials = (_run_kmeans_trial(cells, weights, k, rng) for _ in range(N_STARTS))
        centres = _refine_centres(points, min(trials, key=lambda trial: trial[0])[1])
    else:
        centres = np.eye(3)[:1]

    x, y, z = centres.T
    centre_coords = {
        "centre_latitude": np.degrees(np.arctan2(z, np.hypot(x, y))),
        "centre_longitude": np.degrees(np.arctan2(y, x)),
    }
    return (
        points.withColumn("region", _nearest_centre(centres)["region"])
        .withColumns(
            {
                n: F.get(F.lit(v.round(11).tolist()), "region")
                for n, v in centre_coords.items()
            }
        )
        .withColumn("region", F.col("region").cast("long"))
        .drop(*_AXES)
    )


def _normalize_vectors(vectors: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=fallback.copy(), where=norms > 0)


def _summarize_grid(points: DataFrame, min_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative point and the point count for each non-empty grid cell."""
    position = F.array(*_AXES)
    scale = float(INITIAL_CELLS_PER_RADIUS)
    while True:
        cells = collect_bounded(
            points.groupBy(*(F.floor(F.col(axis) * scale) for axis in _AXES)).agg(
                F.min(position).alias("member"),
                F.count("*").alias("weight"),
                (F.min(position) != F.max(position)).alias("divisible"),
            )
        )
        if len(cells) >= min_cells or not any(cell.divisible for cell in cells):
            cells.sort(key=lambda cell: cell.member)
            weights = np.array([cell.weight for cell in cells], dtype=float)
            return np.array([cell.member for cell in cells]), weights
        scale *= GRID_REFINEMENT_FACTOR


def _run_kmeans_trial(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run greedy k-means++ and a few Lloyd iterations on the summary; return cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return sum((cells[:, [axis]] - centres[:, axis]) ** 2 for axis in range(3))

    centres, min_sq_dists = np.empty((k, 3)), np.full(len(cells), 4.0)
    for index in range(k):
        sampling_weights = weights * min_sq_dists
        candidates = cells[
            rng.choice(len(cells), size=5, p=sampling_weights / sampling_weights.sum())
        ]
        candidate_sq_dists = np.minimum(
            min_sq_dists[:, None], squared_distances(candidates)
        )
        best = np.argmin(weights @ candidate_sq_dists)
        centres[index], min_sq_dists = candidates[best], candidate_sq_dists[:, best]

    for _ in range(PASSES_PER_START):
        sums = np.zeros_like(centres)
        np.add.at(
            sums, squared_distances(centres).argmin(axis=1), cells * weights[:, None]
        )
        centres = _normalize_vectors(sums, centres)
    return weights @ squared_distances(centres).min(axis=1), centres


def _nearest_centre(centres: np.ndarray) -> Column:
    """Return a point's nearest centre as a struct of `cost` (squared distance) and `region`."""

    def score_centre(centre: Column, region: Column) -> Column:
        cost = sum(
            F.pow(F.col(axis) - centre[index], 2) for index, axis in enumerate(_AXES)
        )
        return F.struct(cost.alias("cost"), region.alias("region"))

    return F.array_min(F.transform(F.lit(centres.tolist()), score_centre))


def _refine_centres(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    for _ in range(MAX_PASSES):
        region_stats = collect_bounded(
            points.withColumn("nearest", _nearest_centre(centres))
            .groupBy("nearest.region")
            .agg(
                F.array(*map(F.sum, _AXES)).alias("sums"),
                F.sum(F.col("nearest.cost") * MIN_GAIN + _COST_EPSILON).alias(
                    "negligible"
                ),
                F.max(F.struct("nearest.cost", *_AXES)).alias("farthest"),
            )
        )
        if empty_regions := set(range(len(centres))) - {
            row.region for row in region_stats
        }:
            centres[min(empty_regions)] = max(row.farthest for row in region_stats)[1:]
            continue
        sums = np.array([row.sums for row in sorted(region_stats)])
        new_centres = _normalize_vectors(sums, centres)
        gain = np.linalg.norm(sums, axis=1) @ ((new_centres - centres) ** 2).sum(axis=1)
        if gain <= sum(row.negligible for row in region_stats):
            return centres
        centres = new_centres
    raise ArithmeticError(f"The regions had not settled after {MAX_PASSES} passes")
