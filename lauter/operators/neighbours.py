"""Exact nearest neighbour search on the sphere that scales linearly even in dense cities.

A fixed grid of search-radius cells would compare all pairs within a city. Instead:

1. Points with identical coordinates are deduplicated into one *site*.
2. Sites are sorted along a Z-order curve. The closest of a site's neighbours on the curve sets
   its search radius (`reach`), an upper bound on the distance to its true nearest neighbour.
3. Each site searches a grid sized to its radius: metres in dense areas, kilometres in sparse ones.
   Unsearched cells are pruned, and skewed cells are split into tiles.

The curve only affects performance; the search always covers the full radius. Grids use 3D
Cartesian coordinates, so the poles and the antimeridian need no special handling.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauter.functions.geo import (
    EARTH_RADIUS_KM,
    canonical_longitude,
    distance_km,
    unit_vector,
)
from lauter.operators.joins import (
    look_up,
    prefilter_by_keys,
    prefix_columns,
    tile_skewed_keys,
)
from lauter.operators.ranking import top_k_per_group
from lauter.schemas import COORDINATES
from lauter.scratch import materialize

MM_PER_KM = 1_000_000
LEVEL_RATIO = 4.0
CURVE_NEIGHBOURS = 2

_AXES = ("x", "y", "z")
_TILE_KEYS = ("cell", "tile")

# Distances are compared to the millimetre, so pad the search radius to include ties.
_MARGIN_KM = 2 / MM_PER_KM


def find_nearest_neighbours(points: DataFrame, max_km: float) -> DataFrame:
    """Find `nearest_id` and `distance_km` within `max_km` for each (`id`, `latitude`, `longitude`).

    Distances are compared to the millimetre and ties are broken by the smallest id. Both columns
    are null if no other point is within range.
    """
    canonical_points = materialize(
        points.select("id", "latitude", canonical_longitude().alias("longitude"))
    )
    sites = materialize(
        _with_search_radius(_get_distinct_sites(canonical_points), max_km)
    )
    nearest_by_site = sites.select(*COORDINATES, "first_id", "second_id").join(
        _find_nearest_other_site(sites, max_km), list(COORDINATES), "left"
    )

    first_id = F.col("first_id")
    colocated_id = F.when(F.col("id") == first_id, F.col("second_id")).otherwise(
        first_id
    )
    nearest = F.least(
        F.when(colocated_id.isNotNull(), _offer(F.lit(0.0), colocated_id)), "offer"
    )
    return look_up(canonical_points, nearest_by_site, COORDINATES).select(
        "id", nearest["id"].alias("nearest_id"), nearest["km"].alias("distance_km")
    )


def _offer(km: Column, listing_id: Column) -> Column:
    """Build a candidate neighbour struct that sorts by distance in millimetres, then by id."""
    millimetres = F.floor(km * MM_PER_KM + 0.5)
    return F.struct(millimetres.alias("mm"), listing_id.alias("id"), km.alias("km"))


def _get_distinct_sites(points: DataFrame) -> DataFrame:
    """Deduplicate by coordinates, keeping the two smallest ids; no others can win a tie-break."""
    return (
        top_k_per_group(points, COORDINATES, ["id"], 2)
        .groupBy(*COORDINATES)
        .agg(
            F.min("id").alias("first_id"),
            F.nullif(F.max("id"), F.min("id")).alias("second_id"),
        )
        .withColumns(
            {
                axis: component * EARTH_RADIUS_KM
                for axis, component in unit_vector().items()
            }
        )
    )


def _morton_code(shift: int) -> Column:
    """Interleave 17 bits of each axis. Parsing binary digits as octal spaces them 3 bits apart."""
    code = F.lit(0)
    for axis in _AXES:
        millimetres = ((F.col(axis) + EARTH_RADIUS_KM) * MM_PER_KM).cast("long")
        bits = F.bin(F.shiftright(millimetres, shift).bitwiseAND(2**17 - 1))
        code = 2 * code + F.conv(bits, 8, 10).cast("long")
    return code


def _chord_km(other: dict[str, Column]) -> Column:
    return F.sqrt(sum(F.pow(F.col(axis) - other[axis], 2) for axis in _AXES))


def _with_search_radius(sites: DataFrame, max_km: float) -> DataFrame:
    partitioned_sites = (
        sites.withColumns({"coarse": _morton_code(17), "fine": _morton_code(0)})
        .repartitionByRange("coarse", "fine")
        .withColumn("stretch", F.spark_partition_id())
    )
    z_order_window = Window.partitionBy("stretch").orderBy("coarse", "fine")
    upper_bounds = [
        _chord_km(
            {axis: window_fn(axis, offset).over(z_order_window) for axis in _AXES}
        )
        for window_fn in (F.lag, F.lead)
        for offset in range(1, CURVE_NEIGHBOURS + 1)
    ]
    colocated_bound = F.when(F.col("second_id").isNotNull(), 0.0)
    search_radius = F.least(*upper_bounds, colocated_bound, F.lit(max_km)) + _MARGIN_KM
    # Use the finest grid whose cell size is at least twice the search radius.
    level = F.floor(F.log(LEVEL_RATIO, (max_km + _MARGIN_KM) / F.col("reach")))
    return (
        partitioned_sites.withColumn("reach", search_radius)
        .withColumn("cell_km", 2 * (max_km + _MARGIN_KM) / F.pow(LEVEL_RATIO, level))
        .drop("coarse", "fine", "stretch")
    )


def _find_nearest_other_site(sites: DataFrame, max_km: float) -> DataFrame:
    def to_cell_index(km: Column) -> Column:
        return F.floor(km / F.col("cell_km"))

    probes = sites
    for axis in _AXES:
        low, high = (
            to_cell_index(F.col(axis) + sign * F.col("reach")) for sign in (-1, 1)
        )
        probes = probes.withColumn(f"cell_{axis}", F.explode(F.sequence(low, high)))
    cell_key = F.xxhash64("cell_km", *(f"cell_{axis}" for axis in _AXES))
    probes = probes.select(cell_key.alias("cell"), *COORDINATES, *_AXES, "reach")

    # Safe to collect: sizes shrink by LEVEL_RATIO from `max_km` to millimetres, a dozen or so.
    cell_sizes = sites.agg(F.collect_set("cell_km")).first()[0]
    candidates = sites.withColumn(
        "cell_km", F.explode(F.lit(cell_sizes).cast("array<double>"))
    )
    cell_key = F.xxhash64("cell_km", *(to_cell_index(F.col(axis)) for axis in _AXES))
    candidates = candidates.select(
        cell_key.alias("cell"), *COORDINATES, *_AXES, "first_id"
    )
    candidates = prefilter_by_keys(candidates, probes, ["cell"])
    probes, candidates = tile_skewed_keys(
        probes, candidates, "cell", spread_by="first_id"
    )

    km = distance_km(*COORDINATES, "other_latitude", "other_longitude")
    return (
        # Force a sort-merge join: size estimates ignore `explode`, so auto-broadcast is unsafe.
        probes.join(
            prefix_columns(candidates, "other_", keep=_TILE_KEYS).hint("merge"),
            list(_TILE_KEYS),
        )
        .filter(
            _chord_km({axis: F.col(f"other_{axis}") for axis in _AXES})
            <= F.col("reach")
        )
        .filter("latitude != other_latitude OR longitude != other_longitude")
        .select(*COORDINATES, _offer(km, F.col("other_first_id")).alias("offer"))
        .groupBy(*COORDINATES)
        .agg(F.min("offer").alias("offer"))
        .filter(F.col("offer.mm") <= round(max_km * MM_PER_KM))
    )
