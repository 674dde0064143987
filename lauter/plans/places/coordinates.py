"""Coordinate validation and imputation for the current listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.flags import all_non_empty, all_not_null
from lauter.functions.geo import distance_km, invalid_point_reason, is_valid_point
from lauter.operators.joins import look_up, prefix_columns
from lauter.operators.medians import compute_median_points
from lauter.plans.cleaning.records import current_listings
from lauter.schemas import CITY_KEYS, COORDINATES
from lauter.scratch import materialize

MIN_POINTS_FOR_CENTRE = 5
OUTLIER_DISTANCE_KM = 100


def coordinate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each listing's coordinates; `has_geolocation` only checks that they are present.

    A valid point is 'far' if it is more than 100 km from its city's median point, and
    'unchecked' if the city has too few valid points to compare against.
    """
    listings = materialize(
        current_listings(spark, data_dir).select("id", *CITY_KEYS, *COORDINATES)
    )
    reference_points = listings.filter(is_valid_point() & all_not_null(*CITY_KEYS))
    centres = compute_median_points(reference_points, CITY_KEYS).filter(
        F.col("n_points") >= MIN_POINTS_FOR_CENTRE
    )
    distance_to_centre = distance_km(
        *COORDINATES, "centre_latitude", "centre_longitude"
    )
    distance = F.col("distance_km")
    outlier_status = F.when(distance.isNull(), "unchecked").when(
        distance > OUTLIER_DISTANCE_KM, "far"
    )
    verdict = F.coalesce(invalid_point_reason(), outlier_status, F.lit("ok"))
    return (
        look_up(listings, prefix_columns(centres, "centre_", keep=CITY_KEYS), CITY_KEYS)
        .withColumn("distance_km", F.when(is_valid_point(), distance_to_centre))
        .select("id", verdict.alias("verdict"), "distance_km")
    )


def _area_key(area_type: str, *parts: Column | str) -> Column:
    """Build a string join key for an area, or null if any part is null or empty."""
    return F.when(
        all_non_empty(*parts), F.to_json(F.array(F.lit(area_type), *parts))
    ).alias(area_type)


def fill_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid coordinates from the postal area median, else the city median."""
    area_types = ("postal", "city")
    listings = materialize(
        current_listings(spark, data_dir).select(
            "id",
            *COORDINATES,
            _area_key("postal", "country", F.substring_index("postal_code", "-", 1)),
            _area_key("city", *CITY_KEYS),
        )
    )
    reference_points = listings.filter(is_valid_point()).withColumn(
        "area", F.explode(F.array(*area_types))
    )
    medians = materialize(
        compute_median_points(
            reference_points.filter(F.col("area").isNotNull()), ["area"]
        )
    )

    to_impute = listings.filter(~is_valid_point()).select("id", *area_types)
    for area_type in area_types:
        candidate = F.struct(F.lit(area_type).alias("kind"), "n_points", *COORDINATES)
        candidates = medians.select(
            F.col("area").alias(area_type), candidate.alias(f"{area_type}_offer")
        )
        to_impute = to_impute.join(candidates, area_type, "left")
    best_candidate = F.coalesce(*(f"{area_type}_offer" for area_type in area_types))
    return to_impute.select(
        "id",
        F.coalesce(best_candidate["kind"], F.lit("none")).alias("filled_from"),
        F.coalesce(best_candidate["n_points"], F.lit(0)).alias("n_donors"),
        *(best_candidate[axis].alias(axis) for axis in COORDINATES),
    )
