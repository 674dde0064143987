"""Geometry on a spherical Earth. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lauter.functions import ColumnLike, as_column
from lauter.functions.flags import all_not_null
from lauter.functions.numbers import COORDINATE_DECIMALS

EARTH_RADIUS_KM = 6371.0


def invalid_point_reason(
    latitude: ColumnLike = "latitude", longitude: ColumnLike = "longitude"
) -> Column:
    """Return why a point is invalid ('missing', 'out_of_range' or 'zero'), or null if valid."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    return (
        F.when(~all_not_null(latitude, longitude), "missing")
        .when(
            ~(latitude.between(-90, 90) & longitude.between(-180, 180)), "out_of_range"
        )
        .when((latitude == 0) & (longitude == 0), "zero")
    )


def is_valid_point(
    latitude: ColumnLike = "latitude", longitude: ColumnLike = "longitude"
) -> Column:
    """True for an in-range point other than (0, 0), which sources send for "unknown"."""
    return invalid_point_reason(latitude, longitude).isNull()


def canonical_longitude(
    latitude: ColumnLike = "latitude", longitude: ColumnLike = "longitude"
) -> Column:
    """Normalize longitude to one value per location: 180 becomes -180, and the poles use 0."""
    longitude = as_column(longitude)
    return (
        F.when(F.abs(latitude) == 90, 0.0)
        .when(longitude == 180, -180.0)
        .otherwise(longitude)
    )


def distance_km(
    latitude: ColumnLike,
    longitude: ColumnLike,
    to_latitude: ColumnLike,
    to_longitude: ColumnLike,
) -> Column:
    """Compute great-circle distance with the haversine formula, which is stable at short range."""

    def haversine(start: ColumnLike, end: ColumnLike) -> Column:
        return F.pow(F.sin(F.radians(as_column(end) - as_column(start)) / 2), 2)

    cos_lat_product = F.cos(F.radians(latitude)) * F.cos(F.radians(to_latitude))
    half_chord = F.sqrt(
        haversine(latitude, to_latitude)
        + cos_lat_product * haversine(longitude, to_longitude)
    )
    return F.when(
        all_not_null(latitude, longitude, to_latitude, to_longitude),
        2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0))),
    )


def unit_vector(
    latitude: ColumnLike = "latitude", longitude: ColumnLike = "longitude"
) -> dict[str, Column]:
    """Convert a point to x, y, z on the unit sphere, avoiding pole and antimeridian edge cases."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def grid_index(degrees: ColumnLike, cells_per_degree: int) -> Column:
    """Floor a rounded coordinate to its grid cell index, avoiding floating-point error."""
    scale = 10**COORDINATE_DECIMALS
    return F.floor(F.rint(as_column(degrees) * scale) * cells_per_degree / scale)
