"""Coordinate and distance expressions using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    lit,
    radians,
    sin,
    sqrt,
    try_element_at,
    when,
)

EARTH_RADIUS_M = 6_371_000.0


def get_coordinate(key: str) -> Column:
    """Look up a key in ``gps_coordinates``, returning null if the map or the key is missing."""
    return try_element_at("gps_coordinates", lit(key))


def is_valid_gps_fix(lat: Column, lon: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), which receivers send without a fix."""
    return lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))


def haversine_distance_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    haversine = _haversine(lat_b - lat_a) + cos_lat_product * _haversine(lon_b - lon_a)
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian_m(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert to Earth-centred x, y, z in metres, avoiding antimeridian and polar edge cases."""
    parallel_radius = EARTH_RADIUS_M * cos(radians(lat))
    return {
        "x": parallel_radius * cos(radians(lon)),
        "y": parallel_radius * sin(radians(lon)),
        "z": EARTH_RADIUS_M * sin(radians(lat)),
    }


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to its straight-line chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)
