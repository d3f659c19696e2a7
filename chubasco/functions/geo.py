"""Great-circle distance and bearing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, expr, greatest, least, lit, sqrt, when

EARTH_RADIUS_KM = 6371.0


def _are_finite(*angles: str) -> Column:
    return expr(" AND ".join(f"abs({angle}) < double('Infinity')" for angle in angles))


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the great-circle distance in km between two points, or null unless all coordinates are finite.

    Arguments are names of columns in degrees. Out-of-range angles are used as is. The haversine is clamped
    to [0, 1], because floating-point error can push it just outside the domain of `sqrt` and `asin`.
    """
    haversine = expr(
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    clamped = least(greatest(haversine, lit(0.0)), lit(1.0))
    return when(
        _are_finite(lat1, lon1, lat2, lon2), asin(sqrt(clamped)) * (2 * EARTH_RADIUS_KM)
    )


def bearing_degrees(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the initial bearing from the first point to the second: north 0, east 90, west -90.

    The result is null unless all coordinates are finite.
    """
    delta_lon = f"radians({lon2} - {lon1})"
    east = f"sin({delta_lon}) * cos(radians({lat2}))"
    north = f"cos(radians({lat1})) * sin(radians({lat2})) - sin(radians({lat1})) * cos(radians({lat2})) * cos({delta_lon})"
    return when(
        _are_finite(lat1, lon1, lat2, lon2), expr(f"degrees(atan2({east}, {north}))")
    )
