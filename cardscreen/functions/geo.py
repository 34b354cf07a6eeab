"""Column expressions for postcode normalization, distance and speed."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    lit,
    lpad,
    nanvl,
    octet_length,
    radians,
    sin,
    sqrt,
    when,
)

# One degree of a great circle: 60 nautical miles * 1.1515 statute miles each * 1.609344 km per statute mile.
KM_PER_DEGREE = 111.18957696
EARTH_RADIUS_KM = math.degrees(KM_PER_DEGREE)


def normalize_postcode(postcode: Column) -> Column:
    """Normalize a postcode for use as a join or comparison key.

    Leading zeros dropped by spreadsheets or JSON numbers are restored, so ``1001`` matches ``01001``.
    Empty strings become null, and any other text is unchanged.
    """
    text = postcode.cast("string")
    return (
        when(octet_length(text) >= 5, text)
        .when(text.rlike(r"\A[0-9]{1,4}\z"), lpad(text, 5, "0"))
        .when(text != "", text)
    )


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Return whether the coordinates are valid; false for null, NaN and out-of-range values."""
    return coalesce(lat.between(-90, 90) & lon.between(-180, 180), lit(False))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance in km, or null if any coordinate is null.

    The haversine formula gives exactly 0 for equal coordinates, where the law of cosines gives rounding error or NaN.
    """
    lat_term = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(sin(radians(lon2 - lon1) / 2), 2)
    haversine = lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term
    half_angle = nanvl(asin(sqrt(haversine)), lit(math.pi / 2))
    return 2 * EARTH_RADIUS_KM * half_angle


def speed_kmh(km: Column, hours: Column) -> Column:
    """Return the speed in km/h. Zero or negative elapsed time gives infinity, even at zero distance."""
    return when(hours > 0, km / hours).when(km.isNotNull() & (hours <= 0), math.inf)


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert coordinates to (x, y, z) on the unit sphere, avoiding discontinuities at the poles and antimeridian."""
    lat_rad, lon_rad = radians(lat), radians(lon)
    return cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)
