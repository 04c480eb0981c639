"""Column expressions for coordinates (in degrees) and zip prefixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
ZIP_DIGITS = 5


def is_valid_coordinate(latitude: str, longitude: str) -> Column:
    """Validate coordinates, returning false for out-of-range or NaN values and null for missing ones."""
    return F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)


def great_circle_km(from_lat: str, from_lng: str, to_lat: str, to_lng: str) -> Column:
    """Return the haversine distance in kilometers, or null if any coordinate is null."""
    lat_term = F.sin(F.radians(F.col(to_lat) - F.col(from_lat)) / 2) ** 2
    lng_term = F.sin(F.radians(F.col(to_lng) - F.col(from_lng)) / 2) ** 2
    haversine = (
        lat_term + F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat)) * lng_term
    )
    # Clamp to 1, since floating-point error can push the value slightly higher for antipodal points.
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def format_zip_prefix(prefix: str) -> Column:
    """Pad a zip prefix to restore the leading zeros lost by storing it as a number."""
    digits = F.col(prefix).cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(ZIP_DIGITS)), "0").alias(
        "zip_text"
    )
