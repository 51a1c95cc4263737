"""Great-circle distance using the haversine formula."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean radius of the Earth.
EARTH_RADIUS_KM = 6371.0088


def _haversine(degrees: Column) -> Column:
    half_chord = F.sin(F.radians(degrees) / 2)
    return half_chord * half_chord


def great_circle_km(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the distance in kilometres between two points given in degrees, or 0 if any coordinate is null.

    Out-of-range latitudes can push the haversine just outside [0, 1], so it is clamped.
    """
    cos_lat_product = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    hav_central_angle = _haversine(to_lat - from_lat) + cos_lat_product * _haversine(
        to_lon - from_lon
    )
    return F.asin(
        F.sqrt(F.least(F.greatest(hav_central_angle, F.lit(0.0)), F.lit(1.0)))
    ) * (2 * EARTH_RADIUS_KM)
