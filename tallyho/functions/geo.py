"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_km(lat1: Column | str, lng1: Column | str, lat2: Column | str, lng2: Column | str,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in kilometres between two points given in degrees.

    ``a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlng/2)`` is capped at 1 before the arcsine,
    since rounding can push it just above. Any null coordinate gives null.
    """
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = p2 - p1
    dlng = F.radians(_c(lng2)) - F.radians(_c(lng1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))
