"""Great-circle distance between a cardholder's home and a merchant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km; null when any coordinate is null.

    The haversine term is capped at 1 so that rounding near antipodal points
    cannot push ``sqrt(1 - h)`` below zero and yield NaN.  The cap is a
    ``when`` rather than ``least`` so that a null term stays null.
    """
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    d_phi = F.radians(_col(lat2) - _col(lat1))
    d_lambda = F.radians(_col(lon2) - _col(lon1))
    h = (F.pow(F.sin(d_phi / 2), 2)
         + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(d_lambda / 2), 2))
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(radius_km) * 2 * F.atan2(F.sqrt(h), F.sqrt(1 - h))


def distance_km(lat1, lon1, lat2, lon2, scale: int = 2) -> Column:
    """Haversine km rounded to ``scale`` decimal places."""
    return F.round(haversine_km(lat1, lon1, lat2, lon2), scale)
