"""Distances on the Earth's surface, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean radius of the Earth in metres (IUGG).
EARTH_RADIUS_METERS = 6_371_008.8


# Radius of the Earth in metres as maps commonly round it.
ROUND_EARTH_RADIUS_METERS = 6_371_000.0


def haversine_meters(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                     radius: float = EARTH_RADIUS_METERS) -> Column:
    """Great-circle distance in metres between two points given in degrees; null if any is null."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    half_dphi = (phi2 - phi1) / 2
    half_dlambda = (F.radians(lon2) - F.radians(lon1)) / 2
    a = F.pow(F.sin(half_dphi), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(half_dlambda), 2)
    # Rounding can push ``a`` a hair above 1 for antipodal points; clamp it, keeping nulls null.
    clamped = F.when(a > F.lit(1.0), F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius) * F.asin(F.sqrt(clamped))
