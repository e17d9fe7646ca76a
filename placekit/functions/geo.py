"""Great-circle distances as column expressions (haversine on a sphere)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every distance, in kilometres and metres.
EARTH_RADIUS_KM = 6371.0088
EARTH_RADIUS_M = 6371008.8


def haversine(lon1: Column, lat1: Column, lon2: Column, lat2: Column, radius: float) -> Column:
    """Great-circle distance between two points given in degrees, in the unit of ``radius``.

    NULL where a coordinate is NULL or NaN.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(F.when(F.isnan(a), None).when(a > 1, 1.0).otherwise(a)))


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)
