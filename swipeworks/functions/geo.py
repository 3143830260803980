"""Location features: coordinate offsets, distances and population scale."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipeworks.functions.demographics import left_closed_bins
from swipeworks.functions.time import _c

EARTH_RADIUS_KM = 6371.0

# Distance bands of the amount model, closed on the left, in degrees:
# [0,1), [1,10), [10,50), [50,200), [200,1000), [1000,5000), 5000 and above.
DISTANCE_EDGES = [0, 1, 10, 50, 200, 1000, 5000, math.inf]


def lat_diff(lat="lat", merch_lat="merch_lat") -> Column:
    return _c(lat) - _c(merch_lat)


def long_diff(long="long", merch_long="merch_long") -> Column:
    return _c(long) - _c(merch_long)


def distance_degrees(lat="lat", long="long", merch_lat="merch_lat", merch_long="merch_long") -> Column:
    """Straight-line length of the offsets, in degrees."""
    dy = lat_diff(lat, merch_lat)
    dx = long_diff(long, merch_long)
    return F.sqrt(dy * dy + dx * dx)


def distance_bin(distance: Column) -> Column:
    return left_closed_bins(distance, DISTANCE_EDGES)


def haversine_km(lat="lat", long="long", merch_lat="merch_lat", merch_long="merch_long") -> Column:
    """Great-circle distance in kilometres."""
    p1, p2 = F.radians(_c(lat)), F.radians(_c(merch_lat))
    l1, l2 = F.radians(_c(long)), F.radians(_c(merch_long))
    a = (F.pow(F.sin((p2 - p1) / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def log_population(city_pop="city_pop") -> Column:
    return F.log1p(_c(city_pop).cast("double"))
