"""Web Mercator map tiles, the cells of the heatmap and cluster layers.

With n = 2^precision and phi the latitude in radians:
x = floor((lon + 180) / 360 * n), y = floor((1 - ln(tan phi + 1 / cos phi) / pi) / 2 * n).
Latitude is clamped to the Mercator limit first and both indexes to [0, n - 1].
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latitude limit of the Web Mercator square, in degrees.
MAX_MERCATOR_LAT = 85.05112878


def _as_col(v):
    return v if isinstance(v, Column) else F.lit(v)


def _clamp(v: Column, hi: Column) -> Column:
    return F.least(F.greatest(v, F.lit(0)), hi)


def tile_x(lon: Column, precision) -> Column:
    n = F.pow(F.lit(2.0), _as_col(precision))
    x = F.floor((lon + F.lit(180.0)) / F.lit(360.0) * n)
    return _clamp(x, (n - 1).cast("long")).cast("int")


def tile_y(lat: Column, precision) -> Column:
    n = F.pow(F.lit(2.0), _as_col(precision))
    clamped = F.least(F.greatest(lat, F.lit(-MAX_MERCATOR_LAT)), F.lit(MAX_MERCATOR_LAT))
    phi = F.radians(clamped)
    y = F.floor((F.lit(1.0) - F.log(F.tan(phi) + F.lit(1.0) / F.cos(phi)) / F.lit(math.pi)) / F.lit(2.0) * n)
    return _clamp(y, (n - 1).cast("long")).cast("int")


def precision_for_zoom(zoom: Column) -> Column:
    """Grid precision of the COARSE heatmap setting: ceil(zoom) + 2."""
    return (F.ceil(zoom) + F.lit(2)).cast("int")
