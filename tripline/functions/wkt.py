"""WKT point text: building `POINT(lon lat)` and reading it back."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripline.functions.text import double_text

_NUMBER = r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
# `POINT`, optional spaces, `(`, optional spaces, longitude, one or more
# spaces, latitude, optional spaces, `)`; `POINT` in any letter case.
POINT_PATTERN = r"^(?i:POINT) *\( *" + _NUMBER + " +" + _NUMBER + r" *\)\z"

# What the serving tables' point field takes: no spaces inside the parentheses, capitals only.
SERVING_POINT_PATTERN = r"^POINT *\(" + _NUMBER + " +" + _NUMBER + r"\)\z"


def wkt_point(lon: Column, lat: Column) -> Column:
    """`POINT(lon lat)`, longitude first; NULL when either coordinate is NULL.

    There is no range check: the text records what was sent.
    """
    return F.concat(F.lit("POINT("), double_text(lon), F.lit(" "), double_text(lat), F.lit(")"))


def point_lon_lat(location: Column):
    """(lon, lat) Columns of a WKT point, both NULL unless the point is valid.

    Valid means the text matches POINT_PATTERN, longitude lies in [-180, 180]
    and latitude in [-90, 90].  `POINT(None None)`, junk and NULL give NULL.
    """
    lon = F.regexp_extract(location, POINT_PATTERN, 1).try_cast("double")
    lat = F.regexp_extract(location, POINT_PATTERN, 2).try_cast("double")
    ok = lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)
    return F.when(ok, lon), F.when(ok, lat)

