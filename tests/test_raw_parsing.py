"""Raw-file parsers against straightforward Python versions, over the odd raw table."""

import datetime as dt
import math
import re

import pandas as pd


def _strptime(text, fmt):
    try:
        return dt.datetime.strptime(text, fmt)
    except ValueError:
        return None


_FULL = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\Z")
_ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\Z")
_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\Z")


def _pickup(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if _FULL.match(t):
        return _strptime(t, "%Y-%m-%d %H:%M:%S")
    if _ISO.match(t):
        return _strptime(t, "%Y-%m-%dT%H:%M:%S")
    if _DATE.match(t):
        return _strptime(t, "%Y-%m-%d")
    return None


def _normalized(text):
    if text is None:
        return None
    if _FULL.match(text):
        return _strptime(text, "%Y-%m-%d %H:%M:%S")
    if _DATE.match(text):
        return _strptime(text, "%Y-%m-%d")
    if re.match(r"^-?[0-9]+$", text):
        ms = int(text)
        if -62135596800000 <= ms <= 253402300799999:
            return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    return None


def _rounded(x):
    if x is None or isinstance(x, float) and (math.isnan(x) or math.isinf(x)):
        return None
    r = round(x)
    return r if -2 ** 31 <= r < 2 ** 31 else None


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v



def _java_style(x):
    """Shortest round-trip digits; plain for 0.001 <= |x| < 1e7, else d.dddEn; zero is 0.0."""
    from decimal import Decimal

    if x == 0:
        return "0.0"
    t = Decimal(repr(abs(x))).as_tuple()
    digits = "".join(map(str, t.digits)).rstrip("0") or "0"
    exp = len(t.digits) + t.exponent - 1
    sign = "-" if x < 0 else ""
    if 1e-3 <= abs(x) < 1e7:
        if exp >= 0:
            whole, frac = digits[:exp + 1].ljust(exp + 1, "0"), digits[exp + 1:] or "0"
        else:
            whole, frac = "0", "0" * (-exp - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp}"


def test_java_style_examples():
    for v, text in [(-74.0, "-74.0"), (0.0001, "1.0E-4"), (1e7, "1.0E7"), (9999999.0, "9999999.0"),
                    (0.001, "0.001"), (-73.9821548461914, "-73.9821548461914"), (123456.5, "123456.5"),
                    (1.5e-10, "1.5E-10"), (2.5e300, "2.5E300"), (40.76793670654297, "40.76793670654297"),
                    (-0.0, "0.0"), (1e-05, "1.0E-5")]:
        assert _java_style(v) == text


def test_point_text_matches_shortest_format(spark, odd_dir):
    from pyspark.sql import functions as F

    from tripline.functions.wkt import wkt_point

    raw = spark.read.parquet(f"{odd_dir}/raw_trips.parquet").select("pickup_longitude", "pickup_latitude",
                                                                    "dropoff_longitude", "dropoff_latitude")
    out = raw.select("*", wkt_point(F.col("pickup_longitude"), F.col("pickup_latitude")).alias("p"),
                     wkt_point(F.col("dropoff_longitude"), F.col("dropoff_latitude")).alias("d")).collect()
    for r in out:
        for lon, lat, text in ((r.pickup_longitude, r.pickup_latitude, r.p),
                               (r.dropoff_longitude, r.dropoff_latitude, r.d)):
            if lon is None or lat is None:
                assert text is None
            else:
                assert text == f"POINT({_java_style(lon)} {_java_style(lat)})"
