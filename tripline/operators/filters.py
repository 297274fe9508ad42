"""Row filters of the dashboard: the arrival-time range and the map viewport."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# The dashboard's saved time range and the range of the maps opened alone.
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
DASHBOARD_SPAN = dt.timedelta(minutes=2)
MAP_SPAN = dt.timedelta(minutes=15)
# The saved map view as (west, south, east, north) in degrees.
SAVED_VIEW_BOX = (-74.38576, 40.56419, -73.59238, 40.83272)


def latest_arrival(trips: DataFrame, column: str = "create_time"):
    """The latest arrival in microseconds since 1970 UTC (one small aggregate), or None.

    On a store partitioned by arrival date the latest arrival lies in the
    latest date, so only that day's partition is read for it.
    """
    if column == "create_time" and "arrival_date" in trips.columns:
        day = trips.agg(F.max("arrival_date")).first()[0]
        if day is None:
            return None
        trips = trips.where(F.col("arrival_date") == F.lit(day))
    return trips.agg(F.unix_micros(F.max(column))).first()[0]


def utc_micros(time: dt.datetime) -> int:
    if time.tzinfo is None:
        time = time.replace(tzinfo=dt.timezone.utc)
    return (time - _EPOCH) // dt.timedelta(microseconds=1)


def recent_trips(trips: DataFrame, now=None, span: dt.timedelta = DASHBOARD_SPAN,
                 column: str = "create_time") -> DataFrame:
    """Rows whose arrival time lies in [now - span, now], both ends inclusive.

    `now` defaults to the latest arrival in the table; without a zone it is UTC.  The bounds become
    literals, so the filter is pushed into the Parquet scan and skips row
    groups outside the range; on a store partitioned by `arrival_date` it
    also prunes every other day's partitions.  NULL arrival is out.
    """
    hi = latest_arrival(trips, column) if now is None else utc_micros(now)
    if hi is None:
        return trips.where(F.lit(False))
    lo = hi - span // dt.timedelta(microseconds=1)
    out = trips.where(F.col(column).between(F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi))))
    if column == "create_time" and "arrival_date" in trips.columns:
        # Stores written by the ingest are partitioned by UTC arrival date.
        first, last = ((_EPOCH + dt.timedelta(microseconds=t)).date() for t in (lo, hi))
        out = out.where(F.col("arrival_date").between(F.lit(first), F.lit(last)))
    return out


def in_box(lon, lat, box) -> "F.Column":
    west, south, east, north = box
    return lon.between(west, east) & lat.between(south, north)


def viewport_filter(trips: DataFrame, point: str = "pickup", box=SAVED_VIEW_BOX) -> DataFrame:
    """Rows whose pickup (or dropoff) point is valid and inside the box, edges included."""
    from tripline.operators.geo import with_point

    if point not in ("pickup", "dropoff"):
        raise ValueError("point must be 'pickup' or 'dropoff'")
    located = with_point(trips, point, "_lon", "_lat")
    return located.where(in_box(F.col("_lon"), F.col("_lat"), box)).select(*trips.columns)
