"""Timestamps: parsing trip time text, arrival stamps and UTC calendar parts.

Text is read in the session time zone, which every job sets to UTC
(`tripline.session.use_utc`).  Hour-of-day and hour-start are computed from
epoch seconds, so they are UTC whatever the session zone is.
"""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_EPOCH_MILLIS_TEXT = r"^-?[0-9]+\z"
# Epoch milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999 UTC.
MIN_EPOCH_MILLIS = -62135596800000
MAX_EPOCH_MILLIS = 253402300799999


def _strict(text: Column, shape: str, pattern: str) -> Column:
    return F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(pattern)))


def parse_datetime_text(text: Column) -> Column:
    """Exactly `yyyy-MM-dd HH:mm:ss`, else NULL (impossible dates included)."""
    return _strict(text, _DATETIME_TEXT, DATETIME_FORMAT)


def parse_pickup_text(text: Column) -> Column:
    """Pickup text as written by drivers' devices, read leniently but safely.

    After trimming white space: `yyyy-MM-dd HH:mm:ss`, `yyyy-MM-ddTHH:mm:ss`
    or `yyyy-MM-dd` (midnight).  Anything else is NULL; nothing raises.
    """
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.coalesce(
        _strict(t, _DATETIME_TEXT, DATETIME_FORMAT),
        _strict(t, _ISO_TEXT, "yyyy-MM-dd'T'HH:mm:ss"),
        _strict(t, _DATE_TEXT, "yyyy-MM-dd"),
    )


def normalize_date_text(text: Column) -> Column:
    """Date text as the serving mapping reads it.

    Tried in order: `yyyy-MM-dd HH:mm:ss`, `yyyy-MM-dd` (midnight), epoch
    milliseconds (optional minus and digits) within years 1-9999.  No trimming;
    anything else is NULL, and huge numbers give NULL without overflow.
    """
    # try_cast gives NULL on overflow, so any digit count is safe here.
    millis = F.when(text.rlike(_EPOCH_MILLIS_TEXT), text.try_cast("long"))
    in_range = millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    return F.coalesce(
        _strict(text, _DATETIME_TEXT, DATETIME_FORMAT),
        _strict(text, _DATE_TEXT, "yyyy-MM-dd"),
        F.when(in_range, F.timestamp_millis(millis)),
    )


def utc_hour_of_day(ts: Column) -> Column:
    """Hour of day 0-23 in UTC, independent of the session time zone."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / F.lit(3600)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """The timestamp cut down to the start of its UTC calendar hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def whole_second(now=None) -> Column:
    """`now` (a datetime or Column; default the query's clock) cut to whole seconds.

    Fractions are dropped, never rounded up.  `current_timestamp()` is fixed
    for one query or micro-batch, so every row of a run gets the same value.
    """
    if now is None:
        c = F.current_timestamp()
    elif isinstance(now, Column):
        c = now
    elif isinstance(now, _dt.datetime):
        c = F.lit(now).cast("timestamp")
    else:
        c = F.lit(str(now)).cast("timestamp")
    return F.date_trunc("second", c)


def format_datetime(ts: Column) -> Column:
    """`yyyy-MM-dd HH:mm:ss` text of a timestamp in the session zone (UTC in jobs)."""
    return F.date_format(ts, DATETIME_FORMAT)
