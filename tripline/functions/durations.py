"""Trip durations: rounding, `h:m:s` formatting and reading the text back."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three colon-separated parts of one or two digits each.
CLOCK_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def round_half_even(seconds: Column) -> Column:
    """Nearest INT with exact halves going to the even neighbour.

    NULL, NaN, infinities and results outside the INT range give NULL.
    """
    return F.bround(seconds, 0).try_cast("int")


def format_hms(seconds: Column) -> Column:
    """Seconds as unpadded `h:m:s`.

    h = floor(d / 3600) and minutes and seconds stay within 0-59, so hours
    never wrap and -1 gives `-1:59:59`.  NULL stays NULL.
    """
    d = seconds.cast("long")
    hours = F.floor(d / F.lit(3600))
    minutes = F.floor(F.pmod(d, F.lit(3600)) / F.lit(60))
    secs = F.pmod(d, F.lit(60))
    return F.concat(hours.cast("string"), F.lit(":"), minutes.cast("string"), F.lit(":"), secs.cast("string"))


def clock_seconds(text: Column) -> Column:
    """Seconds of an `h:m:s` time of day below 24 hours; NULL for anything else.

    Accepts one or two digits per part (`0:7:35` and `00:07:35` are both 455)
    with hours 0-23 and minutes and seconds 0-59.
    """
    h = F.regexp_extract(text, CLOCK_PATTERN, 1).try_cast("int")
    m = F.regexp_extract(text, CLOCK_PATTERN, 2).try_cast("int")
    s = F.regexp_extract(text, CLOCK_PATTERN, 3).try_cast("int")
    ok = (h <= 23) & (m <= 59) & (s <= 59)
    return F.when(ok, h * 3600 + m * 60 + s)


def clock_minute(text: Column) -> Column:
    """Minute of the day (60h + m) of a valid `h:m:s` time of day, else NULL."""
    return F.floor(clock_seconds(text) / F.lit(60)).cast("int")
