"""The dashboard's charts: counts and averages per bucket.

Each is one hash aggregate, so Spark runs a partial aggregate before the
shuffle and only one row per bucket and task crosses the network; a hot
bucket costs no more than a cold one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.durations import clock_minute
from tripline.functions.times import utc_hour_start


def duration_histogram(trips: DataFrame, interval: int = 60) -> DataFrame:
    """Trips per `interval`-second bucket: floor(d / interval) * interval, NULLs skipped."""
    d = F.col("trip_duration")
    bucket = (F.floor(d / F.lit(interval)) * F.lit(interval)).cast("long")
    return (trips.where(d.isNotNull()).groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def passenger_distribution(trips: DataFrame) -> DataFrame:
    """Trips per passenger count and each count's share of all non-NULL counts.

    The share divides by a total over the grouped rows, which number at most
    the distinct passenger counts, so that window stays tiny.
    """
    counts = (trips.where(F.col("passenger_count").isNotNull()).groupBy("passenger_count")
              .agg(F.count(F.lit(1)).alias("trip_count")))
    total = F.sum("trip_count").over(Window.partitionBy())
    return counts.select("passenger_count", "trip_count",
                         (F.col("trip_count") / total).cast("double").alias("share"))


def trips_per_vendor(trips: DataFrame) -> DataFrame:
    """Trips per vendor, busiest first, ties by vendor id."""
    return (trips.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id")
            .agg(F.count(F.lit(1)).alias("trip_count"))
            .orderBy(F.desc("trip_count"), F.asc("vendor_id")))


def hourly_avg_duration(trips: DataFrame) -> DataFrame:
    """Mean duration and trip count per calendar hour (UTC) of pickup."""
    return (trips.where(F.col("pickup_datetime").isNotNull())
            .groupBy(utc_hour_start(F.col("pickup_datetime")).alias("pickup_hour"))
            .agg(F.avg("trip_duration").cast("double").alias("avg_duration"),
                 F.count(F.lit(1)).alias("trip_count")))


def duration_minute_histogram(docs: DataFrame) -> DataFrame:
    """Duration-store rows per minute of `duration_formatted` read as a time of day."""
    minute = clock_minute(F.col("duration_formatted"))
    return (docs.select(minute.alias("duration_minute")).where(F.col("duration_minute").isNotNull())
            .groupBy("duration_minute").agg(F.count(F.lit(1)).alias("trip_count")))


def formatted_duration_minutes(trips: DataFrame) -> DataFrame:
    """Trips per whole minute of duration, for durations that format to a time of day.

    Formatting d as h:m:s and reading it back as a time of day keeps exactly
    0 <= d < 86400 and gives minute floor(d / 60), so this is computed directly.
    """
    d = F.col("trip_duration")
    return (trips.where((d >= 0) & (d < 86400))
            .groupBy(F.floor(d / F.lit(60)).cast("int").alias("duration_minute"))
            .agg(F.count(F.lit(1)).alias("trip_count")))


# Reference SQL for the charts above, over a table or view named trip_data_full.
DURATION_HISTOGRAM_SQL = """
SELECT CAST(floor(trip_duration / 60) * 60 AS BIGINT) AS bucket, count(*) AS trip_count
FROM trip_data_full WHERE trip_duration IS NOT NULL GROUP BY 1
"""

PASSENGER_DISTRIBUTION_SQL = """
SELECT passenger_count, count(*) AS trip_count,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM trip_data_full WHERE passenger_count IS NOT NULL GROUP BY 1
"""

TRIPS_PER_VENDOR_SQL = """
SELECT vendor_id, count(*) AS trip_count
FROM trip_data_full WHERE vendor_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""

HOURLY_AVG_DURATION_SQL = """
SELECT date_trunc('hour', pickup_datetime) AS pickup_hour,
       CAST(avg(trip_duration) AS DOUBLE) AS avg_duration, count(*) AS trip_count
FROM trip_data_full WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""

FORMATTED_DURATION_MINUTES_SQL = """
SELECT CAST(floor(trip_duration / 60) AS INTEGER) AS duration_minute, count(*) AS trip_count
FROM trip_data_full WHERE trip_duration >= 0 AND trip_duration < 86400 GROUP BY 1
"""

DURATION_MINUTE_HISTOGRAM_SQL = """
SELECT CAST(60 * TRY_CAST(split_part(duration_formatted, ':', 1) AS INTEGER)
            + TRY_CAST(split_part(duration_formatted, ':', 2) AS INTEGER) AS INTEGER) AS duration_minute,
       count(*) AS trip_count
FROM trip_duration_docs
WHERE regexp_full_match(duration_formatted, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
  AND TRY_CAST(split_part(duration_formatted, ':', 1) AS INTEGER) <= 23
  AND TRY_CAST(split_part(duration_formatted, ':', 2) AS INTEGER) <= 59
  AND TRY_CAST(split_part(duration_formatted, ':', 3) AS INTEGER) <= 59
GROUP BY 1
"""


def recent_sql(body: str, table: str = "trip_data_full", minutes: int = 2) -> str:
    """Reference SQL of a chart restricted to rows that arrived in the last `minutes`."""
    recent = (f"recent AS (SELECT * FROM {table} WHERE create_time BETWEEN "
              f"(SELECT max(create_time) FROM {table}) - INTERVAL '{minutes}' MINUTE "
              f"AND (SELECT max(create_time) FROM {table}))")
    body = body.replace(f"FROM {table}", "FROM recent")
    stripped = body.lstrip()
    if stripped.upper().startswith("WITH "):
        return f"WITH {recent}, {stripped[5:]}"
    return f"WITH {recent} {stripped}"


RECENT_DURATION_HISTOGRAM_SQL = recent_sql(DURATION_HISTOGRAM_SQL)
RECENT_PASSENGER_DISTRIBUTION_SQL = recent_sql(PASSENGER_DISTRIBUTION_SQL)
RECENT_VENDOR_COUNTS_SQL = recent_sql(TRIPS_PER_VENDOR_SQL)
RECENT_HOURLY_AVG_DURATION_SQL = recent_sql(HOURLY_AVG_DURATION_SQL)
RECENT_DURATION_MINUTE_HISTOGRAM_SQL = recent_sql(DURATION_MINUTE_HISTOGRAM_SQL, "trip_duration_docs")

# Every store matching trip_data_*, columns matched by name.
UNION_TRIP_INDEXES_SQL = """
SELECT create_time, id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
       pickup_location, dropoff_location, store_and_fwd_flag, trip_duration
FROM (SELECT * FROM trip_data_full UNION ALL BY NAME SELECT * FROM trip_data_archive)
"""

ALL_INDEXES_DURATION_HISTOGRAM_SQL = DURATION_HISTOGRAM_SQL.replace(
    "FROM trip_data_full", f"FROM ({UNION_TRIP_INDEXES_SQL}) AS stores")

RECENT_TRIPS_SQL = recent_sql("SELECT * FROM trip_data_full")


# Reference SQL of the row-level duration and hour columns.
FORMAT_DURATION_SQL = """
SELECT id, trip_duration,
       CAST(CAST(floor(trip_duration / 3600) AS BIGINT) AS VARCHAR) || ':'
       || CAST(CAST(floor((trip_duration - 3600 * floor(trip_duration / 3600)) / 60) AS BIGINT) AS VARCHAR) || ':'
       || CAST(CAST(trip_duration - 60 * floor(trip_duration / 60) AS BIGINT) AS VARCHAR) AS duration_formatted
FROM trip_data_full
"""

PICKUP_HOUR_SQL = """
SELECT id, pickup_datetime, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour FROM trip_data_full
"""

TRAINING_PROJECTION_SQL = """
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour_feature, trip_duration AS label FROM trip_data_full
"""

PARSE_DURATION_CLOCK_SQL = """
SELECT id, duration_formatted,
       CASE WHEN regexp_full_match(duration_formatted, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
             AND TRY_CAST(split_part(duration_formatted, ':', 1) AS INTEGER) <= 23
             AND TRY_CAST(split_part(duration_formatted, ':', 2) AS INTEGER) <= 59
             AND TRY_CAST(split_part(duration_formatted, ':', 3) AS INTEGER) <= 59
            THEN CAST(3600 * TRY_CAST(split_part(duration_formatted, ':', 1) AS INTEGER)
                      + 60 * TRY_CAST(split_part(duration_formatted, ':', 2) AS INTEGER)
                      + TRY_CAST(split_part(duration_formatted, ':', 3) AS INTEGER) AS INTEGER) END AS duration_seconds
FROM trip_duration_docs
"""
