"""Data-quality reports over the stores and the topic.

The stores have no primary key, so a replayed or resent trip is stored more
than once; and a message carries two clocks, the producer's arrival stamp and
the broker's append time, whose gap is what a streaming watermark must allow.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline import schemas


def repeated_trips(trips: DataFrame) -> DataFrame:
    """Trip ids stored more than once: copies, distinct versions and arrival span.

    One grouped aggregate with a partial step before the shuffle; the
    distinct-version count is exact.  Rows with a NULL id are not trips one
    can name, so they are left out.
    """
    version = F.struct(*[c for c in schemas.TRIP_STORE_COLUMNS if c != "id"])
    return (trips.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(version).alias("versions"),
                 F.min("create_time").alias("first_arrival"), F.max("create_time").alias("last_arrival"))
            .where(F.col("copies") > 1))


def arrival_lag_histogram(decoded: DataFrame, bucket_seconds: int = 1) -> DataFrame:
    """Messages per bucket of (broker append time - producer create_time), in seconds.

    Negative lags are producer clocks running ahead.  Messages without a
    create_time are skipped.
    """
    lag = (F.unix_micros("arrival_ts") - F.unix_micros("create_time")) / F.lit(1_000_000.0)
    bucket = (F.floor(lag / F.lit(bucket_seconds)) * F.lit(bucket_seconds)).cast("long")
    return (decoded.where(F.col("create_time").isNotNull() & F.col("arrival_ts").isNotNull())
            .groupBy(bucket.alias("lag_seconds")).agg(F.count(F.lit(1)).alias("message_count")))


# Reference SQL for the repeated-trips report over a table named trip_data_full.
REPEATED_TRIPS_SQL = """
SELECT id, count(*) AS copies,
       count(DISTINCT (create_time, vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
                       pickup_location, dropoff_location, store_and_fwd_flag, trip_duration)) AS versions,
       min(create_time) AS first_arrival, max(create_time) AS last_arrival
FROM trip_data_full WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""
