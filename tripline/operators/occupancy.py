"""How many trips are under way at once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.times import utc_hour_start


def peak_trips_in_progress(trips: DataFrame) -> DataFrame:
    """For each UTC hour in which a trip starts: the trips started and the most under way at one moment.

    A trip is under way from its pickup until just before its dropoff; trips without both
    times in that order are skipped, and rows equal in id and both times are one trip.
    Starts and ends are added up per moment, then within each hour.  What an hour takes over
    from earlier ones is a running total over one row per hour, so neither a busy hour nor a
    trip of many days is copied or gathered in one task.
    """
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    each = trips.where(dropoff > pickup).select("id", "pickup_datetime", "dropoff_datetime").distinct()
    changes = each.select(F.inline(F.array(
        F.struct(pickup.alias("moment"), F.lit(1).alias("started"), F.lit(1).alias("change")),
        F.struct(dropoff.alias("moment"), F.lit(0).alias("started"), F.lit(-1).alias("change")))))
    moments = (changes.groupBy("moment").agg(F.sum("started").alias("started"), F.sum("change").alias("change"))
               .withColumn("pickup_hour", utc_hour_start(F.col("moment"))))
    so_far = Window.partitionBy("pickup_hour").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    hours = (moments.withColumn("under_way", F.sum("change").over(so_far)).groupBy("pickup_hour")
             .agg(F.sum("started").alias("trips_started"), F.sum("change").alias("change"),
                  F.max("under_way").alias("highest"), F.min("moment").alias("first_moment")))
    earlier = Window.orderBy("pickup_hour").rowsBetween(Window.unboundedPreceding, -1)
    taken_over = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    # Until an hour's first start or end, the trips taken over are the ones under way.
    highest = F.greatest("highest", F.when(F.col("first_moment") > F.col("pickup_hour"), F.lit(0)))
    return (hours.select("pickup_hour", "trips_started", (taken_over + highest).alias("peak_trips"))
            .where(F.col("trips_started") > 0))


# Reference SQL over a table named trip_data_full: one running total over all moments.
PEAK_TRIPS_IN_PROGRESS_SQL = """
WITH t AS (SELECT DISTINCT id, pickup_datetime, dropoff_datetime FROM trip_data_full
           WHERE dropoff_datetime > pickup_datetime),
changes AS (SELECT pickup_datetime AS moment, 1 AS change FROM t
            UNION ALL SELECT dropoff_datetime, -1 FROM t
            UNION ALL SELECT date_trunc('hour', pickup_datetime), 0 FROM t),
totals AS (SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS under_way FROM changes GROUP BY moment),
hours AS (SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, count(*) AS trips_started FROM t GROUP BY 1)
SELECT pickup_hour, trips_started, CAST(max(under_way) AS BIGINT) AS peak_trips
FROM hours JOIN totals ON date_trunc('hour', moment) = pickup_hour GROUP BY 1, 2
"""
