"""How long trips take between parts of the city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.tiles import tile_x, tile_y
from tripline.functions.times import utc_hour_of_day
from tripline.operators.geo import sql_points, sql_tile_x, sql_tile_y, with_point

ROUTE = ["src_x", "src_y", "dest_x", "dest_y", "pickup_hour"]


def travel_times(trips: DataFrame, precision: int = 13) -> DataFrame:
    """Number of trips, median and ninth-decile duration for each pickup tile, dropoff tile and hour of day.

    Both are durations that occur: the smallest that at least half, or nine tenths, of the trips don't exceed.
    Trips without two valid points, a pickup time or a duration don't count.  Equal durations are counted
    before they are sorted, so a busy route costs no more than its number of different durations.
    """
    timed = trips.where(F.col("pickup_datetime").isNotNull() & F.col("trip_duration").isNotNull())
    located = with_point(with_point(timed, "pickup", "slon", "slat"), "dropoff", "dlon", "dlat").where("slon is not null and dlon is not null")
    counts = located.groupBy(
        tile_x(F.col("slon"), precision).alias("src_x"), tile_y(F.col("slat"), precision).alias("src_y"),
        tile_x(F.col("dlon"), precision).alias("dest_x"), tile_y(F.col("dlat"), precision).alias("dest_y"),
        utc_hour_of_day(F.col("pickup_datetime")).alias("pickup_hour"), "trip_duration").agg(F.count("*").alias("n"))
    route = Window.partitionBy(*ROUTE)
    ranked = counts.select("*", F.sum("n").over(route.orderBy("trip_duration")).alias("upto"), F.sum("n").over(route).alias("total"))
    return ranked.groupBy(*ROUTE).agg(
        F.sum("n").alias("trip_count"),
        F.min(F.when(F.col("upto") * 2 >= F.col("total"), F.col("trip_duration"))).alias("median_duration"),
        F.min(F.when(F.col("upto") * 10 >= F.col("total") * 9, F.col("trip_duration"))).alias("p90_duration"))


# The same over the tables trip_data_full and trip_data_archive.
TRAVEL_TIMES_SQL = f"""
WITH stores AS (
  SELECT pickup_datetime, trip_duration, pickup_location, dropoff_location FROM trip_data_full
  UNION ALL SELECT pickup_datetime, trip_duration, pickup_location, dropoff_location FROM trip_data_archive),
points AS (SELECT *, {sql_points('pickup_location', 's')}, {sql_points('dropoff_location', 'd')} FROM stores),
routes AS (
  SELECT {sql_tile_x('s_lon')} AS src_x, {sql_tile_y('s_lat')} AS src_y, {sql_tile_x('d_lon')} AS dest_x, {sql_tile_y('d_lat')} AS dest_y,
         CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, list_sort(list(trip_duration)) AS durations
  FROM points
  WHERE pickup_datetime IS NOT NULL AND trip_duration IS NOT NULL AND s_lon BETWEEN -180 AND 180 AND s_lat BETWEEN -90 AND 90
    AND d_lon BETWEEN -180 AND 180 AND d_lat BETWEEN -90 AND 90
  GROUP BY ALL)
SELECT src_x, src_y, dest_x, dest_y, pickup_hour, len(durations) AS trip_count,
       durations[(len(durations) + 1) // 2] AS median_duration, durations[(9 * len(durations) + 9) // 10] AS p90_duration
FROM routes
"""
