"""A copy of a trip store for maps: coordinates as numbers, neighbouring pickups in the same files.

The trip stores keep points as text, so a map view must match every row.  Here both points are also stored as
numbers, and rows are ordered along a curve through the map's tiles that keeps neighbours together.  Every file,
and every page in it, then covers a small part of the map, and a view opens only those that it touches.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import schemas
from tripline.functions.tiles import tile_x, tile_y
from tripline.operators.filters import SAVED_VIEW_BOX, in_box
from tripline.operators.geo import with_point
from tripline.session import time_statistics

CURVE_PRECISION = 16
COORDINATES = ", ".join(f"{point}_{axis} double" for point in ("pickup", "dropoff") for axis in ("lon", "lat"))


def _spread(bits: Column) -> Column:
    """The lowest 16 bits of a number with a gap after each."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask).cast("long"))
    return bits


def along_curve(lon: Column, lat: Column) -> Column:
    """Place of a point's tile on the curve that visits every quarter of the map, and of each quarter, in turn."""
    return _spread(tile_x(lon, CURVE_PRECISION).cast("long")).bitwiseOR(F.shiftleft(_spread(tile_y(lat, CURVE_PRECISION).cast("long")), 1))


def write_map_store(trips: DataFrame, path: str) -> None:
    """Write trips to the new folder `path` in the order of their pickups on the map; invalid points have NULL coordinates."""
    located = with_point(with_point(trips, "pickup", "pickup_lon", "pickup_lat"), "dropoff", "dropoff_lon", "dropoff_lat")
    placed = located.withColumn("_place", along_curve(F.col("pickup_lon"), F.col("pickup_lat")))
    with time_statistics(trips.sparkSession):
        # Trips from one busy stand are spread by their arrival.
        placed.repartitionByRange("_place", "create_time").sortWithinPartitions("_place", "create_time").drop("_place").write.parquet(path)


def trips_in_view(spark: SparkSession, path: str, point: str = "pickup", box=SAVED_VIEW_BOX) -> DataFrame:
    """The rows of `operators.filters.viewport_filter` from a map store, by comparisons that reach the Parquet scan."""
    if point not in ("pickup", "dropoff"):
        raise ValueError("point must be 'pickup' or 'dropoff'")
    store = spark.read.schema(f"{schemas.TRIP_STORE.toDDL()}, {COORDINATES}").parquet(path)
    return store.where(in_box(F.col(f"{point}_lon"), F.col(f"{point}_lat"), box)).select(*schemas.TRIP_STORE_COLUMNS)
