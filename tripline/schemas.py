"""Explicit schemas for every table the jobs read or write.

All columns are nullable.  Times are UTC timestamps.
"""

from pyspark.sql import types as T

# The 12 message fields, in the order the producer writes them.
MESSAGE_FIELDS = [
    "create_time", "id", "vendor_id", "pickup_datetime", "dropoff_datetime",
    "passenger_count", "pickup_longitude", "pickup_latitude",
    "dropoff_longitude", "dropoff_latitude", "store_and_fwd_flag", "trip_duration",
]

INT_FIELDS = ["vendor_id", "passenger_count", "trip_duration"]
DOUBLE_FIELDS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
TIME_FIELDS = ["create_time", "pickup_datetime", "dropoff_datetime"]
TEXT_FIELDS = ["id", "store_and_fwd_flag"]

# Messages travel as JSON with every value as text; decoding reads them that way.
WIRE_MESSAGE = T.StructType([T.StructField(f, T.StringType()) for f in MESSAGE_FIELDS])

TOPIC = T.StructType([
    T.StructField("feed_partition", T.IntegerType()),
    T.StructField("feed_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


def _field(name):
    if name in INT_FIELDS:
        return T.StructField(name, T.IntegerType())
    if name in DOUBLE_FIELDS:
        return T.StructField(name, T.DoubleType())
    if name in TIME_FIELDS:
        return T.StructField(name, T.TimestampType())
    return T.StructField(name, T.StringType())


TRIP_MSG = T.StructType([_field(f) for f in MESSAGE_FIELDS])

RAW_TRIPS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("pickup_datetime", T.StringType()),
    T.StructField("dropoff_datetime", T.StringType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("pickup_longitude", T.DoubleType()),
    T.StructField("pickup_latitude", T.DoubleType()),
    T.StructField("dropoff_longitude", T.DoubleType()),
    T.StructField("dropoff_latitude", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("trip_duration", T.DoubleType()),
])

PREPARED_TRIPS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("pickup_datetime", T.TimestampType()),
    T.StructField("dropoff_datetime", T.StringType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("pickup_longitude", T.DoubleType()),
    T.StructField("pickup_latitude", T.DoubleType()),
    T.StructField("dropoff_longitude", T.DoubleType()),
    T.StructField("dropoff_latitude", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("trip_duration", T.IntegerType()),
])

# The trip store: one document per decoded trip.
TRIP_STORE = T.StructType([
    T.StructField("create_time", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("pickup_datetime", T.TimestampType()),
    T.StructField("dropoff_datetime", T.TimestampType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("pickup_location", T.StringType()),
    T.StructField("dropoff_location", T.StringType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("trip_duration", T.IntegerType()),
])
TRIP_STORE_COLUMNS = [f.name for f in TRIP_STORE.fields]

# The duration store.
DURATION_STORE = T.StructType([
    T.StructField("create_time", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("duration_formatted", T.StringType()),
])

MAP_VIEWS = T.StructType([
    T.StructField("view_id", T.IntegerType()),
    T.StructField("view_name", T.StringType()),
    T.StructField("west", T.DoubleType()),
    T.StructField("south", T.DoubleType()),
    T.StructField("east", T.DoubleType()),
    T.StructField("north", T.DoubleType()),
    T.StructField("zoom", T.DoubleType()),
])
