"""JSON documents in the shape the search indexes load, written as JSON lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import schemas
from tripline.functions.durations import format_hms
from tripline.functions.times import DATETIME_FORMAT

# NULL values are left out of a document; times are UTC text.
_JSON_OPTIONS = {"timestampFormat": DATETIME_FORMAT, "ignoreNullFields": "true"}


def trip_documents(trips: DataFrame) -> DataFrame:
    """One JSON object per trip keyed by the 10 store columns; numbers stay numbers."""
    return trips.select(F.to_json(F.struct(*schemas.TRIP_STORE_COLUMNS), _JSON_OPTIONS).alias("document"))


def duration_documents(trips: DataFrame) -> DataFrame:
    """One JSON object per trip: arrival time, id and the duration as unpadded `h:m:s`."""
    body = F.struct("create_time", "id", format_hms(F.col("trip_duration")).alias("duration_formatted"))
    return trips.select(F.to_json(body, _JSON_OPTIONS).alias("document"))


def write_documents(docs: DataFrame, path: str) -> None:
    """Write documents as JSON lines (one document per line) into a new folder."""
    docs.select("document").write.text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("document"))
