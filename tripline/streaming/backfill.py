"""Adding trips that are not in the trip store: those that the ingest missed, and those that it refused."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline import schemas
from tripline.operators.transforms import enrich_trips
from tripline.sources.messages import decode_messages, parse_messages
from tripline.sources.tables import read_if_there
from tripline.streaming import ingest

KEY = ("feed_partition", "feed_offset")


def missing_trips(topic: DataFrame, store: DataFrame) -> DataFrame:
    """Accepted messages as store rows, if no stored trip has both their id and their create_time.

    NULL equals NULL.  Repeated messages are each kept.
    """
    accepted = enrich_trips(decode_messages(topic, keep=KEY), keep=KEY)
    stored = store.select(F.col("id").alias("stored_id"), F.col("create_time").alias("stored_time")).distinct()
    same = F.col("id").eqNullSafe(F.col("stored_id")) & F.col("create_time").eqNullSafe(F.col("stored_time"))
    return accepted.join(stored, same, "left_anti")


def add_trips(store_path: str, out: str, find: Callable[[], DataFrame], spark: SparkSession) -> DataFrame:
    """Add the rows (KEY and store columns) that `find` gives to the store, as a batch of their own, and return them.

    They are first written to the folder `out`, with the number of their batch.  If a run stops, run it again
    with the same `out`: the saved rows are then written once more, in place of those that got into the store.
    """
    saved = f"{out}/found"
    schema = T.StructType([*schemas.TOPIC[:2], *schemas.TRIP_STORE, T.StructField("batch_id", T.LongType())])
    found = read_if_there(spark, saved, schema)
    if found.isEmpty():
        # The ingest counts its batches from 0, so these go downwards from -1.
        batches = spark.read.schema(ingest.sink_schema(ingest.TRIP_SINK)).parquet(store_path)
        batch = min(batches.agg(F.min("batch_id")).first()[0] or 0, 0) - 1
        find().withColumn("batch_id", F.lit(batch).cast("long")).write.mode("append").parquet(saved)
        found = spark.read.schema(schema).parquet(saved)
    first = found.first()
    if first:
        ingest.write_batch(found.drop(*KEY, "batch_id"), store_path, first.batch_id)
    return found.drop("batch_id")


def backfill(topic: DataFrame, store_path: str, out: str) -> DataFrame:
    """Add the missing trips to the store and return them with their place in the topic.

    `out` is a folder of this run; see `add_trips`.  After a complete run, another finds nothing missing.
    """
    spark = topic.sparkSession
    return add_trips(store_path, out, lambda: missing_trips(topic, ingest.read_store(spark, store_path, ingest.TRIP_SINK)), spark)


def recover_quarantined(spark: SparkSession, quarantine_path: str, store_path: str, out: str) -> DataFrame:
    """Decode quarantined messages again, less strictly, and move those that now convert to the trip store.

    Blank numbers and times are missing values, and times may also be dates or epoch milliseconds.  Returns the
    recovered trips with their place in the topic.  Readers of the quarantine no longer see them, and another
    run recovers nothing.  `out` is a folder of this run; see `add_trips`.
    """
    def recoverable() -> DataFrame:
        again = parse_messages(ingest.read_sink(spark, quarantine_path, ingest.QUARANTINE_SINK).drop("reject_reason"), forgiving=True)
        return enrich_trips(again.where("reject_reason is null"), keep=KEY)

    found = add_trips(store_path, out, recoverable, spark)
    found.select(*KEY).write.mode("append").parquet(f"{quarantine_path}/{ingest.RECOVERED}")
    return found
