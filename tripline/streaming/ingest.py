"""Continuous ingest: topic -> decoded trips -> trip store, duration store, quarantine.

One streaming query reads the topic once per micro-batch and feeds every
sink from the same decoded rows through `foreachBatch`.  Each sink is a
Parquet folder partitioned by `batch_id`, and a batch overwrites only its own
partition.  The checkpoint records which batch covers which offsets, so after
a crash Spark re-runs the unfinished batch with the same input and the
rewrite replaces what the failed attempt wrote: no sink loses or repeats a
message, even when the crash fell between two sinks' writes.  Nothing is
dropped for lateness and replays are kept, as the stores are append-only.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline import schemas
from tripline.operators.transforms import duration_view, enrich_trips
from tripline.session import time_statistics
from tripline.sources.messages import parse_messages
from tripline.sources.tables import read_if_there
from tripline.streaming.compaction import read_parts
from tripline.streaming.live import write_panels

TRIP_SINK = "trip_data_full"
DURATION_SINK = "trip_duration"
QUARANTINE_SINK = "quarantine"


# The tables that the sinks are for the batch jobs.
SINK_TABLES = {TRIP_SINK: "trip_data_full", DURATION_SINK: "trip_duration_docs", QUARANTINE_SINK: "quarantine"}
# Folder of a quarantine that lists the messages taken out of it.
RECOVERED = "_recovered"
QUARANTINE = "feed_partition int, feed_offset long, payload string, reject_reason string"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch into its own partitions, replacing them if the batch re-runs.

    Store rows are also partitioned by their UTC arrival date, so a reader
    filtering on recent arrivals skips every other day's folders.
    """
    parts = ["batch_id"]
    if "create_time" in df.columns:
        df = df.withColumn("arrival_date", F.to_date("create_time"))
        parts = ["arrival_date", "batch_id"]
    with time_statistics(df.sparkSession):
        (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))


def batch_writer(sinks: dict, on_written=None, panels_dir: str | None = None):
    """The foreachBatch function writing one micro-batch to the named sinks.

    `sinks` maps sink names (TRIP_SINK, DURATION_SINK, QUARANTINE_SINK) to
    folders.  `on_written(sink, batch_id)` is called after each sink's write,
    for progress reporting.  With `panels_dir` the batch's live panel counts are
    written there under the same batch id, so a retry replaces them too.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch).persist()
        try:
            accepted = parsed.where(F.col("reject_reason").isNull())
            outputs = {
                TRIP_SINK: lambda: enrich_trips(accepted),
                DURATION_SINK: lambda: duration_view(accepted),
                QUARANTINE_SINK: lambda: parsed.where(F.col("reject_reason").isNotNull())
                .select("feed_partition", "feed_offset", "payload", "reject_reason"),
            }
            for name, path in sinks.items():
                write_batch(outputs[name](), path, batch_id)
                if on_written is not None:
                    on_written(name, batch_id)
            if panels_dir:
                write_panels(enrich_trips(accepted), batch_id, panels_dir)
        finally:
            parsed.unpersist()
    return write


def start_ingest(topic_stream: DataFrame, sinks: dict, checkpoint: str, trigger=None, on_written=None,
                 panels_dir: str | None = None):
    """Start the ingest query; `trigger` defaults to continuous micro-batches.

    The stores exist from the start, so they can be read before any message is accepted.

    `trigger={"availableNow": True}` processes what is there and stops.
    """
    for name, path in sinks.items():
        empty = topic_stream.sparkSession.createDataFrame([], sink_schema(name))
        empty.write.mode("append").partitionBy(*_partition_columns(empty)).parquet(path)
    writer = (topic_stream.writeStream.foreachBatch(batch_writer(sinks, on_written, panels_dir))
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def sink_schema(name: str) -> T.StructType:
    """Columns of a sink, those of its partitions last."""
    columns = {TRIP_SINK: schemas.TRIP_STORE, DURATION_SINK: schemas.DURATION_STORE}.get(name) or T.StructType.fromDDL(QUARANTINE)
    days = [T.StructField("arrival_date", T.DateType())] if "create_time" in columns.names else []
    return T.StructType([*columns.fields, *days, T.StructField("batch_id", T.LongType())])


def _partition_columns(df: DataFrame) -> list[str]:
    return [c for c in ("arrival_date", "batch_id") if c in df.columns]


def read_store(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A store written by the ingest, keeping its `arrival_date` partition column.

    Readers that filter on arrival time (`operators.filters.recent_trips`)
    use it to prune partitions.  Where `compaction.compact_store` merged files, the merged ones are read.
    """
    return read_parts(spark, path, sink_schema(name)).drop("batch_id")


def read_sink(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The rows a sink holds, in the sink's own columns; a quarantine without the messages recovered since."""
    rows = read_store(spark, path, name).drop("arrival_date")
    if name == QUARANTINE_SINK:
        place = ["feed_partition", "feed_offset"]
        rows = rows.join(read_if_there(spark, f"{path}/{RECOVERED}", "feed_partition int, feed_offset long"), place, "left_anti")
    return rows
