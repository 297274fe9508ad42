"""Streaming jobs run to completion over a captured topic or store.

Each job starts its streaming query with `availableNow`, which processes all
input present at start in checkpointed micro-batches and stops, then returns
what the sinks hold.  Pointing the same functions at Kafka (see
`tripline.sources.messages.topic_from_kafka`) and a processing-time trigger
runs them continuously.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import schemas
from tripline.session import run_dir, use_utc
from tripline.sources.messages import topic_from_files
from tripline.sources.tables import stream_path
from tripline.streaming import backfill, ingest, live

AVAILABLE_NOW = {"availableNow": True}


def run_ingest(spark: SparkSession, data_dir: str, sink_names) -> dict:
    use_utc(spark)
    base = run_dir(spark, "ingest")
    sinks = {name: f"{base}/{name}" for name in sink_names}
    topic = topic_from_files(spark, stream_path(data_dir, "trip_msg"))
    q = ingest.start_ingest(topic, sinks, f"{base}/_checkpoint", trigger=AVAILABLE_NOW)
    q.awaitTermination()
    return sinks


def stream_trip_ingest(spark, data_dir):
    """Decode the topic as a stream, append accepted trips to the trip store, quarantine the rest."""
    sinks = run_ingest(spark, data_dir, [ingest.TRIP_SINK, ingest.QUARANTINE_SINK])
    return ingest.read_sink(spark, sinks[ingest.TRIP_SINK], ingest.TRIP_SINK)


def stream_duration_ingest(spark, data_dir):
    sinks = run_ingest(spark, data_dir, [ingest.DURATION_SINK, ingest.QUARANTINE_SINK])
    return ingest.read_sink(spark, sinks[ingest.DURATION_SINK], ingest.DURATION_SINK)


def stream_fanout_sinks(spark, data_dir):
    """One stream feeding both stores; returns how many rows each holds."""
    sinks = run_ingest(spark, data_dir, [ingest.TRIP_SINK, ingest.DURATION_SINK, ingest.QUARANTINE_SINK])
    counts = [ingest.read_sink(spark, sinks[name], name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("sink"), "row_count")
              for name in (ingest.TRIP_SINK, ingest.DURATION_SINK)]
    return counts[0].unionByName(counts[1])


def recover_quarantined_trips(spark, data_dir):
    """Ingest the topic, then decode its quarantined messages less strictly and store the trips recovered."""
    sinks = run_ingest(spark, data_dir, [ingest.TRIP_SINK, ingest.QUARANTINE_SINK])
    return backfill.recover_quarantined(spark, sinks[ingest.QUARANTINE_SINK], sinks[ingest.TRIP_SINK], run_dir(spark, "recovered_trips"))


def _store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.readStream.schema(schemas.TRIP_STORE).parquet(stream_path(data_dir, "trip_data_full"))


def _run_panels(spark, data_dir, panels) -> str:
    base = run_dir(spark, "live_panels")
    q = live.start_live_panels(_store_stream(spark, data_dir), f"{base}/panes", f"{base}/_checkpoint",
                               panels=panels, trigger=AVAILABLE_NOW)
    q.awaitTermination()
    return f"{base}/panes"


def _panel_windows(spark, data_dir, panel):
    out = _run_panels(spark, data_dir, [panel])
    return live.rollup_windows(live.read_partials(spark, out, panel))


def live_duration_histogram(spark, data_dir):
    return live.live_duration_histogram(_panel_windows(spark, data_dir, "duration_histogram"))


def live_passenger_distribution(spark, data_dir):
    return live.live_passenger_distribution(_panel_windows(spark, data_dir, "passenger_distribution"))


def live_vendor_counts(spark, data_dir):
    return live.live_vendor_counts(_panel_windows(spark, data_dir, "vendor_counts"))


def live_pickup_heatmap(spark, data_dir):
    return live.live_heatmap(_panel_windows(spark, data_dir, "pickup_heatmap"))


def live_dropoff_heatmap(spark, data_dir):
    return live.live_heatmap(_panel_windows(spark, data_dir, "dropoff_heatmap"))


def live_trip_flows(spark, data_dir):
    return live.live_trip_flows(_panel_windows(spark, data_dir, "trip_flows"))


def stream_live_metrics(spark, data_dir):
    """The dashboard's panels in every trailing window, from one stream, as one long table."""
    return live.all_window_panels(spark, _run_panels(spark, data_dir, live.PANELS))


def current_live_panels(spark, data_dir, now=None):
    """The dashboard in the current window, read from the live counts of that window alone."""
    return live.window_panels(spark, _run_panels(spark, data_dir, live.PANELS), now)


def stream_hourly_avg_duration(spark, data_dir):
    base = run_dir(spark, "hourly_avg_stream")
    q = live.start_hourly_avg_duration(_store_stream(spark, data_dir), f"{base}/updates",
                                       f"{base}/_checkpoint", trigger=AVAILABLE_NOW)
    q.awaitTermination()
    return live.read_hourly_avg_duration(spark, f"{base}/updates")
