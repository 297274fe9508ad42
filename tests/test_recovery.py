"""Recovery of quarantined messages, against a plain Python reading of their fields."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tripline import schemas
from tripline.sources import messages
from tripline.streaming import backfill, ingest

GOOD = {"create_time": "2026-03-02 00:00:01", "id": "a", "vendor_id": "1", "pickup_datetime": "2025-03-02 00:00:00",
        "dropoff_datetime": "2025-03-02 00:10:00", "passenger_count": "1", "pickup_longitude": "-73.9", "pickup_latitude": "40.7",
        "dropoff_longitude": "-73.8", "dropoff_latitude": "40.8", "store_and_fwd_flag": "N", "trip_duration": "600"}


@pytest.fixture()
def sinks(spark, scratch):
    """An ingest of made-up messages: one good, some that can be recovered, some that can't."""
    changes = [{}, {"vendor_id": ""}, {"trip_duration": " \t"}, {"pickup_datetime": "2025-03-02"}, {"create_time": 1772409601000},
               {"pickup_latitude": "", "pickup_datetime": ""}, {"vendor_id": "two"}, {"pickup_datetime": "2025-02-30", "vendor_id": ""}]
    payloads = [json.dumps(GOOD | {"id": f"trip-{i}"} | change) for i, change in enumerate(changes)] + [None, "{bad", "[]"]
    rows = [(0, i, dt.datetime(2026, 3, 2), p) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, schemas.TOPIC).write.parquet(f"{scratch}/topic")
    sinks = {name: f"{scratch}/{name}" for name in (ingest.TRIP_SINK, ingest.QUARANTINE_SINK)}
    ingest.start_ingest(messages.topic_from_files(spark, f"{scratch}/topic"), sinks, f"{scratch}/ckpt", trigger={"availableNow": True}).awaitTermination()
    return sinks


def offsets(frame):
    return sorted(r.feed_offset for r in frame.collect())


def test_recovered_messages_move_to_the_store(spark, scratch, sinks):
    quarantine, store = sinks[ingest.QUARANTINE_SINK], sinks[ingest.TRIP_SINK]
    found = backfill.recover_quarantined(spark, quarantine, store, f"{scratch}/one")
    rows = {r.feed_offset: r for r in found.orderBy("feed_offset").collect()}
    assert list(rows) == [1, 2, 3, 4, 5]
    assert rows[1].vendor_id is None and rows[2].trip_duration is None and rows[5].pickup_location is None
    text = found.select("feed_offset", F.col("pickup_datetime").cast("string").alias("p"), F.col("create_time").cast("string").alias("c"))
    times = {r.feed_offset: (r.p, r.c) for r in text.collect()}
    assert times[3] == ("2025-03-02 00:00:00", "2026-03-02 00:00:01") and times[4][1] == "2026-03-02 00:00:01" and times[5][0] is None
    assert offsets(ingest.read_sink(spark, quarantine, ingest.QUARANTINE_SINK)) == [6, 7, 8, 9, 10]
    stored = ingest.read_sink(spark, store, ingest.TRIP_SINK)
    assert sorted(r.id for r in stored.collect()) == [f"trip-{i}" for i in range(6)]
    # The same run once more replaces its rows, and a new one finds nothing.
    backfill.recover_quarantined(spark, quarantine, store, f"{scratch}/one")
    assert backfill.recover_quarantined(spark, quarantine, store, f"{scratch}/two").count() == 0
    assert ingest.read_sink(spark, store, ingest.TRIP_SINK).count() == 6
