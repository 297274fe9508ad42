"""Odd payloads, line ends, time zones, and streams that accept nothing."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tripline import schemas
from tripline.functions.durations import clock_seconds
from tripline.functions.times import normalize_date_text
from tripline.functions.wkt import point_lon_lat
from tripline.operators.filters import recent_trips
from tripline.sources import messages
from tripline.streaming import ingest, live

NOW = {"availableNow": True}


def _topic(spark, payloads):
    rows = [(0, i, dt.datetime(2026, 3, 2), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.TOPIC)


def test_only_exactly_one_object_is_accepted(spark):
    # Made-up malformed messages for the test.
    bad = ['{"id":"a"} {"id":"b"}', '{"id":"a"},{"id":"b"}', '{"id":"a"} }', '{"id":"a"}}', '[{"id":"a"}]']
    good = ['{"id":"a"}', ' {"id":"a, } ]"}\n', '{"id":"a","extra":{"deep":[1,{"x":2}]}}']
    rows = messages.parse_messages(_topic(spark, bad + good)).orderBy("feed_offset").collect()
    assert [r.reject_reason for r in rows] == ["not a JSON object"] * len(bad) + [None] * len(good)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_text_with_a_line_end_is_not_a_value(spark, end):
    row = spark.createDataFrame([("0:7:35" + end, "POINT(1.0 2.0)" + end, "1000" + end)], "c string, p string, d string")
    lon, lat = point_lon_lat(F.col("p"))
    assert tuple(row.select(clock_seconds(F.col("c")), lon, lat, normalize_date_text(F.col("d"))).first()) == (None,) * 4


def test_number_too_large_for_a_coordinate_rejects_the_message(spark):
    rows = messages.parse_messages(_topic(spark, ['{"pickup_longitude":"1e999"}'])).collect()
    assert rows[0].reject_reason == "bad pickup_longitude"


def test_recent_trips_do_not_depend_on_the_local_time_zone(spark):
    # The night on which clocks in New York go back.
    times = ["2026-11-01 05:29:00", "2026-11-01 06:28:30", "2026-11-01 06:29:00", "2026-11-01 06:30:00"]
    trips = spark.createDataFrame([(t,) for t in times], "t string").select(F.to_timestamp("t").alias("create_time"))
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        kept = recent_trips(trips).select(F.date_format("create_time", "HH:mm:ss")).collect()
        given = recent_trips(trips, now=dt.datetime(2026, 11, 1, 6, 30)).count()
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    assert sorted(r[0] for r in kept) == ["06:28:30", "06:29:00", "06:30:00"] and given == 3


@pytest.mark.parametrize("payloads", [[], ["{bad", None]])
def test_stores_can_be_read_when_nothing_was_accepted(spark, scratch, payloads):
    _topic(spark, payloads).write.parquet(f"{scratch}/topic")
    sinks = {n: f"{scratch}/{n}" for n in (ingest.TRIP_SINK, ingest.DURATION_SINK, ingest.QUARANTINE_SINK)}
    stream = messages.topic_from_files(spark, f"{scratch}/topic")
    ingest.start_ingest(stream, sinks, f"{scratch}/ckpt", trigger=NOW).awaitTermination()
    counts = [ingest.read_sink(spark, path, name).count() for name, path in sinks.items()]
    assert counts == [0, 0, len(payloads)]


def test_panel_counts_equal_the_store_after_a_retried_batch(spark, scratch, odd_dir):
    topic = spark.read.schema(schemas.TOPIC).parquet(f"{odd_dir}/trip_msg.parquet")
    store, panels = f"{scratch}/store", f"{scratch}/panels"
    write = ingest.batch_writer({ingest.TRIP_SINK: store}, panels_dir=panels)
    write(topic, 0)
    write(topic, 0)
    stored = ingest.read_sink(spark, store, ingest.TRIP_SINK).where("create_time is not null").count()
    counted = live.read_partials(spark, panels, "vendor_counts").agg(F.sum("trip_count")).first()[0]
    assert stored == counted > 0
