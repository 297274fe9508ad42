"""Streams over staged files: stream equals batch, restarts add nothing, windows are exact."""

import pytest
from pyspark.sql import functions as F

from tripline import schemas
from tripline.functions.tiles import tile_x, tile_y
from tripline.operators import geo, metrics
from tripline.sources import messages
from tripline.streaming import ingest, live

NOW = {"availableNow": True}


def _stage(df, path, files=3):
    df.repartition(files).write.mode("overwrite").parquet(path)


def _rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_live_windows_match_sliding_windows(spark, scratch, odd_dir):
    store = spark.read.schema(schemas.TRIP_STORE).parquet(f"{odd_dir}/trip_data_full.parquet")
    _stage(store, f"{scratch}/store")
    stream = spark.readStream.schema(schemas.TRIP_STORE).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/store")
    panels = ["duration_histogram", "passenger_distribution", "vendor_counts", "pickup_heatmap"]
    live.start_live_panels(stream, f"{scratch}/panes", f"{scratch}/ckpt", panels=panels, trigger=NOW).awaitTermination()

    # Brute force: Spark's own sliding windows copy every row into its 60 windows.
    w = F.window("create_time", "120 seconds", "2 seconds")
    base = store.where(F.col("create_time").isNotNull())
    hist = live.rollup_windows(live.read_partials(spark, f"{scratch}/panes", "duration_histogram"))
    expected = (base.where(F.col("trip_duration").isNotNull())
                .groupBy(w.start.alias("window_start"), (F.floor(F.col("trip_duration") / 60) * 60).cast("long").alias("bucket"))
                .count())
    assert _rows(hist, ["window_start", "bucket", "trip_count"]) == _rows(expected, ["window_start", "bucket", "count"])
    assert hist.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 120 SECONDS")).count() == 0

    share = live.live_passenger_distribution(
        live.rollup_windows(live.read_partials(spark, f"{scratch}/panes", "passenger_distribution")))
    sums = share.groupBy("window_start").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)
    vendors = live.rollup_windows(live.read_partials(spark, f"{scratch}/panes", "vendor_counts"))
    expected_v = base.where(F.col("vendor_id").isNotNull()).groupBy(w.start.alias("ws"), "vendor_id").count()
    assert _rows(vendors, ["window_start", "vendor_id", "trip_count"]) == _rows(expected_v, ["ws", "vendor_id", "count"])
    heat = live.rollup_windows(live.read_partials(spark, f"{scratch}/panes", "pickup_heatmap"))
    pts = geo.with_point(base, "pickup").where(F.col("lon").isNotNull())
    expected_h = pts.groupBy(w.start.alias("ws"), tile_x(F.col("lon"), 13).alias("x"),
                             tile_y(F.col("lat"), 13).alias("y")).count()
    assert _rows(heat, ["window_start", "tile_x", "tile_y", "trip_count"]) == _rows(expected_h, ["ws", "x", "y", "count"])


@pytest.mark.parametrize("block_rows", [live.BLOCK_ROWS, 3])
def test_panes_are_shuffled_once_and_before_they_are_copied_into_windows(spark, scratch, monkeypatch, block_rows):
    monkeypatch.setattr(live, "BLOCK_ROWS", block_rows)
    # Panes around 1970, some of them before it.
    panes = spark.range(-70, 130, 7).selectExpr("timestamp_micros(id * 2000000) as pane_start", "id % 3 as vendor_id", "id + 71 as trip_count")
    windows = live.rollup_windows(panes)
    expected = panes.groupBy(F.window("pane_start", "120 seconds", "2 seconds").start.alias("start"), "vendor_id").agg(F.sum("trip_count").alias("n"))
    assert _rows(windows, ["window_start", "vendor_id", "trip_count"]) == _rows(expected, ["start", "vendor_id", "n"])
    if block_rows > 3:
        plan = live.live_passenger_distribution(windows.withColumnRenamed("vendor_id", "passenger_count"))._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1


def test_points_of_many_windows_stay_where_their_panes_are(spark):
    west, south, east, north = live.SAVED_VIEW_BOX
    panes = spark.range(40).selectExpr("timestamp_micros(id * 8000000) as pane_start", "string(id) as id", "1 + id % 2 as trip_count").withColumns(
        {"lon": F.lit((west + east) / 2), "lat": F.lit((south + north) / 2)})
    windows = live.rollup_windows(panes)
    columns = ["window_start", "kind", "id", "tile_x", "trip_count"]
    for most in (10, 1_000):
        many, few = (live.live_points(windows, most, few_windows=w) for w in (False, True))
        assert _rows(many, columns) == _rows(few, columns)
        # Points and clusters shuffle the panes, and nothing after that.
        assert many._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2


def test_stream_hourly_average_equals_batch(spark, scratch, odd_dir):
    store = spark.read.schema(schemas.TRIP_STORE).parquet(f"{odd_dir}/trip_data_full.parquet")
    # Pickups arrive out of order across the staged files.
    _stage(store, f"{scratch}/store", files=4)
    stream = spark.readStream.schema(schemas.TRIP_STORE).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/store")
    live.start_hourly_avg_duration(stream, f"{scratch}/out", f"{scratch}/ckpt", trigger=NOW).awaitTermination()
    got = live.read_hourly_avg_duration(spark, f"{scratch}/out")
    expected = metrics.hourly_avg_duration(store)
    cols = ["pickup_hour", "trip_count"]
    assert _rows(got, cols) == _rows(expected, cols)
    a = {r.pickup_hour: r.avg_duration for r in got.collect()}
    for r in expected.collect():
        assert (a[r.pickup_hour] is None and r.avg_duration is None) or a[r.pickup_hour] == pytest.approx(r.avg_duration)


def test_hourly_average_is_read_from_its_last_snapshot(spark, scratch, odd_dir):
    store = spark.read.schema(schemas.TRIP_STORE).parquet(f"{odd_dir}/trip_data_full.parquet")
    _stage(store, f"{scratch}/store", files=5)
    stream = spark.readStream.schema(schemas.TRIP_STORE).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/store")
    live.start_hourly_avg_duration(stream, f"{scratch}/out", f"{scratch}/ckpt", trigger=NOW, snapshot_every=2).awaitTermination()
    got = live.read_hourly_avg_duration(spark, f"{scratch}/out")
    assert _rows(got, ["pickup_hour", "avg_duration", "trip_count"]) == _rows(metrics.hourly_avg_duration(store), ["pickup_hour", "avg_duration", "trip_count"])
    snapshots = spark.read.parquet(f"{scratch}/out/snapshots")
    assert {r.batch_id for r in snapshots.select("batch_id").distinct().collect()} == {1, 3}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "(batch_id" in plan.split("PartitionFilters: [")[1]


def test_continuous_ingest_picks_up_new_files_across_a_restart(spark, scratch, odd_dir):
    topic = spark.read.schema(schemas.TOPIC).parquet(f"{odd_dir}/trip_msg.parquet")
    parts = topic.randomSplit([1.0, 1.0, 1.0], seed=7)
    sinks = {ingest.TRIP_SINK: f"{scratch}/trips", ingest.QUARANTINE_SINK: f"{scratch}/quarantine"}
    src = f"{scratch}/topic"
    parts[0].write.parquet(f"{src}/part=0")

    def start():
        stream = spark.readStream.schema(schemas.TOPIC).parquet(f"{src}/*")
        return ingest.start_ingest(stream, sinks, f"{scratch}/ckpt", trigger={"processingTime": "1 second"})

    def stored():
        return ingest.read_sink(spark, sinks[ingest.TRIP_SINK], ingest.TRIP_SINK).count()

    q = start()
    q.processAllAvailable()
    expected = messages.decode_messages(parts[0]).count()
    assert stored() == expected
    parts[1].write.parquet(f"{src}/part=1")
    q.processAllAvailable()
    expected += messages.decode_messages(parts[1]).count()
    assert stored() == expected
    q.stop()
    parts[2].write.parquet(f"{src}/part=2")
    q = start()
    q.processAllAvailable()
    q.stop()
    assert stored() == messages.decode_messages(topic).count()
    quarantined = ingest.read_sink(spark, sinks[ingest.QUARANTINE_SINK], ingest.QUARANTINE_SINK).count()
    assert stored() + quarantined == topic.count()


def test_live_flows_match_sliding_windows(spark, scratch, odd_dir):
    from pyspark.sql import Window

    store = spark.read.schema(schemas.TRIP_STORE).parquet(f"{odd_dir}/trip_data_full.parquet")
    _stage(store, f"{scratch}/store")
    stream = spark.readStream.schema(schemas.TRIP_STORE).parquet(f"{scratch}/store")
    live.start_live_panels(stream, f"{scratch}/panes", f"{scratch}/ckpt", panels=["trip_flows"],
                           trigger=NOW).awaitTermination()
    got = live.live_trip_flows(live.rollup_windows(live.read_partials(spark, f"{scratch}/panes", "trip_flows")),
                               max_dests=5, max_sources=3)

    # Brute force: sliding windows over the rows, then explicit top-k by joins.
    pts = geo.with_point(geo.with_point(store.where(F.col("create_time").isNotNull()), "pickup", "slon", "slat"),
                         "dropoff", "dest_lon", "dest_lat").where(F.col("slon").isNotNull() & F.col("dest_lon").isNotNull())
    w = F.window("create_time", "120 seconds", "2 seconds")
    pairs = (pts.groupBy(w.start.alias("ws"), "dest_lon", "dest_lat", tile_x(F.col("slon"), 13).alias("tx"),
                         tile_y(F.col("slat"), 13).alias("ty"))
             .agg(F.count(F.lit(1)).alias("n"), F.avg("slon").alias("ax")))
    dest_n = pairs.groupBy("ws", "dest_lon", "dest_lat").agg(F.sum("n").alias("dn"))
    top = dest_n.withColumn("r", F.rank().over(Window.partitionBy("ws").orderBy(F.desc("dn"), "dest_lon", "dest_lat")))
    kept = pairs.join(top.where("r <= 5"), ["ws", "dest_lon", "dest_lat"])
    kept = kept.withColumn("r2", F.rank().over(Window.partitionBy("ws", "dest_lon", "dest_lat")
                                               .orderBy(F.desc("n"), "tx", "ty"))).where("r2 <= 3")
    expected = {(r.ws, r.dest_lon, r.dest_lat, r.tx, r.ty): (r.n, r.ax) for r in kept.collect()}
    actual = {(r.window_start, r.dest_lon, r.dest_lat, r.tile_x, r.tile_y): (r.trip_count, r.src_lon)
              for r in got.collect()}
    assert actual.keys() == expected.keys()
    assert all(actual[k][0] == expected[k][0] and abs(actual[k][1] - expected[k][1]) < 1e-9 for k in actual)
