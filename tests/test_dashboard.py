"""The dashboard's panels: each equals its operator over the same trips, also from the ingest's store and live."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripline import schemas
from tripline.operators import filters, geo, metrics, panels
from tripline.plans import dashboard
from tripline.sources.tables import read_stores_matching, read_trip_store
from tripline.streaming import live

NOW = {"availableNow": True}


def panel(rows, name, *columns):
    return {tuple(r[c] for c in columns): (r.trip_count, r.share) for r in rows if r.panel == name}


def rounded(rows):
    """Rows that can be compared: mean positions may differ in their last digits."""
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


def test_dashboard_panels_match_operators(spark, odd_dir):
    out = dashboard.dashboard_refresh(spark, odd_dir)
    assert out.columns == list(panels.COLUMNS)
    rows = out.collect()
    assert {r.panel for r in rows} == {
        "duration_histogram", "pickup_heatmap", "dropoff_heatmap", "passenger_distribution", "vendor_counts",
        "trip_map_pickup_points", "trip_map_dropoff_points", "trip_map_flows"}
    recent = filters.recent_trips(read_stores_matching(spark, odd_dir))
    assert panel(rows, "duration_histogram", "value") == {(r.bucket,): (r.trip_count, None) for r in metrics.duration_histogram(recent).collect()}
    shares = {(r.passenger_count,): (r.trip_count, r.share) for r in metrics.passenger_distribution(recent).collect()}
    assert panel(rows, "passenger_distribution", "value") == shares
    heat = {(r.tile_x, r.tile_y): (r.trip_count, None) for r in geo.heatmap(recent, "pickup", 15).collect()}
    assert panel(rows, "pickup_heatmap", "tile_x", "tile_y") == heat
    points = sum(r.trip_count for r in rows if r.panel == "trip_map_pickup_points")
    assert points == geo.cluster_layer(recent, "pickup", precision=14).count()


def test_trip_map_refresh_uses_fifteen_minutes(spark, odd_dir):
    out = dashboard.trip_map_refresh(spark, odd_dir)
    recent = filters.recent_trips(read_stores_matching(spark, odd_dir), span=filters.MAP_SPAN)
    flows = geo.trip_flows(recent, 13)
    got = out.where(F.col("panel") == "flows")
    assert got.count() == flows.count()
    assert got.agg(F.sum("trip_count")).first()[0] == flows.agg(F.sum("trip_count")).first()[0]


@pytest.fixture(scope="module")
def panes(spark, odd_dir, tmp_path_factory):
    """Live counts of the odd store, written in three batches."""
    base = str(tmp_path_factory.mktemp("live"))
    read_trip_store(spark, odd_dir).repartition(3).write.parquet(f"{base}/store")
    stream = spark.readStream.schema(schemas.TRIP_STORE).option("maxFilesPerTrigger", "1").parquet(f"{base}/store")
    live.start_live_panels(stream, f"{base}/panes", f"{base}/ckpt", trigger=NOW).awaitTermination()
    return f"{base}/panes"


@pytest.mark.parametrize("back", [None, 0, 95, 1_000_000])
def test_window_panels_equal_the_dashboard_over_the_windows_trips(spark, odd_dir, panes, back):
    trips = read_trip_store(spark, odd_dir)
    latest = dt.datetime.fromtimestamp(filters.latest_arrival(trips) / 1e6, dt.timezone.utc)
    now = latest - dt.timedelta(seconds=back or 0)
    second = int(now.timestamp()) // 2 * 2
    inside = F.unix_seconds("create_time").between(second - 118, second + 1)
    expected = panels.dashboard_panels(trips.where(inside)).collect()
    rows = live.window_panels(spark, panes, None if back is None else now).collect()
    assert bool(expected) == (back != 1_000_000)
    assert rounded(r[2:] for r in rows) == rounded(expected)
    assert all((r.window_end - r.window_start).seconds == 120 for r in rows)


def test_windows_start_as_late_as_they_must(spark):
    for now, start in (("00:09:59", "00:08:00"), ("00:10:00", "00:08:02")):
        found = live.current_window(spark, "", dt.datetime.fromisoformat(f"2026-03-02 {now}"))
        assert dt.datetime.fromtimestamp(found / 1e6, dt.timezone.utc).strftime("%H:%M:%S") == start


def test_one_window_reads_its_hours_only(spark, panes):
    plan = live.window_panels(spark, panes)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(arrival_hour") >= 8 and "PartitionFilters: []" not in plan


def test_all_windows_hold_the_current_one(spark, panes):
    current = live.window_panels(spark, panes)
    start = current.first().window_start
    every = live.all_window_panels(spark, panes)
    assert rounded(every.where(F.col("window_start") == F.lit(start)).collect()) == rounded(current.collect())


def test_before_the_first_batch_there_are_no_panels(spark, scratch):
    assert live.window_panels(spark, f"{scratch}/panes").count() == 0
