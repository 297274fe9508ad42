"""Charts and map layers: reference SQL in DuckDB and brute-force checks."""

import datetime as dt
import math

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripline import schemas
from tripline.functions.wkt import POINT_PATTERN
from tripline.operators import filters, geo, metrics
from tripline.plans import store_jobs

TABLES = ["trip_data_full", "trip_duration_docs", "trip_data_archive", "map_views", "raw_trips", "trip_msg"]


def _rows(df):
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype(str)
        elif pd.api.types.is_float_dtype(df[c]):
            df[c] = df[c].round(9)
    return sorted(map(tuple, df.astype(object).where(df.notna(), None).values.tolist()), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_histogram_edges(spark):
    df = spark.createDataFrame([(-1,), (0,), (59,), (60,), (180,), (None,)], "trip_duration int")
    got = {r.bucket: r.trip_count for r in metrics.duration_histogram(df).collect()}
    assert got == {-60: 1, 0: 2, 60: 1, 180: 1}


def test_vendor_order_is_part_of_result(spark, sf001):
    rows = store_jobs.trips_per_vendor(spark, sf001).collect()
    keys = [(-r.trip_count, r.vendor_id) for r in rows]
    assert keys == sorted(keys)


def test_recent_bounds_are_inclusive(spark):
    now = dt.datetime(2026, 3, 2, 0, 10, 0)
    rows = [(now - dt.timedelta(seconds=121),), (now - dt.timedelta(seconds=120),), (now,),
            (now + dt.timedelta(seconds=1),), (None,)]
    df = spark.createDataFrame(rows, "create_time timestamp")
    got = filters.recent_trips(df, now=now).collect()
    assert [r.create_time for r in got] == [now - dt.timedelta(seconds=120), now]
    # Default now is the latest arrival, here now + 1 s: the range is [now - 119 s, now + 1 s].
    latest = filters.recent_trips(df).collect()
    assert [r.create_time for r in latest] == [now, now + dt.timedelta(seconds=1)]


def test_recent_filter_reaches_the_scan(spark, sf001):
    plan = store_jobs.recent_trips(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(create_time), GreaterThanOrEqual(create_time" in plan


def _points(pdf, column):
    ext = pdf[column].str.extract(POINT_PATTERN.replace(r"\z", r"\Z").replace("(?i:POINT)", "(?i)POINT").replace("^(?i)", "(?i)^"))
    lon = pd.to_numeric(ext[0], errors="coerce")
    lat = pd.to_numeric(ext[1], errors="coerce")
    ok = lon.between(-180, 180) & lat.between(-90, 90)
    return lon.where(ok), lat.where(ok)


def _tile(lon, lat, p):
    n = 2 ** p
    la = math.radians(min(max(lat, -85.05112878), 85.05112878))
    x = min(max(math.floor((lon + 180) / 360 * n), 0), n - 1)
    y = min(max(math.floor((1 - math.log(math.tan(la) + 1 / math.cos(la)) / math.pi) / 2 * n), 0), n - 1)
    return x, y


def test_cluster_layer_both_branches(spark, sf001):
    trips = spark.read.schema(schemas.TRIP_STORE).parquet(f"{sf001}/trip_data_full.parquet")
    pdf = trips.select("id", "pickup_location").toPandas()
    lon, lat = _points(pdf, "pickup_location")
    west, south, east, north = filters.SAVED_VIEW_BOX
    inside = lon.between(west, east) & lat.between(south, north)
    n_in = int(inside.sum())
    few = geo.cluster_layer(trips, "pickup", max_points=n_in).collect()
    assert len(few) == n_in and all(r.kind == "point" and r.trip_count == 1 for r in few)
    many = geo.cluster_layer(trips, "pickup", max_points=n_in - 1).collect()
    assert {r.kind for r in many} == {"cluster"}
    assert sum(r.trip_count for r in many) == n_in
    expected = {}
    for x, y in zip(lon[inside], lat[inside]):
        expected.setdefault(_tile(x, y, 13), []).append((x, y))
    assert {(r.tile_x, r.tile_y): r.trip_count for r in many} == {k: len(v) for k, v in expected.items()}
    for r in many:
        pts = expected[(r.tile_x, r.tile_y)]
        assert r.lon == pytest.approx(sum(p[0] for p in pts) / len(pts), abs=1e-9)


def test_trip_flows_against_brute_force(spark, sf001):
    trips = spark.read.schema(schemas.TRIP_STORE).parquet(f"{sf001}/trip_data_full.parquet")
    # Snap dropoffs so that destinations repeat, and lower both caps to reach them.
    snapped = trips.withColumn("dropoff_location", F.regexp_replace("dropoff_location", r"(\.\d{2})\d*", "$1"))
    got = geo.trip_flows(snapped, precision=13, max_dests=5, max_sources=3).collect()
    pdf = snapped.select("pickup_location", "dropoff_location").toPandas()
    slon, slat = _points(pdf, "pickup_location")
    dlon, dlat = _points(pdf, "dropoff_location")
    ok = slon.notna() & dlon.notna()
    rows = pd.DataFrame({"slon": slon[ok], "slat": slat[ok], "dlon": dlon[ok], "dlat": dlat[ok]})
    dest = rows.groupby(["dlon", "dlat"]).size().reset_index(name="n")
    dest = dest.sort_values(["n", "dlon", "dlat"], ascending=[False, True, True]).head(5)
    expected = {}
    for d in dest.itertuples():
        sub = rows[(rows.dlon == d.dlon) & (rows.dlat == d.dlat)]
        tiles = {}
        for r in sub.itertuples():
            tiles.setdefault(_tile(r.slon, r.slat, 13), []).append(r.slon)
        ranked = sorted(tiles.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:3]
        for (tx, ty), lons in ranked:
            expected[(d.dlon, d.dlat, tx, ty)] = (len(lons), sum(lons) / len(lons))
    assert {(r.dest_lon, r.dest_lat, r.tile_x, r.tile_y): r.trip_count for r in got} == \
        {k: v[0] for k, v in expected.items()}
    for r in got:
        assert r.src_lon == pytest.approx(expected[(r.dest_lon, r.dest_lat, r.tile_x, r.tile_y)][1], abs=1e-9)


def test_view_layers_against_brute_force(spark, sf001):
    trips = spark.read.schema(schemas.TRIP_STORE).parquet(f"{sf001}/trip_data_full.parquet")
    views = spark.read.schema(schemas.MAP_VIEWS).parquet(f"{sf001}/map_views.parquet")
    pdf = trips.select("id", "pickup_location", "dropoff_location").toPandas()
    vdf = views.toPandas()
    heat = {(r.view_id, r.layer, r.tile_x, r.tile_y): r.trip_count for r in geo.view_heatmaps(trips, views).collect()}
    expected = {}
    for layer in ("pickup", "dropoff"):
        lon, lat = _points(pdf, f"{layer}_location")
        for v in vdf.itertuples():
            p = math.ceil(v.zoom) + 2
            m = lon.between(v.west, v.east) & lat.between(v.south, v.north)
            for x, y in zip(lon[m], lat[m]):
                k = (v.view_id, layer) + _tile(x, y, p)
                expected[k] = expected.get(k, 0) + 1
    assert heat == expected
    clusters = geo.view_clusters(trips, views, max_points=500).collect()
    lon, lat = _points(pdf, "pickup_location")
    for v in vdf.itertuples():
        m = lon.between(v.west, v.east) & lat.between(v.south, v.north)
        mine = [r for r in clusters if r.view_id == v.view_id]
        assert sum(r.trip_count for r in mine) == int(m.sum())
        assert {r.kind for r in mine} <= ({"point"} if m.sum() <= 500 else {"cluster"})


def test_catalog_pattern_union_equals_file_glob(spark, odd_dir):
    from tripline.sources.tables import read_stores_matching, register_tables, union_tables_matching
    register_tables(spark, odd_dir, ["trip_data_full", "trip_data_archive", "trip_duration_docs"])
    by_catalog = union_tables_matching(spark, "trip_data_*", schemas.TRIP_STORE_COLUMNS)
    by_glob = read_stores_matching(spark, odd_dir, "trip_data_*")
    assert by_catalog.columns == by_glob.columns == schemas.TRIP_STORE_COLUMNS
    assert sorted(map(tuple, by_catalog.collect()), key=repr) == sorted(map(tuple, by_glob.collect()), key=repr)


def test_view_join_without_broadcast_gives_the_same_layers(spark, odd_dir, monkeypatch):
    trips = spark.read.schema(schemas.TRIP_STORE).parquet(f"{odd_dir}/trip_data_full.parquet")
    views = spark.read.schema(schemas.MAP_VIEWS).parquet(f"{odd_dir}/map_views.parquet")
    with_broadcast = sorted(map(tuple, geo.view_heatmaps(trips, views).collect()))
    monkeypatch.setattr(geo, "BROADCAST_ROW_LIMIT", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = geo.view_heatmaps(trips, views)
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        rows = sorted(map(tuple, shuffled.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan
    assert rows == with_broadcast
