"""CSV files, JSON documents, serving tables and the merge by id."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tripline import schemas
from tripline.plans import store_jobs
from tripline.sources import csv_files, documents, serving

# Made-up raw rows with the awkward text a CSV file must carry.
ODD_RAW = [
    ("id1", 1, "2025-01-01 10:00:00", "2025-01-01 10:10:00", 1, -73.98, 40.75, -73.97, 40.76, "N", 600.0),
    ("", None, None, "", None, None, None, None, None, "", None),
    (None, 2, " 2025-01-02 00:00:00 ", "a,b", 2, 1e-05, -0.0, 1e300, 5e-324, " Y ", 2.5),
    ('quote"inside', 3, "2025-01-03T01:02:03", 'line\nbreak', 3, 0.1, 0.2, 0.30000000000000004, -1.5, "é✓", -0.5),
    ("id1", 1, "2025-01-01 10:00:00", "2025-01-01 10:10:00", 1, -73.98, 40.75, -73.97, 40.76, "N", 600.0),
    ("crlf", 4, "n/a", "x\r\ny", 0, float("nan"), float("inf"), -float("inf"), 0.0, "\t", 1.5),
]


def _multiset(rows):
    out = {}
    for r in rows:
        key = json.dumps([repr(v) for v in r])
        out[key] = out.get(key, 0) + 1
    return out


def test_csv_round_trip_keeps_every_value(spark, scratch):
    df = spark.createDataFrame(ODD_RAW, schemas.RAW_TRIPS)
    csv_files.write_csv(df, f"{scratch}/csv")
    back = csv_files.read_csv(spark, f"{scratch}/csv", schemas.RAW_TRIPS)
    assert back.columns == [f.name for f in schemas.RAW_TRIPS.fields]
    assert _multiset(back.collect()) == _multiset(df.collect())


def test_csv_header_mismatch_fails(spark, scratch):
    df = spark.createDataFrame(ODD_RAW[:1], schemas.RAW_TRIPS).withColumnRenamed("vendor_id", "vendor")
    csv_files.write_csv(df, f"{scratch}/renamed")
    with pytest.raises(Exception):
        csv_files.read_csv(spark, f"{scratch}/renamed", schemas.RAW_TRIPS).collect()


def test_trip_documents_shape(spark, scratch):
    rows = [(dt.datetime(2026, 3, 2, 0, 0, 1), "id1", 2, dt.datetime(2025, 1, 1, 7), None, 1,
             "POINT(-73.9 40.7)", None, "N", 455)]
    df = spark.createDataFrame(rows, schemas.TRIP_STORE)
    documents.write_documents(documents.trip_documents(df), f"{scratch}/docs")
    doc = json.loads(documents.read_documents(spark, f"{scratch}/docs").first().document)
    assert doc == {"create_time": "2026-03-02 00:00:01", "id": "id1", "vendor_id": 2,
                   "pickup_datetime": "2025-01-01 07:00:00", "passenger_count": 1,
                   "pickup_location": "POINT(-73.9 40.7)", "store_and_fwd_flag": "N", "trip_duration": 455}
    dur = json.loads(documents.duration_documents(df.withColumn("trip_duration", F.lit(-1))).first().document)
    assert dur == {"create_time": "2026-03-02 00:00:01", "id": "id1", "duration_formatted": "-1:59:59"}


def test_conform_splits_input(spark, odd_dir):
    out = store_jobs.conform_to_serving_schema(spark, odd_dir)
    total = spark.read.parquet(f"{odd_dir}/trip_data_full.parquet").count()
    acc = out.where("accepted").count()
    rej = out.where("NOT accepted AND reject_reason IS NOT NULL AND reject_reason <> ''").count()
    assert acc + rej == total and rej > 0
    assert out.where("accepted AND reject_reason IS NOT NULL").count() == 0


def test_serving_load_appends_and_counts(spark, scratch, sf001):
    trips = spark.read.schema(schemas.TRIP_STORE).parquet(f"{sf001}/trip_data_full.parquet")
    docs = spark.read.schema(schemas.DURATION_STORE).parquet(f"{sf001}/trip_duration_docs.parquet")
    db = "serving_test"
    first = {r.target: r for r in serving.load_serving_tables(spark, trips, docs, f"{scratch}/serving", db).collect()}
    assert first["trip_data_full"].accepted_rows + first["trip_data_full"].rejected_rows == trips.count()
    assert first["trip_duration"].accepted_rows + first["trip_duration"].rejected_rows == docs.count()
    assert first["trip_duration"].rejected_rows > 0
    serving.load_serving_tables(spark, trips, docs, f"{scratch}/serving", db)
    assert spark.table(f"{db}.trip_data_full").count() == 2 * first["trip_data_full"].accepted_rows
    assert spark.table(f"{db}.trip_duration_rejected").where("reject_reason IS NOT NULL").count() == \
        2 * first["trip_duration"].rejected_rows


def test_upsert_keeps_latest_and_is_idempotent(spark, scratch):
    t = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = [(t, "a", 1, None, None, 1, None, None, "N", 10),
            (t + dt.timedelta(seconds=5), "a", 1, None, None, 1, None, None, "N", 20),
            (None, "b", 2, None, None, 1, None, None, "N", 30),
            (t, "b", 2, None, None, 1, None, None, "N", 31),
            (t, "c", 2, None, None, 1, None, None, "N", 40),
            (t, "c", 2, None, None, 1, None, None, "N", 40),
            (None, "d", 2, None, None, 1, None, None, "N", 50),
            (t, None, 2, None, None, 1, None, None, "N", 60)]
    df = spark.createDataFrame(rows, schemas.TRIP_STORE)
    table, loc = "upsert_test", f"{scratch}/by_id"
    first = {r.id: r.trip_duration for r in serving.upsert_trip_store(spark, df, table, loc).collect()}
    assert first == {"a": 20, "b": 31, "c": 40, "d": 50}
    before = sorted(map(tuple, spark.table(table).select(*schemas.TRIP_STORE_COLUMNS).collect()), key=repr)
    again = sorted(map(tuple, serving.upsert_trip_store(spark, df, table, loc).collect()), key=repr)
    assert again == before and len(again) == 4
    part = sorted(map(tuple, serving.upsert_trip_store(spark, df.where("id = 'a'"), table, loc).collect()), key=repr)
    assert part == before
    assert {r.id: r.trip_duration for r in spark.table(table).collect()} == first
    assert "id_bucket" in spark.table(table).columns
    newer = spark.createDataFrame([(t + dt.timedelta(seconds=9), "a", 1, None, None, 1, None, None, "N", 99)],
                                  schemas.TRIP_STORE)
    after = {r.id: r.trip_duration for r in serving.upsert_trip_store(spark, newer, table, loc).collect()}
    assert after == {"a": 99, "b": 31, "c": 40, "d": 50}


def test_upsert_rewrites_only_touched_buckets(spark, scratch, sf001):
    import glob
    import os

    trips = spark.read.schema(schemas.TRIP_STORE).parquet(f"{sf001}/trip_data_full.parquet")
    table, loc = "upsert_buckets_test", f"{scratch}/by_id"
    first = serving.upsert_trip_store(spark, trips, table, loc, buckets=16)
    expected_ids = trips.where("id IS NOT NULL").select("id").distinct().count()
    assert first.count() == expected_ids == first.select("id").distinct().count()
    before = {p: sorted(os.listdir(p)) for p in glob.glob(f"{loc}/id_bucket=*")}
    assert len(before) == 16
    one = trips.where("id IS NOT NULL").limit(1)
    newer = one.withColumn("create_time", F.col("create_time") + F.expr("INTERVAL 1 DAY")) \
               .withColumn("trip_duration", F.lit(123456))
    bucket = newer.select(F.pmod(F.xxhash64("id"), F.lit(16)).alias("b")).first().b
    after_df = serving.upsert_trip_store(spark, newer, table, loc, buckets=16)
    after = {p: sorted(os.listdir(p)) for p in glob.glob(f"{loc}/id_bucket=*")}
    changed = [p for p in before if before[p] != after[p]]
    assert changed == [f"{loc}/id_bucket={bucket}"]
    assert after_df.count() == expected_ids
    new_id = newer.first().id
    assert after_df.where(F.col("id") == new_id).first().trip_duration == 123456


def test_upsert_keeps_the_tables_bucket_count(spark, scratch):
    t = dt.datetime(2026, 3, 2)
    first = spark.createDataFrame([(t, f"id{i}", 1, None, None, 1, None, None, "N", i) for i in range(50)],
                                  schemas.TRIP_STORE)
    table, loc = "upsert_bucket_count_test", f"{scratch}/by_id"
    serving.upsert_trip_store(spark, first, table, loc, buckets=8)
    newer = first.withColumn("create_time", F.lit(t + dt.timedelta(hours=1))).withColumn("trip_duration", F.lit(-1))
    out = serving.upsert_trip_store(spark, newer, table, loc, buckets=64)
    assert out.count() == 50 and out.where("trip_duration = -1").count() == 50
    assert spark.table(table).select("id_bucket").distinct().count() <= 8
