"""Merging the many small files that a continuous ingest leaves in its stores.

Every micro-batch adds a folder for each arrival day that it touches.  Compaction copies the rows of closed
days into few files, in order of arrival, and then adds one row to the store's manifest.  The row names the
days and batches that are merged and is written as one file, so readers change from the old files to the
merged ones in one step.  If a run stops before, its copy is in no manifest and is never read.

The old files stay, as queries that run meanwhile may still read them, and are no longer opened by new ones.
`replaced_files` lists them for whoever cleans up the store.  One compaction of a store may run at a time,
next to the ingest and its readers.
"""

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.session import time_statistics
from tripline.sources.tables import read_if_there

# Each row covers all that the earlier ones do, and adds its own folder of merged files.
MANIFEST = "number int, merged string, closed_before date, first_batch long, last_batch long"


def read_manifest(spark: SparkSession, path: str) -> list[Row]:
    """One row for each finished compaction of the store, oldest first."""
    return sorted(read_if_there(spark, f"{path}/_compaction/manifest", MANIFEST).collect())


def is_merged(manifest: list[Row]) -> Column:
    """Whether a row of the ingest's own files is also in a merged one."""
    if not manifest:
        return F.lit(False)
    last = manifest[-1]
    merged = (F.col("arrival_date") < F.lit(last.closed_before)) & F.col("batch_id").between(last.first_batch, last.last_batch)
    return F.coalesce(merged, F.lit(False))


def read_parts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row of a store once, with `arrival_date` and, for rows that are not merged, `batch_id`."""
    manifest = read_manifest(spark, path)
    own = spark.read.schema(schema).parquet(path)
    if not manifest:
        return own
    columns = T.StructType([f for f in schema if f.name != "batch_id"] + [T.StructField("merged", T.StringType())])
    merged = spark.read.schema(columns).parquet(f"{path}/_compaction/files").where(F.col("merged").isin([m.merged for m in manifest]))
    return own.where(~is_merged(manifest)).unionByName(merged.drop("merged"), allowMissingColumns=True)


def compact_store(spark: SparkSession, path: str, schema: T.StructType, closed_before: dt.date | None = None) -> bool:
    """Merge the files of the days before `closed_before`, by default the store's latest day; False if there was nothing to do.

    Rows without an arrival time belong to no day and stay where they are.  So do those of the latest batch:
    an ingest that was stopped within it writes it again.
    """
    manifest = read_manifest(spark, path)
    own = spark.read.schema(schema).parquet(path)
    known = own.agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last"), F.max("arrival_date").alias("day")).first()
    if known.day is None:
        return False
    days, firsts, lasts = ([getattr(m, c) for m in manifest] for c in ("closed_before", "first_batch", "last_batch"))
    entry = Row(number=len(manifest) + 1, merged=uuid.uuid4().hex, closed_before=max([closed_before or known.day, *days]),
                first_batch=min([known.first, *firsts]), last_batch=max([known.last - 1, *lasts]))
    todo = own.where(is_merged([entry]) & ~is_merged(manifest))
    if todo.isEmpty():
        return False
    # Files that each hold a stretch of time let a filter on arrival skip most of them.
    ordered = todo.drop("batch_id").withColumn("merged", F.lit(entry.merged)).repartitionByRange("arrival_date", "create_time")
    with time_statistics(spark):
        (ordered.sortWithinPartitions("arrival_date", "create_time").write.mode("append")
         .partitionBy("merged", "arrival_date").parquet(f"{path}/_compaction/files"))
        spark.createDataFrame([entry], MANIFEST).coalesce(1).write.mode("append").parquet(f"{path}/_compaction/manifest")
    return True


def compact_stores(spark: SparkSession, paths: dict[str, str], schema: T.StructType) -> DataFrame:
    """Merge the closed days of several stores, given by name, and return all their rows with the store's name.

    A day is closed if it is earlier than that of the latest arrival in any of them.
    """
    latest = [read_parts(spark, path, schema).agg(F.max("arrival_date")).first()[0] for path in paths.values()]
    closed_before = max((day for day in latest if day), default=None)
    rows = None
    for name, path in paths.items():
        compact_store(spark, path, schema, closed_before)
        store = read_parts(spark, path, schema).drop("batch_id").withColumn("store", F.lit(name))
        rows = store if rows is None else rows.unionByName(store)
    return rows


def replaced_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """(file) for every file of the ingest whose rows have been merged, so that no new reader opens it."""
    own = spark.read.schema(schema).parquet(path)
    return own.where(is_merged(read_manifest(spark, path))).select(F.input_file_name().alias("file")).distinct()
