"""The typed serving stores: creating, loading with validation, and merging by id."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripline import schemas
from tripline.functions.durations import clock_seconds
from tripline.operators.transforms import conform_to_serving_schema

_DDL = {
    "trip_data_full": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.TRIP_STORE.fields),
    "trip_duration": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.DURATION_STORE.fields),
}


def create_serving_tables(spark: SparkSession, location: str, database: str = "serving") -> None:
    """Create the database and both typed targets unless they exist.

    `IF NOT EXISTS` is the only tolerated condition: an existing target keeps
    its rows, and any other failure propagates.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, cols in _DDL.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING parquet "
                  f"LOCATION '{location}/{name}'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name}_rejected ({cols}, reject_reason string) "
                  f"USING parquet LOCATION '{location}/{name}_rejected'")


def classify_durations(docs: DataFrame) -> DataFrame:
    """Duration rows with the reason the time-of-day mapping refuses them (NULL if accepted)."""
    text = F.col("duration_formatted")
    reason = F.when(text.isNotNull() & clock_seconds(text).isNull(),
                    F.lit("duration_formatted is not a time of day below 24 hours"))
    return docs.select("create_time", "id", "duration_formatted", reason.alias("reject_reason"))


def _load(classified: DataFrame, table: str, columns) -> tuple[int, int]:
    """Append the accepted rows to a table and the others to its table of rejected ones; returns how many each were.

    Both are counted while the accepted rows are written, so the input is neither cached nor counted apart.
    """
    seen, ok = Observation(), F.col("reject_reason").isNull()
    counted = classified.observe(seen, F.count_if(ok).alias("accepted"), F.count_if(~ok).alias("rejected"))
    counted.where(ok).select(*columns).write.insertInto(table)
    if seen.get["rejected"]:
        classified.where(~ok).select(*columns, "reject_reason").write.insertInto(f"{table}_rejected")
    return seen.get["accepted"], seen.get["rejected"]


def load_serving_tables(spark: SparkSession, trips: DataFrame, durations: DataFrame, location: str,
                        database: str = "serving") -> DataFrame:
    """Create the targets if absent, append accepted rows, set rejected rows aside.

    Returns one row per target with this run's accepted and rejected counts.
    """
    create_serving_tables(spark, location, database)
    trip_rows = conform_to_serving_schema(trips).drop("accepted")
    rows = [("trip_data_full", *_load(trip_rows, f"{database}.trip_data_full", schemas.TRIP_STORE_COLUMNS)),
            ("trip_duration", *_load(classify_durations(durations), f"{database}.trip_duration", [f.name for f in schemas.DURATION_STORE.fields]))]
    return spark.createDataFrame(rows, "target string, accepted_rows bigint, rejected_rows bigint")


def _latest_per_id(rows: DataFrame) -> DataFrame:
    """One row per id: the latest create_time (NULL earliest), ties broken by the row itself.

    `max` over a struct is deterministic, so merging the same input twice picks
    the same row.  It is a grouped aggregate with a partial step before the
    shuffle, so an id repeated many times is reduced inside each task first.
    """
    order = F.coalesce(F.unix_micros("create_time"), F.lit(-(2 ** 63)))
    best = F.max(F.struct(order.alias("k"), F.struct(*schemas.TRIP_STORE_COLUMNS).alias("row")))
    return (rows.where(F.col("id").isNotNull()).groupBy("id").agg(best.alias("_best"))
            .select("_best.row.*"))


def _overwrite_partitions(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace only the partitions present in `df` (dynamic partition overwrite).

    `insertInto` takes the mode from the session, so it is set for this
    write and restored afterwards.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)


_BUCKETS_PROPERTY = "id_hash_buckets"


def _table_buckets(spark: SparkSession, table: str) -> int:
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return int(props[_BUCKETS_PROPERTY])


# Number of id-hash buckets of the merge target.  A merge rewrites only the
# buckets its incoming rows fall into.
ID_BUCKETS = 256


def upsert_trip_store(spark: SparkSession, updates: DataFrame, table: str, location: str,
                      buckets: int = ID_BUCKETS) -> DataFrame:
    """Merge trip documents into `table` keyed by id, keeping each trip's latest version.

    New ids are inserted and older versions replaced; rerunning with the same
    input, or any part of it, leaves the table unchanged.  The table is
    partitioned by a hash bucket of the id, and a merge reads and rewrites
    only the buckets that the incoming rows touch (their bucket numbers are
    at most `buckets` values, collected to pick the partitions).  The merged
    rows are checkpointed to the shared checkpoint folder before they replace
    those partitions, so the write never reads the files it overwrites.
    """
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.TRIP_STORE.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}, id_bucket int) USING parquet "
              f"PARTITIONED BY (id_bucket) LOCATION '{location}' "
              f"TBLPROPERTIES ('{_BUCKETS_PROPERTY}' = '{int(buckets)}')")
    # The table's own bucket count wins: hashing with another count would put
    # an id in a second bucket and keep two versions of it.
    buckets = _table_buckets(spark, table)
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
    incoming = updates.where(F.col("id").isNotNull()).select(*schemas.TRIP_STORE_COLUMNS)
    touched = [r[0] for r in incoming.select(bucket.alias("b")).distinct().collect()]
    if touched:
        current = spark.table(table).where(F.col("id_bucket").isin(touched)).select(*schemas.TRIP_STORE_COLUMNS)
        merged = _latest_per_id(current.unionByName(incoming)).withColumn("id_bucket", bucket)
        merged = merged.checkpoint(eager=True)
        # Rebalance by bucket: AQE sizes the write tasks from the data, splitting
        # a large bucket over many tasks and packing small buckets together.
        _overwrite_partitions(spark, merged.hint("rebalance", "id_bucket"), table)
        spark.catalog.refreshTable(table)
    return spark.table(table).select(*schemas.TRIP_STORE_COLUMNS)


def _load_counts_sql() -> str:
    from tripline.operators.transforms import CONFORM_TO_SERVING_SCHEMA_SQL

    clock = ("regexp_full_match(duration_formatted, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') "
             "AND TRY_CAST(split_part(duration_formatted, ':', 1) AS INTEGER) <= 23 "
             "AND TRY_CAST(split_part(duration_formatted, ':', 2) AS INTEGER) <= 59 "
             "AND TRY_CAST(split_part(duration_formatted, ':', 3) AS INTEGER) <= 59")
    return f"""
SELECT 'trip_data_full' AS target, count(*) FILTER (WHERE accepted) AS accepted_rows,
       count(*) FILTER (WHERE NOT accepted) AS rejected_rows
FROM ({CONFORM_TO_SERVING_SCHEMA_SQL})
UNION ALL
SELECT 'trip_duration', count(*) FILTER (WHERE duration_formatted IS NULL OR {clock}),
       count(*) FILTER (WHERE duration_formatted IS NOT NULL AND NOT ({clock}))
FROM trip_duration_docs
"""


# Reference SQL of one load's counts over tables trip_data_full and trip_duration_docs.
LOAD_SERVING_TABLES_SQL = _load_counts_sql()
