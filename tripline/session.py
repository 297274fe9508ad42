"""Session settings and the shared folder that jobs write to.

Jobs never use a machine-local temporary folder.  Output, checkpoints and
staged tables go under the cluster's shared checkpoint folder, read from the
session setting `spark.checkpoint.dir`.  Only when that is unset (a laptop or
a test) does `shared_dir` choose one under the warehouse folder.
"""

import time
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Times in the stores have no zone and mean UTC; text is read and written in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Change a session setting for the length of a `with` block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def time_statistics(spark: SparkSession):
    """Within this block, written timestamps carry their range, so that filters on them skip row groups."""
    return setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        d = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/tripline/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
