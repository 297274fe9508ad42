"""Steps that several operators share: staged tables, lookups by id, connected classes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.session import setting

BROADCAST_IDS = 1_000_000
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, most: int = 1 << 20) -> None:
    """Hand texts to Python in batches of about `most` bytes, unless the session sets its own bound.

    Spark's usual 10,000 rows are a few hundred megabytes when documents are long.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(most))


def written(frame: DataFrame, path: str) -> DataFrame:
    """Cut the lineage: write to the shared folder and read again.

    Nothing needs the shuffle files of the write any more, so Spark removes them as soon as it ends.
    """
    with setting(frame.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def only(frame: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of `frame` whose `column` is in `ids`; these are broadcast if at most a million."""
    return frame.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, column, "left_semi")


def connected_classes(links: DataFrame, out: str) -> DataFrame:
    """(node, class) for every node of `links` (a, b) but the smallest of its component, which is the class.

    Links move to ever smaller neighbours until every component is a star.  The number of
    rounds grows with the logarithm of the longest chain.
    """
    links, number, before = links.select("a", "b").where("a <> b"), 0, None
    while True:
        number += 1
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        ends = F.explode(F.array("a", "b")).alias("end")
        moved = larger.join(least, "a").select(ends, "m").where("end <> m").distinct()
        links = written(moved.select(F.col("end").alias("a"), F.col("m").alias("b")), f"{out}/{number}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.withColumnsRenamed({"a": "node", "b": "class"})
        before = now
