"""Stores on shared storage: reading one by name or every store matching a pattern."""

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Path for streaming a table from files.

    The file stream source watches directories or globs, not a single file,
    so the glob covers both a one-file table and a folder of part files.
    """
    return table_path(data_dir, name) + "*"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table; with a schema, columns are matched by name."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_trip_store(spark: SparkSession, data_dir: str, name: str = "trip_data_full") -> DataFrame:
    return read_table(spark, data_dir, name, schemas.TRIP_STORE)


def read_stores_matching(spark: SparkSession, data_dir: str, pattern: str = "trip_data_*") -> DataFrame:
    """Every store whose name matches `pattern`, read as one table.

    The file system glob finds the stores, so a new `trip_data_2026` store is
    picked up without code changes.  The explicit trip-store schema matches
    columns by name; a column a store lacks reads as NULL.  It is one scan, so
    filters and column pruning still reach every file.
    """
    glob = f"{data_dir.rstrip('/')}/{pattern}.parquet"
    return spark.read.schema(schemas.TRIP_STORE).parquet(glob)


def read_if_there(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet folder, or no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def register_tables(spark: SparkSession, data_dir: str, names) -> None:
    """Make tables addressable by name in SQL and `spark.table`."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def union_tables_matching(spark: SparkSession, pattern: str, columns=None) -> DataFrame:
    """Union of every catalog table or view whose name matches `pattern`, by column name."""
    found = sorted(t.name for t in spark.catalog.listTables(pattern=pattern))
    if not found:
        raise ValueError(f"no table matches {pattern!r}")
    frames = [spark.table(n) for n in found]
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    if columns is not None:
        out = out.select(*[F.col(c) if c in out.columns else F.lit(None).alias(c) for c in columns])
    return out
