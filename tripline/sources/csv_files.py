"""Header CSV files of trips that round-trip every value exactly.

Spark's CSV defaults lose information: the writer trims leading white space,
quotes are escaped with a backslash, and multi-line text is split on read.
These options keep NULL apart from empty text (an unquoted empty field is
NULL, `""` is empty text), keep spaces, commas, quotes, line breaks and
Unicode, and write doubles in a form that parses back to the same bits.
"""

from pyspark.sql import DataFrame, SparkSession

from tripline.functions.times import DATETIME_FORMAT

# On read, the CSV parser substitutes `nullValue` for an unquoted empty field
# and `emptyValue` for a quoted one, and then turns any value equal to
# `nullValue` into NULL.  Reading with this marker as `nullValue` therefore
# gives NULL for `,,` and empty text for `,"",`.  It is one NUL character,
# which trip text does not contain.
_UNQUOTED_EMPTY = "\u0000"

_COMMON = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampFormat": DATETIME_FORMAT,
    "timestampNTZFormat": DATETIME_FORMAT,
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write header CSV part files (no index column, no single-file funnel).

    An existing `path` is an error unless the caller passes another `mode`.
    """
    (df.write.mode(mode).options(**_COMMON)
     .option("emptyValue", '""').option("quoteAll", "false").csv(path))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read header CSV files with an explicit schema, checking the header names.

    `enforceSchema=false` makes Spark compare each file's header with the
    schema's names, so a missing, renamed or reordered column fails the read
    instead of shifting values into the wrong column.  Malformed rows fail too.
    """
    return (spark.read.schema(schema).options(**_COMMON)
            .option("nullValue", _UNQUOTED_EMPTY).option("emptyValue", "").option("enforceSchema", "false")
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
