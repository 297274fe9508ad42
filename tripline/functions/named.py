"""Named SQL functions for the point and duration formatters.

They are SQL functions (`CREATE TEMPORARY FUNCTION ... RETURN`), so a query
that calls them by name still runs as native expressions with no Python
worker in the plan.
"""

from pyspark.sql import SparkSession

POINT_FUNCTION = "parse_location_from_coords"
DURATION_FUNCTION = "format_time_duration"

_POINT_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION {POINT_FUNCTION}(longitude DOUBLE, latitude DOUBLE)
RETURNS STRING
RETURN concat('POINT(', CAST(longitude + 0.0 AS STRING), ' ', CAST(latitude + 0.0 AS STRING), ')')
"""

_DURATION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION {DURATION_FUNCTION}(seconds INT)
RETURNS STRING
RETURN concat(
  CAST(floor(CAST(seconds AS BIGINT) / 3600) AS STRING), ':',
  CAST(floor(pmod(CAST(seconds AS BIGINT), 3600) / 60) AS STRING), ':',
  CAST(pmod(CAST(seconds AS BIGINT), 60) AS STRING))
"""


def register_trip_functions(spark: SparkSession) -> list:
    """Register both formatters for SQL use in this session; return their names."""
    spark.sql(_POINT_SQL)
    spark.sql(_DURATION_SQL)
    return [POINT_FUNCTION, DURATION_FUNCTION]
