"""Map layers: heatmap cells, point clusters and pickup-to-dropoff flows.

Points come from the stored WKT text; invalid points are skipped.  Cells are
Web Mercator tiles (`tripline.functions.tiles`).  Every layer is a grouped
count, and the only joins are against inputs with a proven size bound: the
top destinations (at most `max_dests` rows) and the saved views, whose
expansion into grid cells is counted before it is broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.tiles import precision_for_zoom, tile_x, tile_y
from tripline.functions.wkt import POINT_PATTERN
from tripline.operators.filters import SAVED_VIEW_BOX, in_box
from tripline.operators.metrics import recent_sql

# Rows above which a join side is not broadcast.
BROADCAST_ROW_LIMIT = 200_000
# Size of the grid cells, in degrees, used to match points with view boxes.
VIEW_GRID_DEGREES = 1.0


def with_point(trips: DataFrame, which: str, lon: str = "lon", lat: str = "lat",
               column: str = None, pattern: str = POINT_PATTERN) -> DataFrame:
    """Add the coordinates of the pickup or dropoff point; NULL when not valid.

    The point text is matched once per row: the two extracted numbers come
    out of a one-element generator, so a later filter on them is evaluated on
    plain columns instead of being pushed into the scan as a second copy of
    the regular expressions.
    """
    text = F.col(column or f"{which}_location")
    raw = trips.select("*", F.inline(F.array(F.struct(
        F.regexp_extract(text, pattern, 1).try_cast("double").alias("_raw_lon"),
        F.regexp_extract(text, pattern, 2).try_cast("double").alias("_raw_lat")))))
    ok = F.col("_raw_lon").between(-180.0, 180.0) & F.col("_raw_lat").between(-90.0, 90.0)
    return (raw.withColumn(lon, F.when(ok, F.col("_raw_lon"))).withColumn(lat, F.when(ok, F.col("_raw_lat")))
            .drop("_raw_lon", "_raw_lat"))


def heatmap(trips: DataFrame, which: str = "pickup", precision: int = 13) -> DataFrame:
    """Trips per map tile of the pickup or dropoff point; invalid points skipped."""
    pts = with_point(trips.select(f"{which}_location"), which).where(F.col("lon").isNotNull())
    return (pts.groupBy(tile_x(F.col("lon"), precision).alias("tile_x"),
                        tile_y(F.col("lat"), precision).alias("tile_y"))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def _points_out(pts: DataFrame, keys=()) -> DataFrame:
    return pts.select(*keys, F.lit("point").alias("kind"), "id", F.lit(None).cast("int").alias("tile_x"),
                      F.lit(None).cast("int").alias("tile_y"), "lon", "lat",
                      F.lit(1).cast("long").alias("trip_count"))


def _clusters_out(pts: DataFrame, precision, keys=()) -> DataFrame:
    grouped = pts.groupBy(*keys, tile_x(F.col("lon"), precision).alias("tile_x"),
                          tile_y(F.col("lat"), precision).alias("tile_y"))
    out = grouped.agg(F.avg("lon").alias("lon"), F.avg("lat").alias("lat"),
                      F.count(F.lit(1)).alias("trip_count"))
    return out.select(*keys, F.lit("cluster").alias("kind"), F.lit(None).cast("string").alias("id"),
                      "tile_x", "tile_y", "lon", "lat", "trip_count")


def cluster_layer(trips: DataFrame, which: str = "pickup", box=SAVED_VIEW_BOX, precision: int = 13,
                  max_points: int = 10_000) -> DataFrame:
    """Points in the view: each one when at most `max_points` match, else tile clusters.

    The branch is picked with `limit(max_points + 1).count()`, which stops
    reading as soon as the limit is passed.  Clusters sit at the mean
    position of their points.
    """
    pts = with_point(trips.select("id", f"{which}_location"), which)
    pts = pts.where(in_box(F.col("lon"), F.col("lat"), box))
    if pts.limit(max_points + 1).count() <= max_points:
        return _points_out(pts)
    return _clusters_out(pts, precision)


def cell_flows(trips: DataFrame, precision: int = 13, dest_precision: int = 13) -> DataFrame:
    """Trips per (pickup tile, dropoff tile) pair: the full origin-destination matrix."""
    src = with_point(trips.select("pickup_location", "dropoff_location"), "pickup", "slon", "slat")
    both = with_point(src, "dropoff", "dlon", "dlat").where(F.col("slon").isNotNull() & F.col("dlon").isNotNull())
    return (both.groupBy(tile_x(F.col("slon"), precision).alias("src_x"), tile_y(F.col("slat"), precision).alias("src_y"),
                         tile_x(F.col("dlon"), dest_precision).alias("dest_x"),
                         tile_y(F.col("dlat"), dest_precision).alias("dest_y"))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def trip_flows(trips: DataFrame, precision: int = 13, max_dests: int = 100, max_sources: int = 500) -> DataFrame:
    """Flow lines: the busiest exact destinations and, per destination, its busiest pickup tiles.

    1. Count trips per exact dropoff point and keep the `max_dests` busiest
       (ties by lon, then lat) with a distributed top-k.
    2. Broadcast that bounded list and semi-join it to the trips.
    3. Count per (destination, pickup tile) with the mean pickup position;
       the partial aggregate absorbs a hub destination holding many trips.
    4. Keep the `max_sources` busiest tiles per destination (ties by tile).
       Spark applies the rank limit inside each map task before the shuffle,
       so no task ever holds all tiles of a destination at once.
    """
    src = with_point(trips.select("pickup_location", "dropoff_location"), "pickup", "slon", "slat")
    both = (with_point(src, "dropoff", "dest_lon", "dest_lat")
            .where(F.col("slon").isNotNull() & F.col("dest_lon").isNotNull())
            .select("slon", "slat", "dest_lon", "dest_lat"))
    dests = (both.groupBy("dest_lon", "dest_lat").agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.desc("n"), "dest_lon", "dest_lat").limit(max_dests).select("dest_lon", "dest_lat"))
    if max_dests <= BROADCAST_ROW_LIMIT:
        dests = F.broadcast(dests)
    kept = both.join(dests, ["dest_lon", "dest_lat"], "left_semi")
    pairs = (kept.groupBy("dest_lon", "dest_lat", tile_x(F.col("slon"), precision).alias("tile_x"),
                          tile_y(F.col("slat"), precision).alias("tile_y"))
             .agg(F.avg("slon").alias("src_lon"), F.avg("slat").alias("src_lat"),
                  F.count(F.lit(1)).alias("trip_count")))
    rank = F.row_number().over(Window.partitionBy("dest_lon", "dest_lat")
                               .orderBy(F.desc("trip_count"), "tile_x", "tile_y"))
    return (pairs.withColumn("_rank", rank).where(F.col("_rank") <= max_sources)
            .select("dest_lon", "dest_lat", "tile_x", "tile_y", "src_lon", "src_lat", "trip_count"))


def _view_cells(views: DataFrame, grid: float) -> DataFrame:
    """Each view once per grid cell its box overlaps."""
    return (views
            .withColumn("cx", F.explode(F.sequence(F.floor(F.col("west") / grid), F.floor(F.col("east") / grid))))
            .withColumn("cy", F.explode(F.sequence(F.floor(F.col("south") / grid), F.floor(F.col("north") / grid)))))


def points_in_views(points: DataFrame, views: DataFrame, grid: float = VIEW_GRID_DEGREES) -> DataFrame:
    """Pair each point (columns lon, lat) with every view whose box holds it, edges included.

    A box test is a range join.  Both sides are cut into grid cells so that it
    becomes an equi-join on the cell followed by the exact box test; a point
    lies in one cell, so each (point, view) pair appears once.  The view side
    is broadcast only when its cell count is under BROADCAST_ROW_LIMIT;
    otherwise it is a shuffled join, which AQE splits if one cell is hot.
    """
    cells = _view_cells(views.select("view_id", "west", "south", "east", "north", "zoom"), grid)
    if cells.count() <= BROADCAST_ROW_LIMIT:
        cells = F.broadcast(cells)
    pts = (points.withColumn("cx", F.floor(F.col("lon") / grid))
           .withColumn("cy", F.floor(F.col("lat") / grid)))
    joined = pts.join(cells, ["cx", "cy"])
    inside = F.col("lon").between(F.col("west"), F.col("east")) & F.col("lat").between(F.col("south"), F.col("north"))
    return joined.where(inside).drop("cx", "cy")


def view_heatmaps(trips: DataFrame, views: DataFrame) -> DataFrame:
    """Pickup and dropoff counts per tile inside each view, at precision ceil(zoom) + 2."""
    # One scan: each trip yields its pickup and its dropoff point as two rows.
    both = trips.select(F.inline(F.array(
        F.struct(F.lit("pickup").alias("layer"), F.col("pickup_location").alias("location")),
        F.struct(F.lit("dropoff").alias("layer"), F.col("dropoff_location").alias("location")))))
    pts = with_point(both, "", column="location").where(F.col("lon").isNotNull()).select("layer", "lon", "lat")
    matched = points_in_views(pts, views)
    p = precision_for_zoom(F.col("zoom"))
    return (matched.groupBy("view_id", "layer", tile_x(F.col("lon"), p).alias("tile_x"),
                            tile_y(F.col("lat"), p).alias("tile_y"))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def view_clusters(trips: DataFrame, views: DataFrame, max_points: int = 10_000) -> DataFrame:
    """Per view: its pickup points when at most `max_points`, else tile clusters.

    One plan for all views: per-view totals (one row per view) are joined
    back to decide each view's branch, so views stay independent and no
    per-view loop runs on the driver.
    """
    pts = with_point(trips.select("id", "pickup_location"), "pickup").where(F.col("lon").isNotNull())
    matched = points_in_views(pts.select("id", "lon", "lat"), views)
    return points_or_clusters(matched, precision_for_zoom(F.col("zoom")), max_points, ["view_id"], ["zoom"],
                              few_groups=views.count() <= BROADCAST_ROW_LIMIT)


def points_or_clusters(points: DataFrame, precision, max_points: int, keys: list[str], settings: list[str] = (),
                       few_groups: bool = False, gathered: bool = False) -> DataFrame:
    """For each group of `keys`: its points (id, lon, lat) when at most `max_points`, else tile clusters.

    `settings` are columns that are the same throughout a group and may set the precision.  If there are
    `few_groups`, at most BROADCAST_ROW_LIMIT, their totals are broadcast and a large group is not shuffled whole.
    If `gathered`, the points are already partitioned by some of `settings`, and are counted where they are.
    """
    if gathered and not few_groups:
        marked = points.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*settings, *keys)))
    else:
        totals = points.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        marked = points.join(F.broadcast(totals) if few_groups else totals, keys)
    few = _points_out(marked.where(F.col("_n") <= max_points), keys)
    many = _clusters_out(marked.where(F.col("_n") > max_points), precision, keys=(*keys, *settings)).drop(*settings)
    return few.unionByName(many)


# Reference SQL for the heatmap and cell-flow layers at precision 13, over a
# table or view named trip_data_full.  The point grammar matches POINT_PATTERN.
_SQL_POINT = r"^(?i:POINT) *\( *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) +([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *\)$"


def sql_points(column: str, alias: str) -> str:
    return (f"TRY_CAST(regexp_extract({column}, '{_SQL_POINT}', 1) AS DOUBLE) AS {alias}_lon, "
            f"TRY_CAST(regexp_extract({column}, '{_SQL_POINT}', 2) AS DOUBLE) AS {alias}_lat")


def sql_tile_x(lon: str, n: int = 8192) -> str:
    return f"CAST(least(greatest(floor(({lon} + 180) / 360 * {n}), 0), {n - 1}) AS INTEGER)"


def sql_tile_y(lat: str, n: int = 8192) -> str:
    la = f"radians(least(greatest({lat}, -{85.05112878}), {85.05112878}))"
    return f"CAST(least(greatest(floor((1 - ln(tan({la}) + 1 / cos({la})) / pi()) / 2 * {n}), 0), {n - 1}) AS INTEGER)"


def _heatmap_sql(which: str) -> str:
    return f"""
WITH p AS (SELECT {sql_points(which + '_location', 'p')} FROM trip_data_full)
SELECT {sql_tile_x('p_lon')} AS tile_x, {sql_tile_y('p_lat')} AS tile_y, count(*) AS trip_count
FROM p WHERE p_lon BETWEEN -180 AND 180 AND p_lat BETWEEN -90 AND 90 GROUP BY 1, 2
"""


PICKUP_HEATMAP_SQL = _heatmap_sql("pickup")
DROPOFF_HEATMAP_SQL = _heatmap_sql("dropoff")

CELL_FLOWS_SQL = f"""
WITH p AS (SELECT {sql_points('pickup_location', 's')}, {sql_points('dropoff_location', 'd')} FROM trip_data_full)
SELECT {sql_tile_x('s_lon')} AS src_x, {sql_tile_y('s_lat')} AS src_y,
       {sql_tile_x('d_lon')} AS dest_x, {sql_tile_y('d_lat')} AS dest_y, count(*) AS trip_count
FROM p
WHERE s_lon BETWEEN -180 AND 180 AND s_lat BETWEEN -90 AND 90
  AND d_lon BETWEEN -180 AND 180 AND d_lat BETWEEN -90 AND 90
GROUP BY 1, 2, 3, 4
"""

# The maps opened alone show the last fifteen minutes of arrivals.
RECENT_PICKUP_HEATMAP_SQL = recent_sql(PICKUP_HEATMAP_SQL, minutes=15)
RECENT_DROPOFF_HEATMAP_SQL = recent_sql(DROPOFF_HEATMAP_SQL, minutes=15)

VIEWPORT_FILTER_SQL = f"""
WITH p AS (SELECT *, {sql_points('pickup_location', 'v')} FROM trip_data_full)
SELECT create_time, id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
       pickup_location, dropoff_location, store_and_fwd_flag, trip_duration
FROM p
WHERE v_lon BETWEEN -180 AND 180 AND v_lat BETWEEN -90 AND 90
  AND v_lon BETWEEN {SAVED_VIEW_BOX[0]} AND {SAVED_VIEW_BOX[2]}
  AND v_lat BETWEEN {SAVED_VIEW_BOX[1]} AND {SAVED_VIEW_BOX[3]}
"""


def _cluster_sql(which: str, box=SAVED_VIEW_BOX, precision: int = 13, max_points: int = 10_000) -> str:
    n = 2 ** precision
    west, south, east, north = box
    return f"""
WITH p AS (SELECT id, {sql_points(which + '_location', 'p')} FROM trip_data_full),
v AS (SELECT * FROM p WHERE p_lon BETWEEN -180 AND 180 AND p_lat BETWEEN -90 AND 90
      AND p_lon BETWEEN {west} AND {east} AND p_lat BETWEEN {south} AND {north}),
c AS (SELECT count(*) AS matches FROM v)
SELECT 'point' AS kind, id, CAST(NULL AS INTEGER) AS tile_x, CAST(NULL AS INTEGER) AS tile_y,
       p_lon AS lon, p_lat AS lat, CAST(1 AS BIGINT) AS trip_count
FROM v WHERE (SELECT matches FROM c) <= {max_points}
UNION ALL
SELECT 'cluster', NULL, {sql_tile_x('p_lon', n)}, {sql_tile_y('p_lat', n)}, avg(p_lon), avg(p_lat), count(*)
FROM v WHERE (SELECT matches FROM c) > {max_points} GROUP BY 3, 4
"""


# Reference SQL of the point-or-cluster layers in the saved view.
PICKUP_CLUSTERS_SQL = _cluster_sql("pickup")
DROPOFF_CLUSTERS_SQL = _cluster_sql("dropoff")

def _flows_sql(precision: int = 13, max_dests: int = 100, max_sources: int = 500) -> str:
    n = 2 ** precision
    return f"""
WITH p AS (SELECT {sql_points('pickup_location', 's')}, {sql_points('dropoff_location', 'd')} FROM trip_data_full),
v AS (SELECT * FROM p WHERE s_lon BETWEEN -180 AND 180 AND s_lat BETWEEN -90 AND 90
      AND d_lon BETWEEN -180 AND 180 AND d_lat BETWEEN -90 AND 90),
dests AS (SELECT d_lon, d_lat FROM v GROUP BY 1, 2 ORDER BY count(*) DESC, d_lon, d_lat LIMIT {max_dests}),
pairs AS (SELECT v.d_lon, v.d_lat, {sql_tile_x('s_lon', n)} AS tile_x, {sql_tile_y('s_lat', n)} AS tile_y,
                 avg(s_lon) AS src_lon, avg(s_lat) AS src_lat, count(*) AS trip_count
          FROM v JOIN dests ON v.d_lon = dests.d_lon AND v.d_lat = dests.d_lat GROUP BY 1, 2, 3, 4),
ranked AS (SELECT *, row_number() OVER (PARTITION BY d_lon, d_lat ORDER BY trip_count DESC, tile_x, tile_y) AS r
           FROM pairs)
SELECT d_lon AS dest_lon, d_lat AS dest_lat, tile_x, tile_y, src_lon, src_lat, trip_count
FROM ranked WHERE r <= {max_sources}
"""


# Reference SQL of the flow layer: 100 busiest exact destinations, 500 busiest
# pickup tiles each; the dashboard's layer works at precision 14 on recent trips.
TRIP_FLOWS_SQL = _flows_sql(13)
RECENT_TRIP_FLOWS_SQL = recent_sql(_flows_sql(14))
RECENT_PICKUP_CLUSTERS_SQL = recent_sql(_cluster_sql("pickup", precision=14))
RECENT_DROPOFF_CLUSTERS_SQL = recent_sql(_cluster_sql("dropoff", precision=14))

# Reference SQL of the per-view point-or-cluster layer.
MAP_VIEW_CLUSTERS_SQL = f"""
WITH p AS (SELECT id, {sql_points('pickup_location', 'p')} FROM trip_data_full),
v AS (SELECT * FROM p WHERE p_lon BETWEEN -180 AND 180 AND p_lat BETWEEN -90 AND 90),
m AS (SELECT view_id, id, p_lon, p_lat, CAST(pow(2, CAST(ceil(zoom) AS INTEGER) + 2) AS BIGINT) AS n
      FROM v JOIN map_views ON p_lon BETWEEN west AND east AND p_lat BETWEEN south AND north),
c AS (SELECT view_id, count(*) AS matches FROM m GROUP BY 1)
SELECT m.view_id, 'point' AS kind, id, CAST(NULL AS INTEGER) AS tile_x, CAST(NULL AS INTEGER) AS tile_y,
       p_lon AS lon, p_lat AS lat, CAST(1 AS BIGINT) AS trip_count
FROM m JOIN c ON m.view_id = c.view_id WHERE matches <= 10000
UNION ALL
SELECT m.view_id, 'cluster', NULL,
       CAST(least(greatest(floor((p_lon + 180) / 360 * n), 0), n - 1) AS INTEGER) AS tx,
       CAST(least(greatest(floor((1 - ln(tan(radians(least(greatest(p_lat, -85.05112878), 85.05112878)))
            + 1 / cos(radians(least(greatest(p_lat, -85.05112878), 85.05112878)))) / pi()) / 2 * n), 0), n - 1)
            AS INTEGER) AS ty,
       avg(p_lon), avg(p_lat), count(*)
FROM m JOIN c ON m.view_id = c.view_id WHERE matches > 10000 GROUP BY 1, 4, 5

"""

# Reference SQL of the parsed points of every stored trip.
PARSE_LOCATIONS_SQL = f"""
WITH p AS (SELECT id, {sql_points('pickup_location', 'p')}, {sql_points('dropoff_location', 'd')} FROM trip_data_full)
SELECT id,
       CASE WHEN p_lon BETWEEN -180 AND 180 AND p_lat BETWEEN -90 AND 90 THEN p_lon END AS pickup_lon,
       CASE WHEN p_lon BETWEEN -180 AND 180 AND p_lat BETWEEN -90 AND 90 THEN p_lat END AS pickup_lat,
       CASE WHEN d_lon BETWEEN -180 AND 180 AND d_lat BETWEEN -90 AND 90 THEN d_lon END AS dropoff_lon,
       CASE WHEN d_lon BETWEEN -180 AND 180 AND d_lat BETWEEN -90 AND 90 THEN d_lat END AS dropoff_lat
FROM p
"""

# Reference SQL of the per-view heatmaps: precision ceil(zoom) + 2 per view.
MAP_VIEW_HEATMAPS_SQL = f"""
WITH pts AS (
  SELECT 'pickup' AS layer, {sql_points('pickup_location', 'p')} FROM trip_data_full
  UNION ALL
  SELECT 'dropoff' AS layer, {sql_points('dropoff_location', 'p')} FROM trip_data_full),
v AS (SELECT * FROM pts WHERE p_lon BETWEEN -180 AND 180 AND p_lat BETWEEN -90 AND 90),
m AS (SELECT view_id, layer, p_lon, p_lat, CAST(pow(2, CAST(ceil(zoom) AS INTEGER) + 2) AS BIGINT) AS n
      FROM v JOIN map_views ON p_lon BETWEEN west AND east AND p_lat BETWEEN south AND north)
SELECT view_id, layer,
       CAST(least(greatest(floor((p_lon + 180) / 360 * n), 0), n - 1) AS INTEGER) AS tile_x,
       CAST(least(greatest(floor((1 - ln(tan(radians(least(greatest(p_lat, -85.05112878), 85.05112878)))
            + 1 / cos(radians(least(greatest(p_lat, -85.05112878), 85.05112878)))) / pi()) / 2 * n), 0), n - 1)
            AS INTEGER) AS tile_y,
       count(*) AS trip_count
FROM m GROUP BY 1, 2, 3, 4
"""
