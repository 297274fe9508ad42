"""Live dashboard panels over trailing windows, and the streaming hourly chart.

Trailing two-minute windows that slide every two seconds put every trip in
60 windows.  Expanding each trip 60 times does not scale, so the stream
keeps counts per two-second *pane* instead: each micro-batch aggregates its
own rows into (pane, key) partial counts and appends them to a Parquet
folder partitioned by hour of arrival and batch id.  A window is the sum of the
60 panes it covers.

`window_panels` shows one window, by default the current one.  It opens only the hours that
the window touches, so a refresh costs the same however long the stream has run.
`rollup_windows` gives every window: it brings the partial rows of a span of time together, expands
each (not each trip) into its 60 windows there and adds them up.

No watermark is used: a trip counts in its windows however late it arrives,
and the checkpoint plus the per-batch overwrite make a restart continue the
same counts without gaps or double counting.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline import schemas
from tripline.functions.tiles import tile_x, tile_y
from tripline.functions.times import utc_hour_start
from tripline.operators import panels as dashboard
from tripline.operators.filters import SAVED_VIEW_BOX, in_box, utc_micros
from tripline.operators.geo import BROADCAST_ROW_LIMIT, points_or_clusters, with_point
from tripline.session import time_statistics
from tripline.sources.tables import read_if_there

WINDOW_SECONDS = 120
SLIDE_SECONDS = 2
SECOND = 1_000_000
# Tiles are counted at the finest precision that a panel shows; coarser ones are made of them.
FINEST = {"pickup_heatmap": dashboard.HEATMAP_PRECISION, "dropoff_heatmap": dashboard.HEATMAP_PRECISION,
          "trip_flows": dashboard.TRIP_MAP_PRECISION}
PRECISION = 13
# Partial counts that a task copies into their windows, and how many of one block it may take.
PARTITION_ROWS = 20_000
BLOCK_ROWS = 200_000
# Batches between two snapshots of the hourly chart, and the chart's columns.
SNAPSHOT_EVERY = 100
HOURLY = "pickup_hour timestamp, trip_count long, duration_sum long, duration_n long, batch_id long"


def _pane_start(ts: Column, slide: int) -> Column:
    micros = F.unix_micros(ts)
    step = slide * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def prepare_batch(trips: DataFrame, slide: int = SLIDE_SECONDS) -> DataFrame:
    """Rows with an arrival time, their pane, and both points parsed once.

    Keeps only the columns the panels read; invalid points are NULL.
    """
    rows = trips.where(F.col("create_time").isNotNull()).select(
        _pane_start(F.col("create_time"), slide).alias("pane_start"), "trip_duration", "passenger_count",
        "vendor_id", "pickup_location", "dropoff_location", "id")
    rows = with_point(rows, "pickup", "p_lon", "p_lat")
    return with_point(rows, "dropoff", "d_lon", "d_lat").drop("pickup_location", "dropoff_location")


def _panel_keys(rows: DataFrame, panel: str) -> DataFrame:
    """The rows and key columns each panel counts, before grouping."""
    if panel == "duration_histogram":
        d = F.col("trip_duration")
        return rows.where(d.isNotNull()).select("pane_start", (F.floor(d / 60) * 60).cast("long").alias("bucket"))
    if panel == "passenger_distribution":
        return rows.where(F.col("passenger_count").isNotNull()).select("pane_start", "passenger_count")
    if panel == "vendor_counts":
        return rows.where(F.col("vendor_id").isNotNull()).select("pane_start", "vendor_id")
    if panel in ("pickup_heatmap", "dropoff_heatmap"):
        lon, lat = ("p_lon", "p_lat") if panel == "pickup_heatmap" else ("d_lon", "d_lat")
        return rows.where(F.col(lon).isNotNull()).select(
            "pane_start", tile_x(F.col(lon), FINEST[panel]).alias("tile_x"), tile_y(F.col(lat), FINEST[panel]).alias("tile_y"))
    if panel in ("pickup_points", "dropoff_points"):
        lon, lat = ("p_lon", "p_lat") if panel == "pickup_points" else ("d_lon", "d_lat")
        return rows.where(F.col(lon).isNotNull()).select("pane_start", "id", F.col(lon).alias("lon"), F.col(lat).alias("lat"))
    if panel == "arrivals":
        return rows.select("pane_start")
    if panel == "trip_flows":
        pts = rows.where(F.col("p_lon").isNotNull() & F.col("d_lon").isNotNull())
        return pts.select("pane_start", F.col("d_lon").alias("dest_lon"), F.col("d_lat").alias("dest_lat"),
                          tile_x(F.col("p_lon"), FINEST[panel]).alias("tile_x"),
                          tile_y(F.col("p_lat"), FINEST[panel]).alias("tile_y"),
                          F.col("p_lon").alias("slon"), F.col("p_lat").alias("slat"))
    raise ValueError(f"unknown panel {panel!r}")


PANELS = ["duration_histogram", "passenger_distribution", "vendor_counts", "pickup_heatmap",
          "dropoff_heatmap", "trip_flows", "pickup_points", "dropoff_points", "arrivals"]


def partials_of(rows: DataFrame, panel: str) -> DataFrame:
    """Partial counts of one panel per (pane, key) over prepared rows."""
    keyed = _panel_keys(rows, panel)
    keys = [c for c in keyed.columns if c not in ("slon", "slat")]
    aggs = [F.count(F.lit(1)).alias("trip_count")]
    if panel == "trip_flows":
        aggs += [F.sum("slon").alias("sum_lon"), F.sum("slat").alias("sum_lat")]
    return keyed.groupBy(*keys).agg(*aggs)


def pane_partials(batch: DataFrame, panel: str, slide: int = SLIDE_SECONDS) -> DataFrame:
    """Per-batch partial counts of one panel per (pane, key)."""
    return partials_of(prepare_batch(batch, slide), panel)


def _hour(time: Column) -> Column:
    """Hours since 1970 UTC, by which partial counts are partitioned."""
    return F.floor(F.unix_seconds(time) / 3600)


def write_panels(trips: DataFrame, batch_id: int, out_dir: str, panels=PANELS, slide: int = SLIDE_SECONDS) -> None:
    """Write a batch's partial counts of each panel, replacing those of an earlier try."""
    rows = prepare_batch(trips, slide).persist()
    try:
        for panel in panels:
            with time_statistics(trips.sparkSession):
                (partials_of(rows, panel).withColumn("arrival_hour", _hour(F.col("pane_start"))).withColumn("batch_id", F.lit(batch_id))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("arrival_hour", "batch_id").parquet(f"{out_dir}/{panel}"))
    finally:
        rows.unpersist()


def start_live_panels(trips_stream: DataFrame, out_dir: str, checkpoint: str, panels=PANELS,
                      slide: int = SLIDE_SECONDS, trigger=None):
    """Start one streaming query that appends pane partials for each panel.

    Each panel's partials go to `out_dir/<panel>`, partitioned by batch id;
    a re-run batch overwrites its own partition.  To count what the ingest stores, let the
    ingest write the panels itself (`panels_dir`): a retried ingest batch replaces its files,
    and a stream over the store would count the new ones again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_panels(batch, batch_id, out_dir, panels, slide)

    writer = trips_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def rollup_windows(partials: DataFrame, window_seconds: int = WINDOW_SECONDS,
                   slide: int = SLIDE_SECONDS) -> DataFrame:
    """Sum pane partials into every trailing window that covers them.

    A pane starting at p lies in the windows starting at p, p - slide, ...,
    p - window + slide.  Sums of `trip_count` (and of `sum_*` columns) are
    taken per (window_start, key).

    The windows that start in the same span of time, as long as a window, are a `block`.  Panes are shuffled to
    their one or two blocks before they are copied into windows, so that what is shuffled does not grow with
    the number of windows.  Whatever is grouped by `block` and window afterwards stays where it is.
    """
    n = window_seconds // slide
    keys = [c for c in partials.columns if c not in ("pane_start", "batch_id", "trip_count")
            and not c.startswith("sum_")]
    sums = [c for c in partials.columns if c.startswith("sum_")]
    step, span, pane = slide * SECOND, n * slide * SECOND, F.unix_micros("pane_start")
    blocks = F.sequence(F.floor((pane - span + step) / span), F.floor(pane / span))
    placed = partials.withColumn("block", F.explode(blocks))
    rows, largest = placed.groupBy("block").count().agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    parts = max(int(partials.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // PARTITION_ROWS)
    # A block too large for one task is spread by its keys.
    placed = placed.repartition(parts, "block", *(keys if largest > BLOCK_ROWS else []))
    first, last = F.greatest(F.col("block") * span, pane - span + step), F.least((F.col("block") + 1) * span - step, pane)
    expanded = placed.withColumn("_start", F.explode(F.sequence(first, last, F.lit(step))))
    out = (expanded.groupBy("block", F.timestamp_micros("_start").alias("window_start"), *keys)
           .agg(F.sum("trip_count").alias("trip_count"), *[F.sum(c).alias(c) for c in sums]))
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(window_seconds * SECOND))
    return out.select("block", "window_start", end.alias("window_end"), *keys, "trip_count", *sums)


def _per_window(windows: DataFrame) -> list[str]:
    """The columns that tell windows apart, with their block if there is one."""
    return [c for c in ("block", "window_start") if c in windows.columns]


def read_partials(spark: SparkSession, out_dir: str, panel: str, precision: int = PRECISION, start: int | None = None) -> DataFrame:
    """A panel's partial counts, with tiles of the given precision.

    With `start`, in microseconds since 1970, only the panes of the window that starts then are read.
    """
    schema = pane_partials(spark.createDataFrame([], schemas.TRIP_STORE), panel).schema
    partials = read_if_there(spark, f"{out_dir}/{panel}", schema.add("arrival_hour", "long", True))
    if start is not None:
        end = start + WINDOW_SECONDS * SECOND
        partials = partials.where(F.col("arrival_hour").between(start // (3600 * SECOND), (end - 1) // (3600 * SECOND))).where(
            (F.col("pane_start") >= F.timestamp_micros(F.lit(start))) & (F.col("pane_start") < F.timestamp_micros(F.lit(end))))
    coarser = FINEST.get(panel, precision) - precision
    tiles = {c: F.shiftright(c, coarser) for c in ("tile_x", "tile_y") if c in partials.columns}
    return partials.drop("arrival_hour", "batch_id").withColumns(tiles)


def current_window(spark: SparkSession, out_dir: str, now: dt.datetime | None = None) -> int | None:
    """Where the first of all windows that hold `now` starts, in microseconds since 1970.

    `now` is by default the latest arrival, for which only the latest hour is read; None if there is none.
    """
    slide = SLIDE_SECONDS * SECOND
    if now is not None:
        return utc_micros(now) // slide * slide - WINDOW_SECONDS * SECOND + slide
    arrivals = read_if_there(spark, f"{out_dir}/arrivals", "pane_start timestamp, arrival_hour long")
    hour = arrivals.agg(F.max("arrival_hour")).first()[0]
    latest = arrivals.where(F.col("arrival_hour") == hour).agg(F.unix_micros(F.max("pane_start"))).first()[0] if hour is not None else None
    return None if latest is None else latest - WINDOW_SECONDS * SECOND + slide


def one_window(partials: DataFrame, start: int) -> DataFrame:
    """The partial counts of one window's panes added up, in the form of `rollup_windows`."""
    sums = [c for c in partials.columns if c.startswith("sum_") or c == "trip_count"]
    keys = [c for c in partials.columns if c not in ("pane_start", *sums)]
    bounds = [F.timestamp_micros(F.lit(t)).alias(c) for c, t in (("window_start", start), ("window_end", start + WINDOW_SECONDS * SECOND))]
    added = partials.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    return added.where("trip_count > 0").select(*bounds, *keys, *sums)


def live_points(windows: DataFrame, max_points: int = 10_000, few_windows: bool = False) -> DataFrame:
    """Per window: its points in the saved view, or tile clusters where there are more than `max_points`."""
    inside = windows.where(in_box(F.col("lon"), F.col("lat"), SAVED_VIEW_BOX))
    each = inside.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("trip_count").cast("int")))).drop("trip_count", "_copy")
    block = [c for c in ("block",) if c in windows.columns]
    return points_or_clusters(each, dashboard.TRIP_MAP_PRECISION, max_points, ["window_start", "window_end"], block,
                              few_groups=few_windows, gathered=bool(block))


def panel_rows(windows: dict[str, DataFrame], few_windows: bool = False) -> DataFrame:
    """The dashboard's panels from the counts of each panel per window, as one long table with the window in front."""
    charts = {
        "duration_histogram": live_duration_histogram(windows["duration_histogram"]),
        "pickup_heatmap": live_heatmap(windows["pickup_heatmap"]),
        "dropoff_heatmap": live_heatmap(windows["dropoff_heatmap"]),
        "passenger_distribution": live_passenger_distribution(windows["passenger_distribution"]),
        "vendor_counts": live_vendor_counts(windows["vendor_counts"]),
        "trip_map_pickup_points": live_points(windows["pickup_points"], few_windows=few_windows),
        "trip_map_dropoff_points": live_points(windows["dropoff_points"], few_windows=few_windows),
        "trip_map_flows": live_trip_flows(windows["trip_flows"]),
    }
    return dashboard.together([dashboard.as_rows(name, chart, "window_start", "window_end") for name, chart in charts.items()])


def window_panels(spark: SparkSession, out_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """The dashboard for one window: the first of those that hold `now`, by default the latest arrival.

    Equals the panels over the window's trips.  A window without trips gives no rows, and any earlier
    window can be shown by its `now`.
    """
    start = current_window(spark, out_dir, now)
    windows = {p: one_window(read_partials(spark, out_dir, p, FINEST.get(p, PRECISION), start or 0), start or 0) for p in PANELS}
    return panel_rows(windows, few_windows=True)


def all_window_panels(spark: SparkSession, out_dir: str) -> DataFrame:
    """The dashboard for every window since the start of the stream."""
    windows = {p: rollup_windows(read_partials(spark, out_dir, p, FINEST.get(p, PRECISION))) for p in PANELS}
    return panel_rows(windows, few_windows=windows["arrivals"].count() <= BROADCAST_ROW_LIMIT)


def live_duration_histogram(windows: DataFrame) -> DataFrame:
    return windows.select("window_start", "window_end", "bucket", "trip_count")


def live_passenger_distribution(windows: DataFrame) -> DataFrame:
    """Counts and each passenger count's share of its window's trips."""
    total = F.sum("trip_count").over(Window.partitionBy(*_per_window(windows)))
    return windows.select("window_start", "window_end", "passenger_count", "trip_count",
                          (F.col("trip_count") / total).cast("double").alias("share"))


def live_vendor_counts(windows: DataFrame) -> DataFrame:
    return windows.select("window_start", "window_end", "vendor_id", "trip_count")


def live_heatmap(windows: DataFrame) -> DataFrame:
    return windows.select("window_start", "window_end", "tile_x", "tile_y", "trip_count")


def live_trip_flows(windows: DataFrame, max_dests: int = 100, max_sources: int = 500) -> DataFrame:
    """Per window: the busiest destinations and the busiest pickup tiles feeding each.

    Works on one rollup of (window, destination, tile) rows.  A destination's
    total is a sum over its (window, destination) rows, which also ranks its
    tiles; a dense rank per window then keeps the `max_dests` busiest
    destinations (ties by lon, then lat).  Both ranks are limits that Spark
    applies inside each map task before the shuffle, so a busy window or a
    hub destination is cut down to its top entries early.
    """
    per_dest = Window.partitionBy(*_per_window(windows), "dest_lon", "dest_lat")
    ranked = (windows.withColumn("_dest_n", F.sum("trip_count").over(per_dest))
              .withColumn("_src_rank", F.row_number().over(per_dest.orderBy(F.desc("trip_count"), "tile_x", "tile_y")))
              .where(F.col("_src_rank") <= max_sources))
    dest_rank = F.dense_rank().over(Window.partitionBy(*_per_window(windows))
                                    .orderBy(F.desc("_dest_n"), "dest_lon", "dest_lat"))
    return (ranked.withColumn("_dest_rank", dest_rank).where(F.col("_dest_rank") <= max_dests)
            .select("window_start", "window_end", "dest_lon", "dest_lat", "tile_x", "tile_y",
                    (F.col("sum_lon") / F.col("trip_count")).alias("src_lon"),
                    (F.col("sum_lat") / F.col("trip_count")).alias("src_lat"), "trip_count"))


def start_hourly_avg_duration(trips_stream: DataFrame, out_dir: str, checkpoint: str, trigger=None, snapshot_every: int = SNAPSHOT_EVERY):
    """Streaming hourly chart: a stateful aggregate per pickup hour in update mode.

    The state (count, sum and non-NULL count per hour) lives in the
    checkpoint, so a restart continues the same averages.  State grows with
    the number of distinct pickup hours, not with the number of trips.  Each
    batch appends the hours it changed to `out_dir/changes`.  Every `snapshot_every` batches the
    latest values of all hours are written to `out_dir/snapshots`, and readers start from there.
    """
    agg = (trips_stream.where(F.col("pickup_datetime").isNotNull())
           .groupBy(utc_hour_start(F.col("pickup_datetime")).alias("pickup_hour"))
           .agg(F.count(F.lit(1)).alias("trip_count"), F.sum("trip_duration").alias("duration_sum"),
                F.count("trip_duration").alias("duration_n")))

    def write(batch: DataFrame, batch_id: int) -> None:
        def replace(rows: DataFrame, folder: str) -> None:
            (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out_dir}/{folder}"))

        replace(batch, "changes")
        if batch_id % snapshot_every == snapshot_every - 1:
            # One row for each hour, in one file, so that readers see all of it or nothing.
            replace(_latest_hours(batch.sparkSession, out_dir, before=batch_id).coalesce(1), "snapshots")

    writer = (agg.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _latest_hours(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The latest totals of each pickup hour, from the last snapshot (older than batch `before`) and the changes since."""
    snapshots = read_if_there(spark, f"{out_dir}/snapshots", HOURLY)
    if before is not None:
        snapshots = snapshots.where(F.col("batch_id") < before)
    last = snapshots.agg(F.max("batch_id")).first()[0]
    rows = read_if_there(spark, f"{out_dir}/changes", HOURLY)
    if last is not None:
        rows = rows.where(F.col("batch_id") > last).unionByName(snapshots.where(F.col("batch_id") == last))
    latest = F.max_by(F.struct("trip_count", "duration_sum", "duration_n"), F.col("batch_id"))
    return rows.groupBy("pickup_hour").agg(latest.alias("v")).select("pickup_hour", "v.*")


def read_hourly_avg_duration(spark: SparkSession, out_dir: str) -> DataFrame:
    """The chart so far.  The cost is a row for each hour and a few batches, however long the stream has run."""
    average = F.try_divide("duration_sum", "duration_n").cast("double").alias("avg_duration")
    return _latest_hours(spark, out_dir).select("pickup_hour", average, "trip_count")


def _live_sql(keys_select: str, where: str, group: str) -> str:
    """Reference SQL (DuckDB) of a live panel: every row in its 60 trailing windows."""
    return f"""
WITH r AS (SELECT *, epoch_us(create_time) AS us FROM trip_data_full WHERE create_time IS NOT NULL AND {where}),
w AS (SELECT *, make_timestamp(us - ((us % 2000000) + 2000000) % 2000000 - k * 2000000) AS window_start
      FROM r CROSS JOIN range(0, 60) AS t(k))
SELECT window_start, window_start + INTERVAL 120 SECOND AS window_end, {keys_select}, count(*) AS trip_count
FROM w GROUP BY window_start, {group}
"""


def _live_tile_sql(which: str) -> str:
    from tripline.operators.geo import _SQL_POINT, sql_tile_x, sql_tile_y

    lon = f"TRY_CAST(regexp_extract({which}_location, '{_SQL_POINT}', 1) AS DOUBLE)"
    lat = f"TRY_CAST(regexp_extract({which}_location, '{_SQL_POINT}', 2) AS DOUBLE)"
    return _live_sql(f"{sql_tile_x(lon)} AS tile_x, {sql_tile_y(lat)} AS tile_y",
                     f"{lon} BETWEEN -180 AND 180 AND {lat} BETWEEN -90 AND 90", "tile_x, tile_y")


# Reference SQL of the live panels' final results, over a table named trip_data_full.
LIVE_DURATION_HISTOGRAM_SQL = _live_sql("CAST(floor(trip_duration / 60) * 60 AS BIGINT) AS bucket",
                                        "trip_duration IS NOT NULL", "bucket")
LIVE_VENDOR_COUNTS_SQL = _live_sql("vendor_id", "vendor_id IS NOT NULL", "vendor_id")
LIVE_PASSENGER_DISTRIBUTION_SQL = f"""
SELECT *, CAST(trip_count AS DOUBLE) / sum(trip_count) OVER (PARTITION BY window_start) AS share
FROM ({_live_sql("passenger_count", "passenger_count IS NOT NULL", "passenger_count")})
"""
LIVE_PICKUP_HEATMAP_SQL = _live_tile_sql("pickup")
LIVE_DROPOFF_HEATMAP_SQL = _live_tile_sql("dropoff")
