"""The dashboard's panels as one long table.

Every row is one bar, slice, tile, point or line of a panel.  `value` holds the duration bucket, passenger
count or vendor; map panels use the tile, position and destination columns.  Columns that a panel has no use
for are NULL.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.operators import filters, geo, metrics

COLUMNS = {"panel": "string", "value": "long", "kind": "string", "id": "string", "tile_x": "int", "tile_y": "int", "lon": "double",
           "lat": "double", "dest_lon": "double", "dest_lat": "double", "trip_count": "long", "share": "double"}
# What the operators call the columns of this table.
_NAMES = {"bucket": "value", "passenger_count": "value", "vendor_id": "value", "src_lon": "lon", "src_lat": "lat"}

# Grid precision of each panel: ceil(zoom) + 2 for the saved zooms.
TRIP_MAP_PRECISION = 14  # the dashboard's trip map, zoom 11.32
HEATMAP_PRECISION = 15   # the dashboard's heatmap, zoom 12.39
SAVED_MAP_PRECISION = 13  # maps opened alone, zoom 10.54


def as_rows(panel: str, chart: DataFrame, *keep: str) -> DataFrame:
    """The output of a chart or map layer as rows of the long table, with its columns `keep` in front."""
    named = {_NAMES.get(c, c): c for c in chart.columns}
    values = {"panel": F.lit(panel)} | {c: F.col(own) for c, own in named.items()}
    return chart.select(*keep, *[values.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in COLUMNS.items()])


def together(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def map_panels(trips: DataFrame, precision: int, prefix: str = "") -> list[DataFrame]:
    """The trip map's layers in the saved view: pickups, dropoffs and flows."""
    layers = {f"{which}_points": geo.cluster_layer(trips, which, filters.SAVED_VIEW_BOX, precision) for which in ("pickup", "dropoff")}
    return [as_rows(prefix + name, layer) for name, layer in (layers | {"flows": geo.trip_flows(trips, precision)}).items()]


def dashboard_panels(trips: DataFrame) -> DataFrame:
    """The dashboard's five panels over the given trips."""
    charts = {
        "duration_histogram": metrics.duration_histogram(trips),
        "pickup_heatmap": geo.heatmap(trips, "pickup", HEATMAP_PRECISION),
        "dropoff_heatmap": geo.heatmap(trips, "dropoff", HEATMAP_PRECISION),
        "passenger_distribution": metrics.passenger_distribution(trips),
        "vendor_counts": metrics.trips_per_vendor(trips),
    }
    return together([as_rows(name, chart) for name, chart in charts.items()] + map_panels(trips, TRIP_MAP_PRECISION, "trip_map_"))
