"""Jobs over the trip store (`trip_data_full`) and the other stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import schemas
from tripline.functions.durations import clock_seconds, format_hms
from tripline.functions.times import utc_hour_of_day
from tripline.functions.wkt import point_lon_lat
from tripline.operators import filters, geo, metrics, occupancy, quality, transforms, travel
from tripline.session import run_dir, use_utc
from tripline.sources import documents, map_store, serving
from tripline.sources.tables import read_stores_matching, read_table, read_trip_store


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_trip_store(spark, data_dir)


def _durations(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "trip_duration_docs", schemas.DURATION_STORE)


def recent_trips(spark, data_dir):
    """Trips that arrived in the two minutes up to the latest arrival."""
    return filters.recent_trips(_store(spark, data_dir))


def viewport_filter(spark, data_dir):
    """Trips whose pickup lies in the saved map view."""
    return filters.viewport_filter(_store(spark, data_dir))


def duration_histogram(spark, data_dir):
    return metrics.duration_histogram(_store(spark, data_dir))


def passenger_distribution(spark, data_dir):
    return metrics.passenger_distribution(_store(spark, data_dir))


def trips_per_vendor(spark, data_dir):
    return metrics.trips_per_vendor(_store(spark, data_dir))


def hourly_avg_duration(spark, data_dir):
    return metrics.hourly_avg_duration(_store(spark, data_dir))


def formatted_duration_minutes(spark, data_dir):
    return metrics.formatted_duration_minutes(_store(spark, data_dir))


def duration_minute_histogram(spark, data_dir):
    return metrics.duration_minute_histogram(_durations(spark, data_dir))


def sort_by_pickup(spark, data_dir):
    return transforms.sort_by_pickup(_store(spark, data_dir))


def format_duration(spark, data_dir):
    t = _store(spark, data_dir)
    return t.select("id", "trip_duration", format_hms(F.col("trip_duration")).alias("duration_formatted"))


def pickup_hour(spark, data_dir):
    t = _store(spark, data_dir)
    return t.select("id", "pickup_datetime", utc_hour_of_day(F.col("pickup_datetime")).alias("pickup_hour"))


def parse_locations(spark, data_dir):
    t = _store(spark, data_dir)
    plon, plat = point_lon_lat(F.col("pickup_location"))
    dlon, dlat = point_lon_lat(F.col("dropoff_location"))
    return t.select("id", plon.alias("pickup_lon"), plat.alias("pickup_lat"),
                    dlon.alias("dropoff_lon"), dlat.alias("dropoff_lat"))


def parse_duration_clock(spark, data_dir):
    d = _durations(spark, data_dir)
    return d.select("id", "duration_formatted",
                    clock_seconds(F.col("duration_formatted")).alias("duration_seconds"))


def conform_to_serving_schema(spark, data_dir):
    return transforms.conform_to_serving_schema(_store(spark, data_dir))


def training_projection(spark, data_dir):
    return transforms.training_projection(_store(spark, data_dir))


def pickup_heatmap(spark, data_dir):
    return geo.heatmap(_store(spark, data_dir), "pickup", 13)


def dropoff_heatmap(spark, data_dir):
    return geo.heatmap(_store(spark, data_dir), "dropoff", 13)


def pickup_clusters(spark, data_dir):
    return geo.cluster_layer(_store(spark, data_dir), "pickup")


def dropoff_clusters(spark, data_dir):
    return geo.cluster_layer(_store(spark, data_dir), "dropoff")


def trip_flows(spark, data_dir):
    return geo.trip_flows(_store(spark, data_dir))


def cell_flows(spark, data_dir):
    return geo.cell_flows(_store(spark, data_dir))


def _views(spark, data_dir):
    return read_table(spark, data_dir, "map_views", schemas.MAP_VIEWS)


def map_view_heatmaps(spark, data_dir):
    return geo.view_heatmaps(_store(spark, data_dir), _views(spark, data_dir))


def map_view_clusters(spark, data_dir):
    return geo.view_clusters(_store(spark, data_dir), _views(spark, data_dir))


# The dashboard's panels under its saved two-minute range, and the maps opened
# alone under their fifteen-minute range.  The panel zoom 11.32 implies
# precision 14 for the trip map layers.
DASHBOARD_MAP_PRECISION = 14


def recent_duration_histogram(spark, data_dir):
    return metrics.duration_histogram(filters.recent_trips(_store(spark, data_dir)))


def recent_passenger_distribution(spark, data_dir):
    return metrics.passenger_distribution(filters.recent_trips(_store(spark, data_dir)))


def recent_vendor_counts(spark, data_dir):
    return metrics.trips_per_vendor(filters.recent_trips(_store(spark, data_dir)))


def recent_hourly_avg_duration(spark, data_dir):
    return metrics.hourly_avg_duration(filters.recent_trips(_store(spark, data_dir)))


def recent_duration_minute_histogram(spark, data_dir):
    return metrics.duration_minute_histogram(filters.recent_trips(_durations(spark, data_dir)))


def recent_pickup_heatmap(spark, data_dir):
    return geo.heatmap(filters.recent_trips(_store(spark, data_dir), span=filters.MAP_SPAN), "pickup", 13)


def recent_dropoff_heatmap(spark, data_dir):
    return geo.heatmap(filters.recent_trips(_store(spark, data_dir), span=filters.MAP_SPAN), "dropoff", 13)


def recent_pickup_clusters(spark, data_dir):
    return geo.cluster_layer(filters.recent_trips(_store(spark, data_dir)), "pickup",
                             precision=DASHBOARD_MAP_PRECISION)


def recent_dropoff_clusters(spark, data_dir):
    return geo.cluster_layer(filters.recent_trips(_store(spark, data_dir)), "dropoff",
                             precision=DASHBOARD_MAP_PRECISION)


def recent_trip_flows(spark, data_dir):
    return geo.trip_flows(filters.recent_trips(_store(spark, data_dir)), precision=DASHBOARD_MAP_PRECISION)


def union_trip_indexes(spark, data_dir):
    """Every store named trip_data_* as one table, columns matched by name."""
    use_utc(spark)
    return read_stores_matching(spark, data_dir, "trip_data_*")


def all_indexes_duration_histogram(spark, data_dir):
    return metrics.duration_histogram(union_trip_indexes(spark, data_dir))


def export_trip_documents(spark, data_dir):
    """Write one JSON document per trip to a folder and return what was written."""
    out = run_dir(spark, "trip_documents")
    documents.write_documents(documents.trip_documents(_store(spark, data_dir)), out)
    return documents.read_documents(spark, out)


def export_duration_documents(spark, data_dir):
    out = run_dir(spark, "duration_documents")
    documents.write_documents(documents.duration_documents(_store(spark, data_dir)), out)
    return documents.read_documents(spark, out)


def load_serving_tables(spark, data_dir):
    """Load both typed serving tables from the stores; returns this run's counts."""
    location = run_dir(spark, "serving")
    return serving.load_serving_tables(spark, _store(spark, data_dir), _durations(spark, data_dir), location)


def upsert_trip_store(spark, data_dir):
    """Merge the trip store into a fresh table keyed by id and return the table."""
    location = run_dir(spark, "trip_store_by_id")
    table = "trip_store_by_id_" + location.rsplit("-", 1)[-1]
    return serving.upsert_trip_store(spark, _store(spark, data_dir), table, location)


def peak_trips_in_progress(spark, data_dir):
    """The most trips under way at one moment of each hour."""
    return occupancy.peak_trips_in_progress(_store(spark, data_dir))


def repeated_trips(spark, data_dir):
    """Trip ids stored more than once in the trip store."""
    return quality.repeated_trips(_store(spark, data_dir))


def travel_times(spark, data_dir):
    """Typical and slow trip durations between map tiles by hour of day, over every trip store."""
    return travel.travel_times(union_trip_indexes(spark, data_dir))


def map_store_viewport(spark, data_dir):
    """Copy the trip store for maps, then read the saved view's trips from the few files that it touches."""
    path = run_dir(spark, "map_store")
    map_store.write_map_store(_store(spark, data_dir), path)
    return map_store.trips_in_view(spark, path)
