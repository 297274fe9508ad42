"""Dashboard refreshes: every panel of a saved dashboard or map over recent arrivals.

The recent slice is selected once (its time bounds are pushed into the scan
of every `trip_data_*` store), checkpointed to the shared folder, and then
each panel aggregates that small slice instead of rescanning the stores.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripline.operators import filters, panels
from tripline.plans import stream_jobs
from tripline.session import shared_dir, use_utc
from tripline.sources.tables import read_stores_matching
from tripline.streaming import ingest


def recent_slice(trips: DataFrame, span: dt.timedelta) -> DataFrame:
    """The trips that arrived within `span` of the latest arrival, stored for repeated use."""
    shared_dir(trips.sparkSession)  # sets a checkpoint folder where there is none
    return filters.recent_trips(trips, span=span).checkpoint(eager=True)


def _stores(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_stores_matching(spark, data_dir, "trip_data_*")


def dashboard_refresh(spark, data_dir):
    """The dashboard's five panels over the last two minutes of arrivals, as one long table."""
    return panels.dashboard_panels(recent_slice(_stores(spark, data_dir), filters.DASHBOARD_SPAN))


def trip_map_refresh(spark, data_dir):
    """The saved trip map opened alone: points or clusters and flows, last fifteen minutes."""
    recent = recent_slice(_stores(spark, data_dir), filters.MAP_SPAN)
    return panels.together(panels.map_panels(recent, panels.SAVED_MAP_PRECISION))


def ingest_to_dashboard(spark, data_dir):
    """Store the topic's accepted messages, then draw the dashboard from the store that the ingest wrote.

    The store is partitioned by arrival date, so the panels open the latest days only.
    """
    path = stream_jobs.run_ingest(spark, data_dir, [ingest.TRIP_SINK, ingest.QUARANTINE_SINK])[ingest.TRIP_SINK]
    return panels.dashboard_panels(recent_slice(ingest.read_store(spark, path, ingest.TRIP_SINK), filters.DASHBOARD_SPAN))
