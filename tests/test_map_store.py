"""The trip store's copy for maps: same trips in a view, most of the store unread."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tripline.operators import filters
from tripline.session import setting
from tripline.sources import map_store
from tripline.sources.tables import read_trip_store

# Around an airport, away from the centre where most trips start.
SMALL_BOX = (-73.89, 40.76, -73.86, 40.78)


@pytest.fixture(scope="module")
def store(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("maps") / "store")
    # So few trips would all go into one file.
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        map_store.write_map_store(read_trip_store(spark, sf001), path)
    return path


@pytest.mark.parametrize("box", [SMALL_BOX, filters.SAVED_VIEW_BOX, (10.0, 10.0, 11.0, 11.0)])
@pytest.mark.parametrize("point", ["pickup", "dropoff"])
def test_views_hold_the_same_trips(spark, sf001, store, box, point):
    expected = filters.viewport_filter(read_trip_store(spark, sf001), point, box)
    assert Counter(map(tuple, map_store.trips_in_view(spark, store, point, box).collect())) == Counter(map(tuple, expected.collect()))


def test_a_small_view_touches_few_files(spark, store):
    plan = map_store.trips_in_view(spark, store, box=SMALL_BOX)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(pickup_l" in plan
    touched = rows = 0
    for file in {f.removeprefix("file:") for f in spark.read.parquet(store).inputFiles()}:
        meta = pq.ParquetFile(file).metadata
        for group in (meta.row_group(i) for i in range(meta.num_row_groups)):
            spans = {group.column(i).path_in_schema: group.column(i).statistics for i in range(group.num_columns)}
            lon, lat = spans["pickup_lon"], spans["pickup_lat"]
            rows += group.num_rows
            if lon.has_min_max and lon.max >= SMALL_BOX[0] and lon.min <= SMALL_BOX[2] and lat.max >= SMALL_BOX[1] and lat.min <= SMALL_BOX[3]:
                touched += group.num_rows
    assert 0 < touched < 0.5 * rows
