"""Predicted durations against a least-squares line on the distance alone."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripline.operators import prediction
from tripline.operators.geo import with_point
from tripline.sources.tables import read_trip_store


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_predictions_are_as_good_as_a_line(spark, data_root, folder):
    trips = read_trip_store(spark, f"{data_root}/{folder}")
    usable = trips.where("pickup_datetime is not null and trip_duration is not null")
    cut = usable.agg(F.max("pickup_datetime") - F.expr("interval 672 hours")).first()[0]
    found = prediction.predict_trip_durations(trips)
    assert found.count() == usable.where(F.col("pickup_datetime") > cut).count() > 0
    assert found.where("predicted_duration is null or isnan(predicted_duration) or predicted_duration < 0 or predicted_duration > 1e15").isEmpty()

    located = with_point(with_point(usable, "pickup", "a", "b"), "dropoff", "c", "d").where("a is not null and c is not null")
    km = prediction.great_circle_km(*map(F.col, "abcd"))
    known = located.select("id", "pickup_datetime", "trip_duration", F.log1p(km).alias("x"),
                           F.log1p(F.greatest("trip_duration", F.lit(0)).cast("double")).alias("y"), (F.col("pickup_datetime") > cut).alias("late"))
    rows = known.toPandas()
    line = np.polyfit(rows.x[~rows.late], rows.y[~rows.late], 1)
    error = np.sqrt(((np.polyval(line, rows.x) - rows.y)[rows.late] ** 2).mean())
    keys = ["id", "pickup_datetime", "trip_duration"]
    ours = known.where("late").distinct().join(found.distinct(), keys).select((F.log1p("predicted_duration") - F.col("y")).alias("e")).toPandas()
    assert np.sqrt((ours.e ** 2).mean()) <= 1.05 * error


def test_without_earlier_trips_there_is_nothing_to_learn(spark, sf001):
    assert prediction.predict_trip_durations(read_trip_store(spark, sf001).limit(0)).count() == 0
