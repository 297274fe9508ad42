"""Predicting how long a trip takes from its route, start time, passengers and vendor."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.times import utc_hour_of_day
from tripline.operators.geo import with_point
from tripline.operators.model import first_held_out

EARTH_KM = 6371.0088
PREDICTIONS = "id string, pickup_datetime timestamp, trip_duration int, predicted_duration double"
CATEGORIES = {"hour": 24, "weekday": 7, "vendor": 6, "passengers": 10}
NUMBERS = ["distance", "distance_squared", "unlocated"]


def great_circle_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    half = [F.pow(F.sin(F.radians(b - a) / 2), 2) for a, b in ((lat1, lat2), (lon1, lon2))]
    chord = half[0] + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half[1]
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def described(trips: DataFrame) -> DataFrame:
    """Trips with what the model reads; trips without two valid points have no distance and are marked `unlocated`."""
    located = with_point(with_point(trips, "pickup", "_plon", "_plat"), "dropoff", "_dlon", "_dlat")
    distance = F.log1p(great_circle_km(*map(F.col, ("_plon", "_plat", "_dlon", "_dlat"))))

    def category(value: Column, name: str) -> Column:
        # The last number of each stands for missing and unusual values.
        other = CATEGORIES[name] - 1
        return F.when(value.between(0, other), value).otherwise(other).cast("double").alias(name)

    return located.select(
        "id", "pickup_datetime", "trip_duration", F.coalesce(distance, F.lit(0.0)).alias("distance"),
        F.coalesce(distance * distance, F.lit(0.0)).alias("distance_squared"), distance.isNull().cast("double").alias("unlocated"),
        category(utc_hour_of_day(F.col("pickup_datetime")), "hour"),
        category(F.pmod(F.floor(F.unix_seconds("pickup_datetime") / 86400), F.lit(7)), "weekday"),
        category(F.col("vendor_id"), "vendor"), category(F.col("passenger_count"), "passengers"),
        F.log1p(F.greatest("trip_duration", F.lit(0)).cast("double")).alias("log_duration"))


def predict_trip_durations(trips: DataFrame, holdout_days: int = 28) -> DataFrame:
    """Learn from earlier trips and predict those picked up in the last `holdout_days` days.

    A linear model of the logarithm of the duration, fitted in one pass over the earlier trips.  Its terms are
    the logarithm of the distance and its square, and levels for each hour, weekday, vendor and number of
    passengers.  Trips without a pickup time or a duration take no part; without earlier trips there are no rows.
    """
    usable = trips.where(F.col("pickup_datetime").isNotNull() & F.col("trip_duration").isNotNull())
    cut = first_held_out(usable, holdout_days)
    earlier = usable.where(F.col("pickup_datetime") <= cut)
    if earlier.isEmpty():
        return trips.sparkSession.createDataFrame([], PREDICTIONS)
    levels = [f"{name}_level" for name in CATEGORIES]
    # Levels that no earlier trip has are kept, as one of their own.
    stages = [OneHotEncoder(inputCols=list(CATEGORIES), outputCols=levels, handleInvalid="keep"),
              VectorAssembler(inputCols=NUMBERS + levels, outputCol="features"),
              LinearRegression(labelCol="log_duration", predictionCol="log_prediction", regParam=1e-6, solver="normal")]
    model = Pipeline(stages=stages).fit(described(earlier))
    seconds = F.expm1(F.least(F.greatest("log_prediction", F.lit(0.0)), F.lit(30.0)))
    return model.transform(described(usable.where(F.col("pickup_datetime") > cut))).select(
        "id", "pickup_datetime", "trip_duration", seconds.alias("predicted_duration"))
