"""The long-trip classifier against an independent Newton fit."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripline import schemas
from tripline.operators import model


def _newton(x, y):
    X = np.c_[np.ones_like(x), x]
    b = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        b += np.linalg.solve((X * (p * (1 - p))[:, None]).T @ X, X.T @ (y - p))
    return b


@pytest.mark.parametrize("planted", [False, True])
def test_fit_matches_newton(spark, sf001, planted):
    trips = spark.read.schema(schemas.TRIP_STORE).parquet(f"{sf001}/trip_data_full.parquet")
    threshold = 600
    if planted:
        # A planted dependence on the hour, so that predictions differ by hour.
        trips = trips.withColumn("trip_duration", F.col("trip_duration") + 40 * F.hour("pickup_datetime"))
        threshold = 1200
    rows = model.training_rows(trips, threshold).toPandas()
    b = _newton(rows.hour_feature.to_numpy(float), rows.label.to_numpy(float))
    fitted = model.fit_duration_model(trips, threshold)
    summary = model.model_summary(fitted, model.training_rows(trips, threshold)).first()
    assert summary.rows_used == len(rows)
    assert summary.intercept == pytest.approx(b[0], rel=1e-4, abs=1e-5)
    assert summary.coefficient == pytest.approx(b[1], rel=1e-4, abs=1e-5)
    scored = model.score_trips(fitted, trips, threshold).toPandas()
    assert len(scored) == len(rows)
    p = 1 / (1 + np.exp(-(b[0] + b[1] * scored.hour_feature.to_numpy(float))))
    assert np.allclose(scored.probability.to_numpy(), p, rtol=1e-4)
    assert ((scored.probability > 0.5).astype(int) == scored.prediction).all()


def test_assembled_features(spark):
    df = spark.createDataFrame([(None, 1), (None, None)], "pickup_datetime timestamp, trip_duration int")
    df = df.union(spark.sql("SELECT TIMESTAMP'2025-03-14 17:24:55' AS pickup_datetime, 700 AS trip_duration"))
    out = model.assemble_features(df).collect()
    assert [(list(r.features), r.label) for r in out] == [([17.0], 1)]


def test_saved_model_scores_like_the_fitted_one(spark, sf001, scratch):
    from pyspark.ml import PipelineModel

    trips = spark.read.schema(schemas.TRIP_STORE).parquet(f"{sf001}/trip_data_full.parquet")
    fitted = model.fit_duration_model(trips)
    fitted.write().overwrite().save(f"{scratch}/model")
    a = model.score_trips(fitted, trips).orderBy("hour_feature", "label").collect()
    b = model.score_trips(PipelineModel.load(f"{scratch}/model"), trips).orderBy("hour_feature", "label").collect()
    assert a == b


def test_a_store_without_usable_rows_has_no_model(spark):
    trips = spark.createDataFrame([(None, None)], "pickup_datetime timestamp, trip_duration int")
    fitted = model.fit_duration_model(trips)
    assert fitted is None
    assert [tuple(r) for r in model.model_summary(fitted, model.training_rows(trips)).collect()] == [(None, None, 0)]
    scored = model.score_trips(fitted, trips)
    assert scored.columns == ["hour_feature", "label", "probability", "prediction"] and scored.count() == 0
