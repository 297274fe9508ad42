"""Model jobs: feature assembly, fitting, scoring and the end-to-end training run."""

from tripline.operators import model, prediction
from tripline.session import run_dir, use_utc
from tripline.sources.tables import register_tables
from tripline.plans.store_jobs import _store


def assemble_features(spark, data_dir):
    return model.assemble_features(_store(spark, data_dir))


def _fit_and_save(spark, trips):
    """Fit the model and save it for later scoring; returns it, or None if there was nothing to learn from."""
    path = run_dir(spark, "duration_model")
    fitted = model.fit_duration_model(trips)
    if fitted:
        fitted.write().save(path)
    return fitted


def fit_duration_model(spark, data_dir):
    """Fit, save the model for scoring, and report its parameters."""
    trips = _store(spark, data_dir)
    return model.model_summary(_fit_and_save(spark, trips), model.training_rows(trips))


def evaluate_duration_model(spark, data_dir):
    """Fit on all but the last 28 days of pickups and measure on those."""
    return model.evaluate_duration_model(_store(spark, data_dir))


def score_trips(spark, data_dir):
    """Fit and save the model, then score its training rows into a table."""
    trips = _store(spark, data_dir)
    fitted = _fit_and_save(spark, trips)
    out = run_dir(spark, "scored_trips")
    model.score_trips(fitted, trips).write.parquet(out)
    return spark.read.parquet(out)


def train_duration_classifier(spark, data_dir):
    """Read the store by table name, fit, save the model and store every row's prediction."""
    use_utc(spark)
    register_tables(spark, data_dir, ["trip_data_full"])
    trips = spark.table("trip_data_full")
    fitted = _fit_and_save(spark, trips)
    out = run_dir(spark, "trip_predictions")
    model.score_trips(fitted, trips).write.parquet(out)
    return spark.read.parquet(out)


def predict_trip_durations(spark, data_dir):
    """Predict the durations of the last 28 days' trips from those before."""
    return prediction.predict_trip_durations(_store(spark, data_dir))
