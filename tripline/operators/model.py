"""The long-trip classifier: logistic regression of a long-trip label on pickup hour.

Training rows have a pickup time and a duration; the label is
`trip_duration > threshold`.  The only feature is the hour of day (0-23), so
the training set collapses to at most 48 distinct (hour, label) rows.  The fit
aggregates those rows with their counts on the executors and trains MLlib's
LogisticRegression with the count as instance weight: the same maximum-
likelihood solution as fitting every row, at a fixed cost however many trips
there are.  Scoring is a narrow map over all rows.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.times import utc_hour_of_day

DEFAULT_THRESHOLD = 600


def training_rows(trips: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """(hour_feature, label) for every trip with a pickup time and a duration."""
    return (trips.where(F.col("pickup_datetime").isNotNull() & F.col("trip_duration").isNotNull())
            .select(utc_hour_of_day(F.col("pickup_datetime")).alias("hour_feature"),
                    (F.col("trip_duration") > F.lit(threshold)).cast("int").alias("label")))


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=["hour_feature"], outputCol="features")


def assemble_features(trips: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The one-element feature vector (as an array for display) and the label."""
    vec = _assembler().transform(training_rows(trips, threshold))
    return vec.select(vector_to_array("features").alias("features"), "label")


def fit_duration_model(trips: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> PipelineModel | None:
    """Unregularized maximum-likelihood fit on the weighted (hour, label) counts; None without training rows."""
    counts = _weighted(trips, threshold)
    weighted = trips.sparkSession.createDataFrame(counts.collect(), counts.schema)
    return None if weighted.isEmpty() else _fit(weighted)


def _weighted(trips: DataFrame, threshold: int) -> DataFrame:
    """At most 48 rows: how many training rows each (hour, label) has."""
    return (training_rows(trips, threshold).groupBy("hour_feature", "label")
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def _fit(weighted: DataFrame) -> PipelineModel:
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            regParam=0.0, elasticNetParam=0.0, standardization=False,
                            family="binomial", maxIter=1000, tol=1e-12)
    return Pipeline(stages=[_assembler(), lr]).fit(weighted)


def model_summary(model: PipelineModel | None, rows_used: DataFrame) -> DataFrame:
    """One row: coefficient, intercept (NULL without a model) and the number of training rows."""
    lr = model.stages[-1] if model else None
    fitted = {"coefficient": lr and float(lr.coefficients[0]), "intercept": lr and float(lr.intercept)}
    return rows_used.agg(F.count(F.lit(1)).alias("rows_used")).select(
        *[F.lit(value).cast("double").alias(name) for name, value in fitted.items()], "rows_used")


def score_trips(model: PipelineModel | None, trips: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """hour_feature, label, the fitted probability of a long trip and the predicted class.

    Without training rows there is no model and nothing to score.
    """
    rows = training_rows(trips, threshold)
    if model is None:
        return rows.limit(0).select("hour_feature", "label", F.lit(0.0).alias("probability"), F.lit(0).alias("prediction"))
    scored = model.transform(rows)
    p = vector_to_array("probability")[1]
    return scored.select("hour_feature", "label", p.alias("probability"),
                         (p > F.lit(0.5)).cast("int").alias("prediction"))


def first_held_out(trips: DataFrame, holdout_days: int) -> Column:
    """The time after which pickups are kept for testing: `holdout_days` days before the latest one with a duration."""
    latest = trips.where(F.col("trip_duration").isNotNull()).agg(F.unix_micros(F.max("pickup_datetime"))).first()[0]
    return F.timestamp_micros(F.lit((latest or 0) - holdout_days * 86_400_000_000))


EVALUATION = "train_rows long, test_rows long, log_loss double, baseline_log_loss double, auc double"


def evaluate_duration_model(trips: DataFrame, threshold: int = DEFAULT_THRESHOLD, holdout_days: int = 28) -> DataFrame:
    """Fit on earlier trips and measure on those picked up in the last `holdout_days` days.

    One row: the sizes of both sets, the mean log loss of the model and of a baseline that
    knows only the training labels' shares, and the area under the ROC curve (ties count
    half).  Measures that lack the rows they need are NULL.  Both sets are counted by hour
    and label first, so everything after the two scans works on at most 48 rows.
    """
    spark = trips.sparkSession
    cut = first_held_out(trips, holdout_days)
    counts = _weighted(trips.where(F.col("pickup_datetime") <= cut), threshold)
    train = spark.createDataFrame(counts.collect(), counts.schema)
    test = _weighted(trips.where(F.col("pickup_datetime") > cut), threshold)
    by_label = {r.label: r.n for r in train.groupBy("label").agg(F.sum("weight").alias("n")).collect()}
    train_rows = sum(by_label.values())
    if not train_rows:
        test_rows = test.agg(F.sum("weight")).first()[0] or 0
        return spark.createDataFrame([(0, int(test_rows), None, None, None)], EVALUATION)

    def loss(p):
        return F.when(p > 0, -F.ln(p)).otherwise(F.lit(float("inf"))) * F.col("weight")

    is_long, p = F.col("label") == 1, vector_to_array("probability")
    share = F.when(is_long, by_label.get(1, 0.0) / train_rows).otherwise(by_label.get(0, 0.0) / train_rows)
    by_score = (_fit(train).transform(test).groupBy(p[1].alias("score"))
                .agg(F.sum(F.when(is_long, F.col("weight")).otherwise(0.0)).alias("long"),
                     F.sum(F.when(is_long, 0.0).otherwise(F.col("weight"))).alias("short"),
                     F.sum(loss(F.when(is_long, p[1]).otherwise(p[0]))).alias("loss"),
                     F.sum(loss(share)).alias("baseline_loss")))
    lower = F.sum("short").over(Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1))
    n = F.sum(F.col("long") + F.col("short"))
    return (by_score.withColumn("won", F.col("long") * (F.coalesce(lower, F.lit(0.0)) + F.col("short") / 2))
            .agg(F.lit(int(train_rows)).cast("long").alias("train_rows"),
                 F.coalesce(n, F.lit(0.0)).cast("long").alias("test_rows"),
                 (F.sum("loss") / n).alias("log_loss"), (F.sum("baseline_loss") / n).alias("baseline_log_loss"),
                 F.try_divide(F.sum("won"), F.sum("long") * F.sum("short")).alias("auc")))


# Reference SQL of the assembled training rows, over a table named trip_data_full.
ASSEMBLE_FEATURES_SQL = f"""
SELECT [CAST(hour(pickup_datetime) AS DOUBLE)] AS features,
       CAST(trip_duration > {DEFAULT_THRESHOLD} AS INTEGER) AS label
FROM trip_data_full WHERE pickup_datetime IS NOT NULL AND trip_duration IS NOT NULL
"""
