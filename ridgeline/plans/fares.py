"""A model of taxi fares by distance, time, holiday and weather.

Fares grow with the distance almost evenly. Boosted trees learn the rest, and as a missing
value is simply another branch to them, no trip is left out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.ml import tracking
from ridgeline.operators.evaluation import regression_errors
from ridgeline.operators.splits import weighted_split
from ridgeline.plans.taxi import TRIP_COLUMNS, TRIPS
from ridgeline.session import fresh_path
from ridgeline.sources.files import read_dataset

FARE = "totalAmount"
HOLIDAY = "normalizeHolidayName"
NUMBERS = [c for c in TRIP_COLUMNS if c not in (FARE, HOLIDAY)]
#: Stands for a missing number: less than any real one, so a tree can part it from them.
MISSING = -1000.0
SPLIT_WEIGHTS = (0.7, 0.3)
SPLIT_SEED = 42


def split_trips(trips: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Paid trips, marked 'train' or 'test'; trips that are equal in everything share a side."""
    paid = trips.select(TRIP_COLUMNS).where(F.col(FARE) > 0)
    # A null and an empty text must not look the same to the hash.
    told = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in TRIP_COLUMNS]
    return weighted_split(paid.withColumn("_trip", F.concat_ws("\n", *told)), ["_trip"], SPLIT_WEIGHTS, seed).drop("_trip")


def fit_fares(train: DataFrame, trees: int = 30, depth: int = 3, seed: int = 7) -> PipelineModel:
    """A line by distance, and boosted trees for what the fare lies above or below it.

    Trips without a distance start from the mean fare. Holidays are numbered by how many
    training trips fall on them.
    """
    fare, distance = F.col(FARE), F.col("tripDistance")
    line = train.agg(F.avg(fare).alias("mean"), F.regr_slope(fare, distance).alias("slope"),
                     F.regr_intercept(fare, distance).alias("start")).first()
    start, slope = (line["mean"], 0.0) if line["slope"] is None else (line["start"], line["slope"])
    by_distance = f"coalesce({start!r}D + {slope!r}D * tripDistance, {line['mean']!r}D)"
    numbers = ", ".join(f"coalesce(cast({c} AS double), {MISSING}) AS _{c}" for c in NUMBERS)
    return Pipeline(stages=[
        StringIndexer(inputCol=HOLIDAY, outputCol="_holiday_code", handleInvalid="keep"),
        # The sum drops the list of holidays from the column, which would limit their number.
        SQLTransformer(statement=f"SELECT *, {numbers}, _holiday_code + 0.0 AS _holiday FROM __THIS__"),
        VectorAssembler(inputCols=[*[f"_{c}" for c in NUMBERS], "_holiday"], outputCol="_features"),
        GBTRegressor(featuresCol="_features", labelCol="_rest", predictionCol="_extra", maxIter=trees,
                     maxDepth=depth, minInstancesPerNode=20, seed=seed),
        SQLTransformer(statement=f"SELECT *, {by_distance} + _extra AS prediction FROM __THIS__"),
    ]).fit(train.withColumn("_rest", fare - F.expr(by_distance)))


def taxi_fare_model(spark: SparkSession, data_dir: str, trees: int = 30, depth: int = 3,
                    workspace: str | None = None) -> DataFrame:
    """Every paid trip with its side of the split and the fare that the model predicts.

    The model learns from the training trips only. It is saved, and the run recorded with
    its parameters and its errors on the test trips. Without training trips the predicted
    fare is 0, and nothing is saved.
    """
    base = workspace or fresh_path(spark, "taxi-fares")
    # Stored once, as every tree is fitted in passes over the same trips.
    split_trips(read_dataset(spark, data_dir, TRIPS)).write.parquet(f"{base}/trips")
    trips = spark.read.parquet(f"{base}/trips")
    train = trips.where("split = 'train'")
    if train.isEmpty():
        return trips.withColumn("prediction", F.lit(0.0))
    model = fit_fares(train, trees, depth)
    predicted = model.transform(trips).select(*TRIP_COLUMNS, "split", "prediction")
    errors = regression_errors(predicted.where("split = 'test'"), FARE, "prediction").first()
    _version, path = tracking.save_model_version(model, f"{base}/models", "taxi_fare")
    tracking.record_run(spark, f"{base}/runs", {"trees": trees, "depth": depth},
                        {k: errors[k] for k in ("rmse", "mae", "r2")}, tracking.schema_text(trips, TRIP_COLUMNS), path)
    return predicted
