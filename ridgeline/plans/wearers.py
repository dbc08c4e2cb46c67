"""How wearers change over time: the lifestyle that held on a day, groups of wearers with
similar measures, and who is about to stop wearing the tracker."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.parse import calendar_date
from ridgeline.ml import tracking
from ridgeline.plans.daily import (DEFAULT_DEVICE, LATEST_ROWS_SQL, is_default_device, latest_rows,
                                   typed_uploads)
from ridgeline.plans.tracker import PROFILE_FEATURES, build_profiles, read_raw_metrics
from ridgeline.session import fresh_path

# ------------------------------------------------------------- lifestyle history


def lifestyle_periods(rows: DataFrame) -> DataFrame:
    """The periods in which each device's lifestyle stayed the same, by its daily rows.

    ``rows`` has one row per device and day. A period lasts until the next one begins, so
    each day from the first row on lies in exactly one. Rows without a lifestyle or a
    calendar date are passed over. Everything after the first shuffle stays with the device.
    """
    by_day = Window.partitionBy("device_id").orderBy("day")
    periods = (rows.select("device_id", calendar_date("dte").alias("day"), "lifestyle")
               .where("day IS NOT NULL AND lifestyle IS NOT NULL")
               .withColumn("begins", (~F.col("lifestyle").eqNullSafe(F.lag("lifestyle").over(by_day))).cast("int"))
               .withColumn("period", F.sum("begins").over(by_day))
               .groupBy("device_id", "period")
               .agg(F.min("day").alias("valid_from"), F.first("lifestyle").alias("lifestyle"),
                    F.count("*").alias("days")))
    following = F.lead("valid_from").over(Window.partitionBy("device_id").orderBy("period"))
    return periods.select("device_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "lifestyle", "days")


def lifestyle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wearer's lifestyle periods by the latest values of each day."""
    rows = typed_uploads(read_raw_metrics(spark, data_dir)).where(~is_default_device())
    return lifestyle_periods(latest_rows(rows))


LIFESTYLE_HISTORY_SQL = f"""WITH {LATEST_ROWS_SQL},
days AS (
  SELECT device_id, CAST(dte AS DATE) AS day, lifestyle FROM latest
  WHERE lifestyle IS NOT NULL AND regexp_full_match(dte, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
    AND TRY_CAST(dte AS DATE) IS NOT NULL),
islands AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY day)
            - row_number() OVER (PARTITION BY device_id, lifestyle ORDER BY day) AS island FROM days),
periods AS (
  SELECT device_id, min(day) AS valid_from, lifestyle, count(*) AS days
  FROM islands GROUP BY device_id, lifestyle, island)
SELECT p.device_id, p.valid_from,
       (SELECT min(q.valid_from) - 1 FROM periods q
        WHERE q.device_id IS NOT DISTINCT FROM p.device_id AND q.valid_from > p.valid_from) AS valid_to,
       p.lifestyle, p.days
FROM periods p"""


# ---------------------------------------------------------------------- segments

def segment_profiles(profiles: DataFrame, k: int = 4, starts: int = 20) -> DataFrame:
    """Divide devices into ``k`` segments with similar mean measures (k-means).

    Means are standardised first. The best of several short runs from random starts is
    continued until the centres stand still. Segments are numbered by falling mean steps,
    and ``distance`` leads to the mean of the segment. With at most ``k`` different profiles,
    each of them is a segment.
    """
    profiles = profiles.dropna(subset=PROFILE_FEATURES)
    different = profiles.select(PROFILE_FEATURES).distinct().limit(k + 1).count()
    if different == 0:
        return profiles.select("device_id", F.lit(None).cast("int").alias("segment"), "lifestyle",
                               F.lit(None).cast("double").alias("distance"))
    if different <= k:
        order = Window.orderBy(*[F.desc(c) for c in reversed(PROFILE_FEATURES)])
        # No more than k rows, one for each different profile.
        kinds = profiles.select(PROFILE_FEATURES).distinct().withColumn("segment", F.row_number().over(order))
        return profiles.join(F.broadcast(kinds), PROFILE_FEATURES).select(
            "device_id", "segment", "lifestyle", F.lit(0.0).alias("distance"))
    scaled = Pipeline(stages=[
        VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="means"),
        StandardScaler(inputCol="means", outputCol="features", withMean=True, withStd=True),
    ]).fit(profiles).transform(profiles).select("device_id", "lifestyle", "mean_steps", "features").persist()
    cost = {seed: KMeans(k=k, seed=seed, maxIter=20, tol=1e-2).fit(scaled).summary.trainingCost
            for seed in range(starts)}
    best = KMeans(k=k, seed=min(cost, key=cost.get), maxIter=200, tol=1e-6).fit(scaled)
    placed = best.transform(scaled).withColumn("at", vector_to_array("features"))
    size = len(PROFILE_FEATURES)
    # One row per segment.
    centres = placed.groupBy("prediction").agg(
        F.array(*[F.avg(F.col("at")[i]) for i in range(size)]).alias("centre"),
        F.avg("mean_steps").alias("steps")).withColumn(
        "segment", F.row_number().over(Window.orderBy(F.desc("steps"), "centre")))
    apart = F.sqrt(sum(((F.col("at")[i] - F.col("centre")[i]) ** 2 for i in range(size)), F.lit(0.0)))
    return placed.join(F.broadcast(centres), "prediction").select(
        "device_id", "segment", "lifestyle", apart.alias("distance"))


def wearer_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Segments of all devices but the shared default one; lifestyles play no part in them."""
    return segment_profiles(build_profiles(spark, data_dir).where(F.col("device_id") != DEFAULT_DEVICE), k)


# ------------------------------------------------------------------ lapsing wearers

SCORE_DAY, TRAIN_DAY = "2022-06-05", "2022-05-08"
#: Days without a row after which a wearer counts as lapsed, and days in which a current
#: wearer has one.
SPAN = 28
LAPSE_FEATURES = ["since_last", "since_upload", "since_first", "days_7", "days_14", "days_28", "days_84", "delay"]


def _day_end(day: str) -> Column:
    after = dt.date.fromisoformat(day) + dt.timedelta(1)
    return F.lit(f"{after} 00:00:00+00:00").cast("timestamp")


def _as_known_on(day: str) -> Column:
    """What the rows known at the end of ``day`` say about a device."""
    known = (F.col("day") <= F.lit(day).cast("date")) & (F.col("arrived") < _day_end(day))
    ago = F.when(known, F.datediff(F.lit(day).cast("date"), "day"))
    waited = F.when(known, (F.unix_seconds(_day_end(day)) - F.unix_seconds("arrived")) / 86400)
    return F.struct(
        F.min(ago).alias("since_last"), F.min(waited).alias("since_upload"), F.max(ago).alias("since_first"),
        *[F.count_if(ago < n).alias(f"days_{n}") for n in (7, 14, 28, 84)],
        F.avg(F.when(ago < 84, ago - waited)).alias("delay"))


def _lapsed(day: str, uploaded_by: str | None = None) -> Column:
    """Whether none of the rows (uploaded by then) is dated in the ``SPAN`` days after ``day``."""
    after = F.datediff("day", F.lit(day).cast("date")).between(1, SPAN)
    if uploaded_by:
        after &= F.col("arrived") < _day_end(uploaded_by)
    return F.count_if(after) == 0


def wearer_states(rows: DataFrame, train_day: str, score_day: str) -> DataFrame:
    """One row per device: ``train`` and ``score`` (what was known on either day), ``lapsed_then``
    (after the first, as far as known on the second) and ``lapsed`` (after the second).

    A day counts from the first of its rows to arrive, so repeated and corrected rows don't.
    """
    days = (rows.where(~is_default_device()).select("device_id", calendar_date("dte").alias("day"), "uploaded_at")
            .where("day IS NOT NULL").groupBy("device_id", "day").agg(F.min("uploaded_at").alias("arrived")))
    return days.groupBy("device_id").agg(
        _as_known_on(train_day).alias("train"), _lapsed(train_day, score_day).alias("lapsed_then"),
        _as_known_on(score_day).alias("score"), _lapsed(score_day).alias("lapsed"))


def fit_lapses(current: DataFrame) -> PipelineModel:
    """Boosted trees for ``lapsed`` (0 or 1) by what is known of a current wearer."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=LAPSE_FEATURES, outputCol="features"),
        GBTClassifier(labelCol="lapsed", maxIter=30, maxDepth=3, stepSize=0.2, minInstancesPerNode=10, seed=7),
    ]).fit(current)


def predict_lapsing_wearers(spark: SparkSession, data_dir: str, score_day: str = SCORE_DAY,
                            train_day: str = TRAIN_DAY, workspace: str | None = None) -> DataFrame:
    """The probability that each wearer current on ``score_day`` stops wearing the tracker.

    The model learns from the wearers current on ``train_day`` and from nothing that was
    uploaded after ``score_day``; it is saved. If none or all of them lapsed, their share
    stands for the probability (0 if there were none), and nothing is saved.
    """
    base = workspace or fresh_path(spark, "lapses")
    wearer_states(read_raw_metrics(spark, data_dir), train_day, score_day).write.parquet(f"{base}/states")
    states = spark.read.parquet(f"{base}/states")
    train = states.where(F.col("train.since_last") < SPAN).select(
        "train.*", F.col("lapsed_then").cast("double").alias("lapsed"))
    current = states.where(F.col("score.since_last") < SPAN).select("device_id", "score.*", "lapsed")
    rate = train.agg(F.avg("lapsed")).first()[0] or 0.0
    if 0 < rate < 1:
        model = fit_lapses(train)
        tracking.save_model_version(model, f"{base}/models", "lapsing_wearers")
        features = model.transform(current.withColumnRenamed("lapsed", "outcome"))
        scored = features.select("*", vector_to_array("probability")[1].alias("chance"))
    else:
        scored = current.withColumnRenamed("lapsed", "outcome").withColumn("chance", F.lit(rate))
    return scored.select("device_id", F.col("since_last").alias("days_since_last"),
                         F.col("chance").alias("lapse_probability"), F.col("outcome").alias("lapsed"))
