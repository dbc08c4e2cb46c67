"""Health-tracker modelling: least-squares labs, logistic and tree classifiers,
a budgeted classifier search, lifestyle prediction for users who gave none,
and the end-to-end sedentary classification project.

Inputs are the per-device tables of :mod:`ridgeline.plans.tracker`, which
hold one row per device (or per device and row lifestyle), so model fitting
works on a table whose size is the number of devices, not of daily rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.parse import calendar_date
from ridgeline.ml import classify, linear, tracking
from ridgeline.operators import evaluation, features, splits
from ridgeline.plans.stats import PROFILES_SQL, sedentary_baseline_report
from ridgeline.plans.tracker import (MEAN_FEATURES, PROFILE_FEATURES, SEDENTARY,
                                     build_profiles, metric_means, persist_user_split,
                                     read_users, split_users, typed_metrics)
from ridgeline.session import fresh_path
from ridgeline.sinks.tables import save_at_location

# Candidate feature sets of the least-squares lab, in the order they are reported.
LINEAR_LAB_SETS = [
    ["mean_bmi"], ["mean_active_heartrate"], ["mean_resting_heartrate"], ["mean_vo2"],
    ["mean_bmi", "mean_active_heartrate"],
    ["mean_active_heartrate", "mean_resting_heartrate"],
    ["mean_active_heartrate", "mean_vo2"],
    ["mean_active_heartrate", "mean_bmi", "mean_vo2"],
    ["mean_active_heartrate", "mean_bmi", "mean_vo2", "mean_resting_heartrate"],
]
# Feature sets compared on training and test users.
GENERALIZATION_SETS = LINEAR_LAB_SETS[5:]
# Feature sets of the logistic lab.
LOGISTIC_LAB_SETS = LINEAR_LAB_SETS[:5]
SEARCH_SEED = 50
SEARCH_WEIGHTS = (0.7, 0.3)


def _named(sets: list[list[str]]) -> dict[str, list[str]]:
    return {",".join(s): s for s in sets}


# ----------------------------------------------------------- least squares

def linear_regression_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of device mean steps on each candidate feature set, ranked by R²."""
    prof = build_profiles(spark, data_dir)
    fits = linear.least_squares_by_sets(prof, "mean_steps", _named(LINEAR_LAB_SETS))
    return fits.orderBy(F.col("r2").desc_nulls_last(), "feature_set")


def profiles_with_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device profiles with their user's side of the persisted split."""
    sides = split_users(spark, data_dir).select("device_id", "split")
    return build_profiles(spark, data_dir).join(sides, "device_id")


def model_generalization_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fits on training users scored on both sides, to expose overfitting."""
    prof = profiles_with_side(spark, data_dir).cache()
    try:
        sets = _named(GENERALIZATION_SETS)
        moments = linear.moments_by_set(prof.where(F.col("split") == "train"), "mean_steps", sets)
        fits = {name: linear.solve_least_squares(m) for name, m in moments.items()}
        scored = linear.score_fits(prof, "mean_steps", sets, fits, "split")
        return spark.createDataFrame(scored.collect(), scored.schema)
    finally:
        prof.unpersist()


# -------------------------------------------------------------- logistic

def sedentary_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with a known lifestyle and complete features, y = 1 for sedentary."""
    prof = build_profiles(spark, data_dir).where(F.col("lifestyle").isNotNull())
    for f in PROFILE_FEATURES:
        prof = prof.where(F.col(f).isNotNull())
    return prof.withColumn("y", (F.col("lifestyle") == SEDENTARY).cast("double"))


def logistic_regression_l2(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """L2-penalised (C = 1) logistic model of being sedentary; one row per term.

    Fitted by distributed Newton iterations, so the coefficients are the
    exact minimiser of sum(log-loss) + ||w||² / 2 to machine precision.
    """
    fit = classify.newton_logistic(sedentary_frame(spark, data_dir), "y", PROFILE_FEATURES, c)
    n = fit["n"]
    rows = [("intercept", fit["intercept"], n)]
    rows += [(f, w, n) for f, w in zip(PROFILE_FEATURES, fit["coefficients"])]
    return spark.createDataFrame(rows, "term string, coefficient double, n bigint")


def lifestyle_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with a known lifestyle and its alphabetical class code as ``label``."""
    prof = build_profiles(spark, data_dir).where(F.col("lifestyle").isNotNull())
    codes = features.label_codes(read_users(spark, data_dir), "lifestyle", "_code")
    return prof.join(codes, "lifestyle").withColumn(
        "label", F.col("_code").cast("double")).drop("_code")


def logistic_regression_lab(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Penalised multinomial logistic model per feature set, with training accuracy."""
    coded = lifestyle_coded(spark, data_dir).cache()
    try:
        rows = []
        for feats in LOGISTIC_LAB_SETS:
            model, n = classify.fit_logistic(coded, "label", feats, c, family="multinomial")
            acc = evaluation.accuracy(model.transform(coded), "label", "prediction").first()
            rows.append((",".join(feats), n, acc["accuracy"]))
        return spark.createDataFrame(rows, "feature_set string, n bigint, accuracy double")
    finally:
        coded.unpersist()


def logistic_regression_multinomial(spark: SparkSession, data_dir: str,
                                    seed: int = SEARCH_SEED) -> DataFrame:
    """Unpenalised multinomial lifestyle model on per-device means; train and test accuracy."""
    means = metric_means(spark, data_dir).where(F.col("lifestyle").isNotNull())
    for f in MEAN_FEATURES:
        means = means.where(F.col(f).isNotNull())
    index = features.label_frequency_index(means, "lifestyle", "label", "_n").drop("_n")
    rows = splits.weighted_split(means.join(index, "lifestyle"),
                                 ["device_id", "lifestyle"], SEARCH_WEIGHTS, seed).cache()
    try:
        train = rows.where(F.col("split") == "train")
        model, _n = classify.fit_logistic(train, "label", MEAN_FEATURES, None,
                                          family="multinomial", max_iter=500)
        scored = model.transform(rows).withColumn(
            "hit", (F.col("prediction") == F.col("label")).cast("double"))
        out = scored.agg(
            F.count_if(F.col("split") == "train").alias("n_train"),
            F.count_if(F.col("split") == "test").alias("n_test"),
            F.avg(F.when(F.col("split") == "train", F.col("hit"))).alias("train_accuracy"),
            F.avg(F.when(F.col("split") == "test", F.col("hit"))).alias("test_accuracy"))
        return spark.createDataFrame(out.collect(), out.schema)
    finally:
        rows.unpersist()


# ------------------------------------------------------------------ trees

def decision_tree_lab(spark: SparkSession, data_dir: str, max_depth: int = 5) -> DataFrame:
    """Gini tree of lifestyle on device means, fitted on training users.

    Returns the test confusion counts (actual, predicted, n) with the test
    accuracy repeated on every row.
    """
    coded = lifestyle_coded(spark, data_dir)
    sides = split_users(spark, data_dir).select("device_id", "split")
    rows = coded.join(sides, "device_id")
    for f in PROFILE_FEATURES:
        rows = rows.where(F.col(f).isNotNull())
    rows = rows.cache()
    try:
        tree = Pipeline(stages=[classify.assembler(PROFILE_FEATURES),
                                classify.decision_tree("label", max_depth)])
        model = tree.fit(rows.where(F.col("split") == "train"))
        codes = features.label_codes(read_users(spark, data_dir), "lifestyle", "_code")
        test = model.transform(rows.where(F.col("split") == "test")).join(
            codes.select(F.col("lifestyle").alias("predicted_lifestyle"),
                         F.col("_code").cast("double").alias("prediction")),
            "prediction", "left")
        labels = [r[0] for r in codes.orderBy("_code").select("lifestyle").collect()]
        pairs = test.select(F.col("lifestyle").alias("actual"),
                            F.col("predicted_lifestyle").alias("predicted"))
        counts = evaluation.confusion_counts(pairs, labels)
        acc = evaluation.accuracy(test, "label", "prediction").select(
            F.col("accuracy").alias("test_accuracy"))
        out = counts.crossJoin(acc)
        return spark.createDataFrame(out.collect(), out.schema)
    finally:
        rows.unpersist()


# ------------------------------------------------------------ model search

def select_classifier(spark: SparkSession, data_dir: str, max_trials: int = 10,
                      timeout_minutes: float = 5.0, seed: int = SEARCH_SEED,
                      workspace: str | None = None) -> DataFrame:
    """Try candidate lifestyle classifiers within a trial and time budget; leaderboard.

    The best fitted model is saved to the model registry under the workspace.
    """
    base = workspace or fresh_path(spark, "classifier-search")
    coded = lifestyle_coded(spark, data_dir)
    for f in PROFILE_FEATURES:
        coded = coded.where(F.col(f).isNotNull())
    rows = splits.weighted_split(coded, ["device_id"], SEARCH_WEIGHTS, seed)
    board, best = classify.search_classifiers(
        rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"),
        "label", PROFILE_FEATURES, max_trials, timeout_minutes * 60.0)
    if best is not None:
        tracking.save_model_version(best, f"{base}/models", "lifestyle_classifier")
    best_acc = max((r[3] for r in board if r[3] is not None), default=None)
    best_trial = next((r[0] for r in board if r[3] == best_acc), None)
    out = [(t, fam, settings, acc, t == best_trial) for t, fam, settings, acc in board]
    return spark.createDataFrame(
        out, "trial int, model_family string, settings string, validation_accuracy double, "
             "best boolean")


# -------------------------------------------------- predicting missing labels

def lifestyle_model(label: str = "label", n_rows: int = 1):
    """Standardised features feeding a lightly penalised multinomial logistic model."""
    return [StandardScaler(inputCol="features", outputCol="scaled", withMean=True),
            LogisticRegression(featuresCol="scaled", labelCol=label, family="multinomial",
                               regParam=1e-4, maxIter=300, tol=1e-9)]


def lifestyle_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out check of the missing-lifestyle model: fit on training users, score test users.

    Returns the test accuracy beside the share of the most frequent training
    class among test users (the majority-class accuracy it has to beat).
    """
    prof = profiles_with_side(spark, data_dir).where(F.col("lifestyle").isNotNull())
    for f in PROFILE_FEATURES:
        prof = prof.where(F.col(f).isNotNull())
    codes = features.label_codes(prof, "lifestyle", "_code")
    known = prof.join(codes, "lifestyle").withColumn(
        "label", F.col("_code").cast("double")).cache()
    try:
        train = known.where(F.col("split") == "train")
        model = Pipeline(stages=[classify.assembler(PROFILE_FEATURES),
                                 *lifestyle_model()]).fit(train)
        top = (train.groupBy("label").count().orderBy(F.col("count").desc(), "label")
               .limit(1).select(F.col("label").alias("_top")))
        test = model.transform(known.where(F.col("split") == "test")).crossJoin(
            F.broadcast(top))
        out = test.agg(
            F.count(F.lit(1)).alias("test_users"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg((F.col("_top") == F.col("label")).cast("double")).alias("majority_accuracy"))
        return spark.createDataFrame(out.collect(), out.schema)
    finally:
        known.unpersist()


def predict_missing_lifestyle(spark: SparkSession, data_dir: str,
                              workspace: str | None = None) -> DataFrame:
    """Predict a lifestyle for every profiled user who reported none; store model and rows."""
    base = workspace or fresh_path(spark, "lifestyle-prediction")
    # Stored once, as labels, fitting passes and scoring all read the profiles.
    build_profiles(spark, data_dir).write.parquet(f"{base}/profiles")
    prof = spark.read.parquet(f"{base}/profiles")
    for f in PROFILE_FEATURES:
        prof = prof.where(F.col(f).isNotNull())
    codes = features.label_codes(prof, "lifestyle", "_code")
    known = prof.join(codes, "lifestyle").withColumn(
        "label", F.col("_code").cast("double"))
    model = Pipeline(stages=[classify.assembler(PROFILE_FEATURES), *lifestyle_model()]).fit(known)
    tracking.save_model_version(model, f"{base}/models", "lifestyle")
    unknown = prof.where(F.col("lifestyle").isNull())
    names = codes.select(F.col("_code").cast("double").alias("prediction"),
                         F.col("lifestyle").alias("predicted_lifestyle"))
    pred = (model.transform(unknown).join(names, "prediction")
            .select("device_id", "predicted_lifestyle"))
    return save_at_location(pred, "predicted_lifestyles", f"{base}/predictions")


# ----------------------------------------------------- end-to-end project

TARGET_ACCURACY = 0.95


def lifestyle_classification_project(spark: SparkSession, data_dir: str,
                                     workspace: str | None = None) -> DataFrame:
    """Can sedentary users be identified at least 95% of the time, and beat the baseline?

    Builds and stores the device feature table, persists the user split,
    fits an L2 logistic model on training users only, scores test users
    and records the run.
    """
    base = workspace or fresh_path(spark, "sedentary-project")
    means = typed_metrics(spark, data_dir).groupBy("device_id").agg(
        *[F.avg(f.removeprefix("avg_")).alias(f) for f in MEAN_FEATURES])
    feats = save_at_location(means, "sedentary_features", f"{base}/features")
    users = persist_user_split(spark, data_dir, path=f"{base}/split")
    rows = feats.join(users.select("device_id", "lifestyle", "split"), "device_id").where(
        F.col("lifestyle").isNotNull())
    for f in MEAN_FEATURES:
        rows = rows.where(F.col(f).isNotNull())
    rows = rows.withColumn("y", (F.col("lifestyle") == SEDENTARY).cast("double")).cache()
    try:
        model, n = classify.fit_logistic(rows.where(F.col("split") == "train"), "y",
                                         MEAN_FEATURES, 1.0, family="binomial")
        acc = evaluation.accuracy(model.transform(rows.where(F.col("split") == "test")),
                                  "y", "prediction").first()["accuracy"]
        baseline = sedentary_baseline_report(spark, data_dir).first()["baseline_accuracy"]
        _v, model_path = tracking.save_model_version(model, f"{base}/models", "sedentary")
        tracking.record_run(spark, f"{base}/runs", {"C": 1.0, "n_train": n},
                            {"model_accuracy": acc, "baseline_accuracy": baseline},
                            tracking.schema_text(rows, MEAN_FEATURES), model_path)
    finally:
        rows.unpersist()
    beats = None if acc is None or baseline is None else acc > baseline
    meets = None if acc is None else acc >= TARGET_ACCURACY
    return spark.createDataFrame(
        [(baseline, acc, TARGET_ACCURACY, beats, meets)],
        "baseline_accuracy double, model_accuracy double, target double, "
        "beats_baseline boolean, meets_target boolean")



# ------------------------------------------------- detection soon after sign-up

DETECTION_MEASURES = ["steps", "resting_heartrate", "active_heartrate", "bmi", "vo2"]
DETECTION_DAYS = (7, 14, 30, 90)


def early_means(users: DataFrame, typed: DataFrame, days: Sequence[int]) -> DataFrame:
    """Users with their mean measures over the first days since sign-up, for each limit.

    All limits come from one pass over the rows: a row counts towards the means of every
    limit that it lies within. Columns are named ``<measure>_<days>``.
    """
    age = F.datediff(calendar_date("dte"), calendar_date("signup_dte"))
    rows = (typed.select("device_id", "dte", *DETECTION_MEASURES).join(users, "device_id")
            .withColumn("_age", age).where((F.col("_age") >= 0) & (F.col("_age") < max(days))))
    return rows.groupBy(*users.columns).agg(*[
        F.avg(F.when(F.col("_age") < d, F.col(m))).alias(f"{m}_{d}") for d in days for m in DETECTION_MEASURES])


def sedentary_detection_by_days(spark: SparkSession, data_dir: str, days: Sequence[int] = DETECTION_DAYS,
                                c: float = 1.0) -> DataFrame:
    """How well a user's first days tell a sedentary lifestyle, for each number of days.

    Users need a lifestyle and all measures for every limit. A logistic model is fitted on
    training users only and judged on test users; where all training users are alike, it
    says the same of everyone. Without training users there is nothing to judge.
    """
    users = read_users(spark, data_dir).where(F.col("lifestyle").isNotNull()).select(
        "device_id", "signup_dte", F.when(F.col("lifestyle") == SEDENTARY, 1.0).otherwise(0.0).alias("y"))
    sides = split_users(spark, data_dir).select("device_id", "split").distinct()
    means = early_means(users, typed_metrics(spark, data_dir), days)
    complete = means.dropna().join(sides, "device_id").cache()
    try:
        train = complete.where(F.col("split") == "train")
        known = train.agg(F.count("*").alias("n"), F.min("y").alias("low"), F.max("y").alias("high")).first()
        called = {}
        for d in days:
            names = [f"{m}_{d}" for m in DETECTION_MEASURES]
            if known["low"] == known["high"]:
                called[d] = F.lit(None if known["low"] is None else known["low"] == 1.0).cast("boolean")
            else:
                fit = classify.newton_logistic(train, "y", names, c)
                score = sum((w * F.col(f) for w, f in zip(fit["coefficients"], names)), F.lit(fit["intercept"]))
                called[d] = score >= 0
        y = F.col("y") == 1.0
        report = complete.where(F.col("split") == "test").agg(F.count("*").alias("n"), F.count_if(y).alias("sedentary"), *[
            x for d, call in called.items() for x in (
                F.avg((call == y).cast("double")).alias(f"right_{d}"), F.count_if(call).alias(f"called_{d}"),
                F.count_if(call & y).alias(f"found_{d}"))]).first()
    finally:
        complete.unpersist()
    n, sedentary, rows = report["n"], report["sedentary"], []
    for d in days:
        accuracy, found = report[f"right_{d}"], report[f"found_{d}"]
        ratios = [found / k if k and known["n"] else None for k in (sedentary, report[f"called_{d}"])]
        rows.append((int(d), known["n"], n, accuracy, 1 - sedentary / n if n else None, *ratios,
                     None if accuracy is None else accuracy >= TARGET_ACCURACY))
    return spark.createDataFrame(rows, "days int, n_train long, n_test long, accuracy double, baseline_accuracy double, "
                                       "recall double, precision double, meets_target boolean")


# ----------------------------------------------------- one-feature lines

def linear_regression_simple(spark: SparkSession, data_dir: str,
                             target: str = "mean_steps") -> DataFrame:
    """Least-squares line of device mean steps on each other profile measure alone.

    All lines come from one aggregation pass with Spark's ``regr_*``
    aggregates (pairs with a NULL on either side are skipped).
    """
    prof = build_profiles(spark, data_dir)
    feats = [f for f in PROFILE_FEATURES if f != target]
    y = F.col(target)
    aggs = []
    for f in feats:
        x = F.col(f)
        aggs += [F.regr_count(y, x).alias(f"{f}__n"), F.regr_slope(y, x).alias(f"{f}__slope"),
                 F.regr_intercept(y, x).alias(f"{f}__intercept"),
                 F.regr_r2(y, x).alias(f"{f}__r2")]
    row = prof.agg(*aggs)
    parts = [row.select(F.lit(f).alias("feature"), F.col(f"{f}__n").cast("long").alias("n"),
                        F.col(f"{f}__slope").alias("slope"),
                        F.col(f"{f}__intercept").alias("intercept"),
                        F.col(f"{f}__r2").alias("r2")) for f in feats]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


LINEAR_REGRESSION_SIMPLE_SQL = "WITH " + PROFILES_SQL + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS feature, regr_count(mean_steps, {f})::BIGINT AS n,
       regr_slope(mean_steps, {f}) AS slope, regr_intercept(mean_steps, {f}) AS intercept,
       regr_r2(mean_steps, {f}) AS r2 FROM profiles"""
    for f in ["mean_bmi", "mean_active_heartrate", "mean_resting_heartrate", "mean_vo2"])
