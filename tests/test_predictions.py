"""Models against fits and figures computed outside Spark."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from helpers import duck
from ridgeline.functions.rows import apply_rows
from ridgeline.plans import fares, housing, modelling
from ridgeline.plans.tracker import MEAN_FEATURES, TYPED_METRICS_SQL, user_split_sql
from ridgeline.session import fresh_path


def called_sedentary(train: pd.DataFrame, test: pd.DataFrame, features: list[str], c: float = 1.0) -> np.ndarray:
    """Predictions of the L2-penalised logistic model that minimises its loss on ``train``."""
    x, y = train[features].to_numpy(float), train["y"].to_numpy(float)
    x = np.c_[np.ones(len(x)), x]
    penalty = np.r_[0.0, np.full(len(features), 1 / c)]
    beta = np.zeros(x.shape[1])
    loss = lambda b: np.sum(np.logaddexp(0, x @ b) - y * (x @ b)) + 0.5 * penalty @ (b * b)
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -500, 500)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-12), x.T @ (p - y) + penalty * beta)
        scale = 1.0
        while loss(beta - scale * step) > loss(beta) and scale > 1e-9:
            scale /= 2
        beta = beta - scale * step
        if np.abs(scale * step).max() < 1e-12:
            break
    return np.c_[np.ones(len(test)), test[features].to_numpy(float)] @ beta >= 0


def test_detection_by_days_matches_a_fit_outside_spark(spark, sf_dir):
    days, measures = (7, 30), modelling.DETECTION_MEASURES
    means = ", ".join(f"avg({m}) FILTER (age < {d}) AS {m}_{d}" for d in days for m in measures)
    users = duck(sf_dir).execute(f"""
        WITH {TYPED_METRICS_SQL}, {user_split_sql()},
        aged AS (SELECT t.*, u.lifestyle = 'Sedentary' AS y, datediff('day', CAST(signup_dte AS DATE), CAST(dte AS DATE)) AS age
                 FROM typed t JOIN tracker_users u USING (device_id) WHERE u.lifestyle IS NOT NULL)
        SELECT device_id, any_value(y)::DOUBLE AS y, any_value(split) AS split, {means}
        FROM aged JOIN split_users USING (device_id) WHERE age >= 0 GROUP BY device_id""").df().dropna()
    train, test = users[users.split == "train"], users[users.split == "test"]
    got = {r.days: r for r in modelling.sedentary_detection_by_days(spark, sf_dir, days).collect()}
    y = test["y"].to_numpy() == 1
    for d in days:
        called = called_sedentary(train, test, [f"{m}_{d}" for m in measures])
        want = (d, len(train), len(test), np.mean(called == y), 1 - y.mean(), (called & y).sum() / y.sum(),
                (called & y).sum() / called.sum() if called.any() else None)
        assert tuple(got[d])[:7] == pytest.approx(want) and got[d].meets_target == (want[3] >= 0.95)


def test_detection_where_all_training_users_are_alike(spark, tmp_path):
    users = [(f"d{k}", "Sedentary", "Canada", "2022-01-01") for k in range(30)]
    rows = [(u[0], "2022-01-02", "60", "90", "25", "30", "5", "Sedentary", "4000", None) for u in users]
    spark.createDataFrame(users, "device_id string, lifestyle string, country string, signup_dte string").write.parquet(
        f"{tmp_path}/tracker_users.parquet")
    names = ["device_id", "dte", "resting_heartrate", "active_heartrate", "bmi", "vo2", "workout_minutes", "lifestyle", "steps"]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in names) + ", uploaded_at timestamp").write.parquet(
        f"{tmp_path}/daily_metrics.parquet")
    got = modelling.sedentary_detection_by_days(spark, str(tmp_path), (7,)).collect()
    assert [tuple(r) for r in got] == [(7, 24, 6, 1.0, 0.0, 1.0, 1.0, True)]


def test_classification_project_accuracy(spark, sf_dir):
    means = ", ".join(f"avg({f.removeprefix('avg_')}) AS {f}" for f in MEAN_FEATURES)
    users = duck(sf_dir).execute(f"""
        WITH {TYPED_METRICS_SQL}, {user_split_sql()},
        means AS (SELECT device_id, {means} FROM typed GROUP BY device_id)
        SELECT *, (lifestyle = 'Sedentary')::DOUBLE AS y FROM means JOIN split_users USING (device_id)
        WHERE lifestyle IS NOT NULL""").df().dropna(subset=[*MEAN_FEATURES, "y"])
    train, test = users[users.split == "train"], users[users.split == "test"]
    want = np.mean(called_sedentary(train, test, MEAN_FEATURES) == (test["y"] == 1))
    got = modelling.lifestyle_classification_project(spark, sf_dir).first()
    # The project's fit stops a little before the minimum, which can turn one user.
    assert got.model_accuracy == pytest.approx(want, abs=1.01 / len(test))
    assert got.meets_target == (got.model_accuracy >= 0.95)
    assert got.beats_baseline == (got.model_accuracy > got.baseline_accuracy)


def test_fares_beat_a_line_on_trips_not_learnt_from(spark, sf_dir):
    base = fresh_path(spark, "fares-test")
    got = fares.taxi_fare_model(spark, sf_dir, workspace=base).toPandas()
    given = duck(sf_dir).execute("SELECT * FROM taxi_trips WHERE totalAmount > 0").df()
    assert len(got) == len(given) and got["prediction"].notna().all()
    assert got["totalAmount"].sum() == pytest.approx(given["totalAmount"].sum())
    columns = [c for c in got.columns if c not in ("split", "prediction")]
    assert got.groupby(columns, dropna=False)["split"].nunique().max() == 1
    assert got.groupby([c for c in columns if c != "totalAmount"], dropna=False)["prediction"].nunique().max() == 1
    train, test = (got[(got.split == s) & got.tripDistance.notna()] for s in ("train", "test"))
    assert 0.25 < np.mean(got.split == "test") < 0.35
    slope, start = np.polyfit(train.tripDistance, train.totalAmount, 1)
    error = lambda guess: np.sqrt(np.mean((guess - test.totalAmount) ** 2))
    assert error(test.prediction) <= 1.1 * error(start + slope * test.tripDistance)
    run = spark.read.parquet(f"{base}/runs").first()
    assert run.params["trees"] == "30" and run.metrics["rmse"] > 0


def test_row_functions_see_exact_types(spark):
    rows = spark.createDataFrame([(1, None), (None, "x"), (3, "y")], "n int, s string").repartition(1)
    told = apply_rows(lambda row: repr(row["n"]) if row["s"] else None, rows.columns, rows.schema["s"].dataType)
    assert sorted(str(r.told) for r in rows.select(told.alias("told")).collect()) == ["3", "None", "None"]


def test_a_failing_row_function_ends_the_job(spark, small_dir):
    with pytest.raises(Exception, match="division by zero"):
        housing.lot_sizes_by_row(spark, small_dir, lambda row: 1 / 0).collect()
