"""Models recover planted parameters and match exact NumPy minimisers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.ml import classify, linear, tracking


def _planted(spark, n=400, seed=1):
    rng = np.random.default_rng(seed)
    x1, x2 = rng.normal(50, 10, n), rng.normal(5, 2, n)
    y = 3.0 + 2.0 * x1 - 4.0 * x2 + rng.normal(0, 1, n)
    rows = [(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)]
    rows.append((None, 1.0, 2.0))
    return spark.createDataFrame(rows, "x1 double, x2 double, y double"), x1, x2, y


def test_least_squares_by_sets_matches_numpy(spark):
    df, x1, x2, y = _planted(spark)
    fits = {r.feature_set: r for r in linear.least_squares_by_sets(
        df, "y", {"both": ["x1", "x2"], "one": ["x2"]}).collect()}
    X = np.c_[np.ones_like(x1), x1, x2]
    b, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert fits["both"].n == 400
    assert fits["both"].intercept == pytest.approx(b[0], rel=1e-8)
    assert fits["both"].coefficients == pytest.approx(b[1:], rel=1e-8)
    resid = y - X @ b
    assert fits["both"].r2 == pytest.approx(1 - resid @ resid / np.sum((y - y.mean()) ** 2))
    assert fits["one"].n == 401


def _enet_exact(X, y, lam, alpha, iters=20000):
    n, k = X.shape
    xm, ym = X.mean(0), y.mean()
    Xc, yc = X - xm, y - ym
    w = np.zeros(k)
    for _ in range(iters):
        old = w.copy()
        for j in range(k):
            r = yc - Xc @ w + Xc[:, j] * w[j]
            rho = Xc[:, j] @ r / n
            w[j] = np.sign(rho) * max(abs(rho) - lam * alpha, 0) / (
                Xc[:, j] @ Xc[:, j] / n + lam * (1 - alpha))
        if np.max(np.abs(w - old)) < 1e-13:
            break
    return ym - xm @ w, w


@pytest.mark.parametrize("alpha,lam", [(0.0, 0.1), (0.5, 0.1), (1.0, 2.0), (0.3, 10.0)])
def test_elastic_net_matches_exact_minimiser(spark, alpha, lam):
    df, x1, x2, y = _planted(spark)
    df = df.where(F.col("x1").isNotNull())
    model = linear.fit_scaled_elastic_net(df, "y", ["x1", "x2"], alpha, lam, 200)
    X = np.c_[x1, x2]
    lo, hi = X.min(0), X.max(0)
    b0, w = _enet_exact((X - lo) / (hi - lo), y, lam, alpha)
    intercept, coef = linear.model_terms(model)
    assert intercept == pytest.approx(b0, rel=1e-5, abs=1e-5)
    assert coef == pytest.approx(w, rel=1e-5, abs=1e-5)


def test_logistic_c1_matches_newton(spark):
    rng = np.random.default_rng(2)
    n = 300
    X = np.c_[rng.normal(0, 1, n), rng.normal(3, 2, n)]
    p = 1 / (1 + np.exp(-(0.5 + 1.5 * X[:, 0] - 0.7 * X[:, 1])))
    yv = (rng.random(n) < p).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(X, yv)],
                               "a double, b double, y double")
    model, used = classify.fit_logistic(df, "y", ["a", "b"], 1.0, family="binomial")
    w = np.zeros(3)
    Xa = np.c_[np.ones(n), X]
    for _ in range(100):
        pr = 1 / (1 + np.exp(-(Xa @ w)))
        g = Xa.T @ (pr - yv) + np.r_[0, w[1:]]
        H = Xa.T @ (Xa * (pr * (1 - pr))[:, None]) + np.diag([0, 1, 1])
        w -= np.linalg.solve(H, g)
    lr = model.stages[-1]
    assert used == n
    assert lr.intercept == pytest.approx(w[0], rel=1e-4, abs=1e-6)
    assert list(lr.coefficients.toArray()) == pytest.approx(w[1:], rel=1e-4, abs=1e-6)
    exact = classify.newton_logistic(df.repartition(3), "y", ["a", "b"], 1.0)
    assert exact["n"] == n
    assert exact["intercept"] == pytest.approx(w[0], rel=1e-10, abs=1e-12)
    assert exact["coefficients"] == pytest.approx(w[1:], rel=1e-10, abs=1e-12)


def test_runs_table_and_model_versions(spark):
    from ridgeline.session import fresh_path
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    df, *_ = _planted(spark, 50)
    df = df.where(F.col("x1").isNotNull())
    model = Pipeline(stages=[VectorAssembler(inputCols=["x1"], outputCol="f"),
                             LinearRegression(featuresCol="f", labelCol="y")]).fit(df)
    base = fresh_path(spark, "registry-test")
    v1, p1 = tracking.save_model_version(model, base, "m")
    v2, _ = tracking.save_model_version(model, base, "m")
    assert (v1, v2) == (1, 2)
    reloaded = tracking.load_model_version(base, "m", 1)
    a = [r.prediction for r in model.transform(df).collect()]
    b = [r.prediction for r in reloaded.transform(df).collect()]
    assert a == pytest.approx(b)
    tracking.record_run(spark, f"{base}/runs", {"k": 1}, {"m": 0.5}, "x1 double", p1)
    tracking.record_run(spark, f"{base}/runs", {"k": 2}, {"m": None}, "x1 double", p1)
    runs = tracking.read_runs(spark, f"{base}/runs").collect()
    assert [r.params["k"] for r in runs] == ["1", "2"] and len({r.run_id for r in runs}) == 2


def _exact_multinomial(X, y, lam=1.0):
    n, p = X.shape
    k = int(y.max()) + 1
    onehot = np.eye(k)[y]
    w = np.zeros((k, p))
    pen = np.r_[0.0, np.full(p - 1, lam)]
    for _ in range(200):
        z = X @ w.T
        z -= z.max(1, keepdims=True)
        prob = np.exp(z)
        prob /= prob.sum(1, keepdims=True)
        grad = (prob - onehot).T @ X + w * pen
        hess = np.zeros((k * p, k * p))
        for a in range(k):
            for b in range(k):
                wt = prob[:, a] * ((a == b) - prob[:, b])
                hess[a * p:(a + 1) * p, b * p:(b + 1) * p] = X.T @ (X * wt[:, None])
        hess += np.diag(np.tile(pen, k))
        step = np.linalg.lstsq(hess, grad.ravel(), rcond=None)[0].reshape(k, p)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_multinomial_c1_accuracy_matches_exact_minimiser(spark):
    rng = np.random.default_rng(4)
    n = 600
    y = rng.integers(0, 3, n)
    X = np.c_[rng.normal(y * 1.2, 1.5), rng.normal(10 - y * 2.0, 3.0)]
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(X, y)],
                               "a double, b double, label double")
    model, used = classify.fit_logistic(df, "label", ["a", "b"], 1.0, family="multinomial")
    got = model.transform(df).agg(F.avg((F.col("prediction") == F.col("label"))
                                        .cast("double"))).first()[0]
    w = _exact_multinomial(np.c_[np.ones(n), X], y)
    want = np.mean((np.c_[np.ones(n), X] @ w.T).argmax(1) == y)
    assert used == n and got == pytest.approx(want, abs=1e-12)


def _exact_price_metrics(frame, alpha, lam):
    """Test RMSE, MAE and R² of the exact elastic-net minimiser on the training rows."""
    from ridgeline.plans import housing

    train, test = frame[frame.split == "train"], frame[frame.split == "test"]
    X = train[housing.MODEL_FEATURES].to_numpy(float)
    lo, hi = X.min(0), X.max(0)

    def scale(a):
        return np.where(hi > lo, (a - lo) / np.where(hi > lo, hi - lo, 1.0), 0.5)

    b0, w = _enet_exact(scale(X), train.price.to_numpy(float), lam, alpha)
    yt = test.price.to_numpy(float)
    pred = b0 + scale(test[housing.MODEL_FEATURES].to_numpy(float)) @ w
    return {"rmse": float(np.sqrt(np.mean((yt - pred) ** 2))), "mae": float(np.mean(np.abs(yt - pred))),
            "r2": float(1 - np.sum((yt - pred) ** 2) / np.sum((yt - yt.mean()) ** 2))}


@pytest.mark.parametrize("alpha,lam", [(0.0, 0.1), (0.5, 0.1)])
def test_price_model_metrics_match_exact_minimiser(spark, sf_dir, alpha, lam):
    from ridgeline.plans import housing

    frame = housing.model_frame(spark, sf_dir).toPandas()
    want = _exact_price_metrics(frame, alpha, lam)
    got = housing.housing_price_model(spark, sf_dir, alpha, lam, 100).first()
    assert (got.n_train, got.n_test) == tuple((frame.split == side).sum() for side in ("train", "test"))
    assert got.rmse == pytest.approx(want["rmse"], rel=1e-6)
    assert got.r2 == pytest.approx(want["r2"], rel=1e-6, abs=1e-9)


def test_training_runs_record_the_metrics_of_each_fit(spark, sf_dir):
    from ridgeline.plans import housing

    runs = housing.training_runs(spark, sf_dir).collect()
    frame = housing.model_frame(spark, sf_dir).toPandas()
    fits = {(float(r.params["elastic_net_param"]), float(r.params["reg_param"])): r.metrics for r in runs}
    assert len(runs) == len(housing.DEFAULT_RUNS) and set(fits) == {run[:2] for run in housing.DEFAULT_RUNS}
    for run, metrics in fits.items():
        assert dict(metrics) == pytest.approx(_exact_price_metrics(frame, *run), rel=1e-6, abs=1e-9)


def test_newton_from_a_start_point_reaches_the_same_minimiser(spark):
    rng = np.random.default_rng(6)
    n = 200
    X = rng.normal(0, 1, (n, 2))
    yv = (rng.random(n) < 1 / (1 + np.exp(-(X[:, 0] - X[:, 1])))).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(X, yv)],
                               "a double, b double, y double")
    cold = classify.newton_logistic(df, "y", ["a", "b"], 1.0)
    warm = classify.newton_logistic(df, "y", ["a", "b"], 1.0,
                                    start=(cold["intercept"] + 0.01, cold["coefficients"]))
    assert warm["iterations"] < cold["iterations"]
    assert warm["coefficients"] == pytest.approx(cold["coefficients"], rel=1e-10)


def test_saved_versions_score_independently(spark, sf_dir):
    from ridgeline.plans import housing

    scored = housing.score_model_versions(spark, sf_dir).collect()
    frame = housing.model_frame(spark, sf_dir)
    first = housing.train_price_model(frame, *housing.DEFAULT_RUNS[0])
    direct = {r.listing_id: r.prediction for r in first.transform(frame).collect()}
    assert len(scored) == len(direct)
    assert all(r.prediction_v1 == pytest.approx(direct[r.listing_id], rel=1e-9) for r in scored)
    assert any(abs(r.prediction_v1 - r.prediction_v2) > 1e-6 for r in scored)
