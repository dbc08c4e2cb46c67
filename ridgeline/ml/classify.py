"""Classifiers on Spark ML: penalised logistic regression, trees, and a budgeted search.

Fitting is distributed by Spark ML (gradients and split statistics are
aggregated over partitions); only model parameters reach the Spark driver.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assembler(features: Sequence[str], output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="skip")


def logistic_c(label: str, n_rows: int, c: float = 1.0, family: str = "auto",
               max_iter: int = 1000, features_col: str = "features") -> LogisticRegression:
    """Logistic regression minimising sum(log-loss) + ||w||² / (2C), intercept unpenalised.

    Spark minimises mean(log-loss) + regParam/2 * ||w||², so regParam = 1/(C n).
    ``standardization=False`` keeps the penalty on the original feature scale.
    """
    reg = 0.0 if c in (None, float("inf")) else 1.0 / (float(c) * max(n_rows, 1))
    return LogisticRegression(featuresCol=features_col, labelCol=label, regParam=reg,
                              elasticNetParam=0.0, standardization=False, family=family,
                              maxIter=max_iter, tol=1e-12)


def fit_logistic(df: DataFrame, label: str, features: Sequence[str], c: float | None = 1.0,
                 family: str = "auto", max_iter: int = 1000) -> tuple[PipelineModel, int]:
    """Fit assemble -> logistic regression; returns the model and the rows used."""
    rows = df.where(F.col(label).isNotNull())
    for f in features:
        rows = rows.where(F.col(f).isNotNull())
    rows = rows.cache()
    try:
        n = rows.count()
        lr = logistic_c(label, n, float("inf") if c is None else c, family, max_iter)
        return Pipeline(stages=[assembler(features), lr]).fit(rows), n
    finally:
        rows.unpersist()


def decision_tree(label: str, max_depth: int = 5, max_bins: int = 32,
                  features_col: str = "features", seed: int = 0) -> DecisionTreeClassifier:
    """Gini classification tree."""
    return DecisionTreeClassifier(featuresCol=features_col, labelCol=label, impurity="gini",
                                  maxDepth=max_depth, maxBins=max_bins, seed=seed)


@dataclass
class Candidate:
    family: str
    settings: dict
    build: object = field(repr=False)


def candidate_grid(label: str, n_rows: int) -> list[Candidate]:
    """Logistic regressions and trees to try, cheapest first."""
    out = []
    for c in (1.0, 0.1, 10.0):
        out.append(Candidate("logistic_regression", {"C": c, "standardized": True},
                             lambda c=c: [StandardScaler(inputCol="features",
                                                         outputCol="scaled"),
                                          logistic_c(label, n_rows, c, "multinomial",
                                                     200, "scaled")]))
    for depth in (3, 5, 8, 12):
        out.append(Candidate("decision_tree", {"max_depth": depth, "max_bins": 32},
                             lambda d=depth: [decision_tree(label, d)]))
    for depth in (5, 10):
        out.append(Candidate("decision_tree", {"max_depth": depth, "max_bins": 64},
                             lambda d=depth: [decision_tree(label, d, 64)]))
    out.append(Candidate("logistic_regression", {"C": 1000.0, "standardized": True},
                         lambda: [StandardScaler(inputCol="features", outputCol="scaled"),
                                  logistic_c(label, n_rows, 1000.0, "multinomial", 200,
                                             "scaled")]))
    return out


def search_classifiers(train: DataFrame, valid: DataFrame, label: str,
                       features: Sequence[str], max_trials: int = 10,
                       timeout_seconds: float = 300.0):
    """Fit candidates on ``train``, score accuracy on ``valid``, within a trial and time budget.

    Returns (leaderboard rows, best fitted model). A trial that still runs at the
    time limit is cancelled and left out. Training data is cached for the duration
    of the search and released afterwards.
    """
    context, tag = train.sparkSession.sparkContext, f"search-{uuid.uuid4().hex}"
    late = threading.Event()

    def stop() -> None:
        late.set()
        while not finished.wait(0.2):  # a fit runs many jobs, one after the other
            context.cancelJobsWithTag(tag)

    finished = threading.Event()
    timer = threading.Timer(timeout_seconds, stop)
    timer.daemon = True
    context.addJobTag(tag)
    timer.start()
    train = train.cache()
    valid = valid.cache()
    board, best, best_acc = [], None, None
    try:
        n = train.count()
        for i, cand in enumerate(candidate_grid(label, n)[:max_trials], start=1):
            if late.is_set():
                break
            model = Pipeline(stages=[assembler(features), *cand.build()]).fit(train)
            acc = (model.transform(valid)
                   .agg(F.avg((F.col("prediction") == F.col(label)).cast("double")))
                   .first()[0])
            acc = float(acc) if acc is not None else None
            board.append((i, cand.family, ", ".join(f"{k}={v}" for k, v in cand.settings.items()),
                          acc))
            if acc is not None and (best_acc is None or acc > best_acc):
                best, best_acc = model, acc
        return board, best
    except Exception:
        if not late.is_set():
            raise
        return board, best
    finally:
        finished.set()
        timer.cancel()
        context.removeJobTag(tag)
        train.unpersist()
        valid.unpersist()


def newton_logistic(df: DataFrame, label: str, features: Sequence[str], c: float = 1.0,
                    max_iter: int = 100, tol: float = 1e-12,
                    start: tuple[float, Sequence[float]] | None = None) -> dict:
    """Binomial logistic regression minimising sum(log-loss) + ||w||² / (2C), exactly.

    Newton's method on standardised features: every iteration is one pass in
    which each partition sums its loss, gradient and Hessian terms with NumPy;
    only those per-partition sums (a few dozen numbers each) reach the Spark
    driver, the rows never leave the executors, and convergence is quadratic. The intercept is unpenalised;
    the penalty is on the original feature scale. Steps that raise the
    objective are halved. ``start`` (intercept and coefficients on the
    original scale) lets a cheap approximate fit seed the iterations, which
    then only polish it.
    """
    feats = list(features)
    k = len(feats)
    rows = df.where(F.col(label).isNotNull())
    for f in feats:
        rows = rows.where(F.col(f).isNotNull())
    rows = rows.select(F.col(label).cast("double").alias("_y"),
                       *[F.col(f).cast("double").alias(f"_x{j}") for j, f in enumerate(feats)])
    rows = rows.cache()
    try:
        stats = rows.agg(F.count(F.lit(1)).alias("n"),
                         *[F.avg(f"_x{j}").alias(f"m{j}") for j in range(k)],
                         *[F.stddev_pop(f"_x{j}").alias(f"s{j}") for j in range(k)]).first()
        n = int(stats["n"])
        mu = np.array([stats[f"m{j}"] or 0.0 for j in range(k)])
        sd = np.array([stats[f"s{j}"] or 0.0 for j in range(k)])
        sd = np.where(sd > 0, sd, 1.0)
        lam = 0.0 if c in (None, float("inf")) else 1.0 / float(c)
        pen = np.r_[0.0, lam / sd ** 2]
        names = ["loss"] + [f"g{a}" for a in range(k + 1)] + [
            f"h{a}_{b}" for a in range(k + 1) for b in range(a, k + 1)]
        schema = ", ".join(f"{c} double" for c in names)
        upper = np.triu_indices(k + 1)

        def evaluate(beta):
            coef = np.asarray(beta, dtype=float)

            def partial(batches):
                # Sums of one partition: loss, gradient and Hessian terms.
                total = np.zeros(len(names))
                for pdf in batches:
                    if pdf.empty:
                        continue
                    scaled = (pdf[[f"_x{j}" for j in range(k)]].to_numpy() - mu) / sd
                    x = np.c_[np.ones(len(pdf)), scaled]
                    y = pdf["_y"].to_numpy()
                    z = x @ coef
                    p = 0.5 * (1.0 + np.tanh(0.5 * z))
                    loss = np.sum(np.logaddexp(0.0, z) - y * z)
                    grad = x.T @ (p - y)
                    hess = (x * (p * (1 - p))[:, None]).T @ x
                    total += np.r_[loss, grad, hess[upper]]
                yield pd.DataFrame([total], columns=names)

            # One row of partial sums per partition (as in Spark ML's tree
            # aggregation): the Spark driver adds a bounded number of small rows.
            parts = rows.mapInPandas(partial, schema).collect()
            total = np.sum([list(r) for r in parts], axis=0) if parts else np.zeros(len(names))
            loss = total[0]
            g = total[1:k + 2] + pen * beta
            h = np.zeros((k + 1, k + 1))
            h[upper] = total[k + 2:]
            h = h + np.triu(h, 1).T + np.diag(pen)
            return loss + 0.5 * float(pen @ (beta * beta)), g, h

        beta = np.zeros(k + 1)
        if start is not None:
            # (intercept, coefficients) on the original scale, e.g. from L-BFGS.
            w0 = np.asarray(start[1], dtype=float)
            beta = np.r_[float(start[0]) + float(w0 @ mu), w0 * sd]
        obj, g, h = evaluate(beta)
        iterations = 0
        for iterations in range(1, max_iter + 1):
            step = np.linalg.solve(h, g)
            scale = 1.0
            while True:
                cand = beta - scale * step
                new_obj, new_g, new_h = evaluate(cand)
                if new_obj <= obj + 1e-12 * abs(obj) or scale < 1e-6:
                    break
                scale /= 2
            beta, obj, g, h = cand, new_obj, new_g, new_h
            if np.max(np.abs(scale * step)) <= tol * (1 + np.max(np.abs(beta))):
                break
        coef = beta[1:] / sd
        intercept = float(beta[0] - coef @ mu)
        return {"intercept": intercept, "coefficients": [float(x) for x in coef], "n": n,
                "iterations": iterations}
    finally:
        rows.unpersist()
