"""Linear models.

Ordinary least squares is solved from sufficient statistics: means and
covariances of the features and label, gathered by one aggregation pass for
any number of feature sets at once (Spark's ``covar_pop`` merges moments in a
numerically stable way). Only the small k x k systems reach the Spark driver.

Penalised (elastic-net) regression uses Spark ML's ``LinearRegression``.
Spark scales the label by its standard deviation inside the optimiser, which
shrinks the L2 term by that factor; :func:`spark_elastic_net_params` maps the
textbook objective

    (1/2n) SSE + lambda * (alpha * |w|_1 + (1 - alpha) / 2 * |w|_2^2)

onto Spark's parameters so the fitted weights minimise exactly that.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField,
                               StructType)


def _valid(label: str, features: Sequence[str]):
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return cond


def moments_by_set(df: DataFrame, label: str,
                   feature_sets: Mapping[str, Sequence[str]]) -> dict[str, dict]:
    """Count, means and population covariances per feature set, in one pass.

    Each set uses only rows where its features and the label are all non-null.
    """
    aggs = []
    for s, (name, feats) in enumerate(feature_sets.items()):
        ok = _valid(label, feats)
        cols = [label, *feats]
        aggs.append(F.count_if(ok).alias(f"n_{s}"))
        for i, a in enumerate(cols):
            aggs.append(F.avg(F.when(ok, F.col(a).cast("double"))).alias(f"m_{s}_{i}"))
            for j in range(i, len(cols)):
                b = cols[j]
                aggs.append(F.covar_pop(F.when(ok, F.col(a).cast("double")),
                                        F.when(ok, F.col(b).cast("double")))
                            .alias(f"c_{s}_{i}_{j}"))
    row = df.agg(*aggs).first().asDict()
    out = {}
    for s, (name, feats) in enumerate(feature_sets.items()):
        k = len(feats) + 1
        cov = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                v = row[f"c_{s}_{i}_{j}"]
                cov[i, j] = cov[j, i] = np.nan if v is None else v
        means = np.array([np.nan if row[f"m_{s}_{i}"] is None else row[f"m_{s}_{i}"]
                          for i in range(k)])
        out[name] = {"n": int(row[f"n_{s}"]), "means": means, "cov": cov}
    return out


def solve_least_squares(stats: dict) -> dict:
    """Intercept, coefficients and in-sample R² from one set's moments."""
    n, means, cov = stats["n"], stats["means"], stats["cov"]
    k = len(means) - 1
    if n == 0:
        return {"n": 0, "intercept": None, "coefficients": None, "r2": None}
    sxx, sxy, syy = cov[1:, 1:], cov[1:, 0], cov[0, 0]
    beta, *_ = np.linalg.lstsq(sxx, sxy, rcond=None) if k else (np.zeros(0),)
    intercept = means[0] - float(beta @ means[1:]) if k else means[0]
    r2 = float(beta @ sxy / syy) if syy > 0 else None
    return {"n": n, "intercept": float(intercept), "coefficients": [float(b) for b in beta],
            "r2": r2}


FIT_SCHEMA = StructType([StructField("feature_set", StringType()),
                         StructField("n", LongType()),
                         StructField("intercept", DoubleType()),
                         StructField("coefficients", ArrayType(DoubleType())),
                         StructField("r2", DoubleType())])


def least_squares_by_sets(df: DataFrame, label: str,
                          feature_sets: Mapping[str, Sequence[str]]) -> DataFrame:
    """One OLS fit (with intercept) per feature set: n, intercept, coefficients, R²."""
    moments = moments_by_set(df, label, feature_sets)
    rows = []
    for name in feature_sets:
        fit = solve_least_squares(moments[name])
        rows.append((name, fit["n"], fit["intercept"], fit["coefficients"], fit["r2"]))
    return df.sparkSession.createDataFrame(rows, FIT_SCHEMA)


def score_fits(df: DataFrame, label: str, feature_sets: Mapping[str, Sequence[str]],
               fits: Mapping[str, dict], side_col: str) -> DataFrame:
    """n, MSE and R² (around each side's own mean) of fitted sets, per value of ``side_col``.

    One aggregation pass scores every set on every side.
    """
    aggs = []
    names = list(feature_sets)
    for s, name in enumerate(names):
        feats, fit = feature_sets[name], fits[name]
        ok = _valid(label, feats)
        pred = F.lit(fit["intercept"])
        for f, b in zip(feats, fit["coefficients"]):
            pred = pred + F.lit(b) * F.col(f).cast("double")
        err = F.when(ok, F.col(label).cast("double") - pred)
        y = F.when(ok, F.col(label).cast("double"))
        aggs += [F.count_if(ok).alias(f"n_{s}"), F.avg(err * err).alias(f"mse_{s}"),
                 F.var_pop(y).alias(f"vy_{s}")]
    per_side = df.groupBy(side_col).agg(*aggs)
    stacked = None
    for s, name in enumerate(names):
        part = per_side.select(
            F.lit(name).alias("feature_set"), F.col(side_col).alias("split"),
            F.col(f"n_{s}").cast("long").alias("n"), F.col(f"mse_{s}").alias("mse"),
            F.when(F.col(f"vy_{s}") > 0, 1 - F.col(f"mse_{s}") / F.col(f"vy_{s}")).alias("r2"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked


def spark_elastic_net_params(reg_param: float, elastic_net_param: float,
                             label_std: float) -> tuple[float, float]:
    """Spark (regParam, elasticNetParam) that minimise the textbook elastic-net objective.

    Spark's effective objective is (1/2n) SSE + r*a*|w|_1 + r*(1 - a)/(2*s)*|w|^2
    with s the label's sample standard deviation; matching both penalty terms
    gives r = lambda*alpha + s*lambda*(1 - alpha) and a = lambda*alpha / r.
    """
    if reg_param == 0:
        return 0.0, 0.0
    s = label_std if label_std and label_std > 0 else 1.0
    r = reg_param * elastic_net_param + s * reg_param * (1.0 - elastic_net_param)
    a = reg_param * elastic_net_param / r if r > 0 else 0.0
    return r, a


def fit_scaled_elastic_net(train: DataFrame, label: str, features: Sequence[str],
                           elastic_net_param: float, reg_param: float, max_iter: int,
                           prediction_col: str = "prediction") -> PipelineModel:
    """Fit assemble -> min-max scale -> elastic-net regression on ``train`` only."""
    label_std = train.agg(F.stddev_samp(F.col(label).cast("double"))).first()[0] or 0.0
    r, a = spark_elastic_net_params(reg_param, elastic_net_param, label_std)
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="_raw_features",
                        handleInvalid="skip"),
        MinMaxScaler(inputCol="_raw_features", outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol=label, predictionCol=prediction_col,
                         regParam=r, elasticNetParam=a, maxIter=int(max_iter),
                         standardization=False, tol=1e-12,
                         solver="l-bfgs"),
    ]
    return Pipeline(stages=stages).fit(train)


def model_terms(model: PipelineModel) -> tuple[float, list[float]]:
    """Intercept and coefficients of the final linear stage (in scaled feature units)."""
    lr = model.stages[-1]
    return float(lr.intercept), [float(x) for x in lr.coefficients.toArray()]
