"""Model evaluation as aggregates over prediction tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridgeline.operators.ranking import weighted_ranks


def regression_errors(pred: DataFrame, label_col: str, prediction_col: str,
                      group_cols: Sequence[str] = ()) -> DataFrame:
    """n, MSE, RMSE, MAE and R² = 1 - SSE/SST in one aggregation pass.

    SST is ``n * var_pop(label)``, computed by Spark's numerically stable
    merge of moments; R² is NULL when SST is 0.
    """
    y, p = F.col(label_col), F.col(prediction_col)
    err = y - p
    agg = pred.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(y) * F.count(y)).alias("_sst"))
    return agg.select(
        *group_cols, "n", "mse", F.sqrt("mse").alias("rmse"), "mae",
        F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"))


def accuracy(pred: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Share of rows whose prediction equals the label (NULL labels count as wrong)."""
    hit = F.coalesce(F.col(label_col) == F.col(prediction_col), F.lit(False))
    return pred.agg(F.count(F.lit(1)).alias("n"), F.avg(hit.cast("double")).alias("accuracy"))


def label_grid(spark, labels: Sequence[str], actual_col: str = "actual",
               predicted_col: str = "predicted") -> DataFrame:
    """All (actual, predicted) pairs of a label list: a |labels|² row table."""
    schema = StructType([StructField(actual_col, StringType(), False),
                         StructField(predicted_col, StringType(), False)])
    return spark.createDataFrame([(a, p) for a in labels for p in labels], schema)


def confusion_counts(pairs: DataFrame, labels: Sequence[str], actual_col: str = "actual",
                     predicted_col: str = "predicted", weight_col: str | None = None) -> DataFrame:
    """Counts per (actual, predicted) over ``labels x labels``, zero cells included.

    Rows whose actual or predicted value is NULL or outside ``labels`` are
    dropped. ``weight_col`` lets callers pass pre-aggregated counts.
    """
    labels = list(labels)
    kept = pairs.where(F.col(actual_col).isin(labels) & F.col(predicted_col).isin(labels))
    w = F.col(weight_col) if weight_col else F.lit(1)
    counts = kept.groupBy(actual_col, predicted_col).agg(F.sum(w).cast("long").alias("n"))
    grid = label_grid(pairs.sparkSession, labels, actual_col, predicted_col)
    return (grid.join(counts, [actual_col, predicted_col], "left")
            .select(actual_col, predicted_col, F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def confusion_grid(counts: DataFrame, labels: Sequence[str], names: Sequence[str],
                   actual_col: str = "actual", predicted_col: str = "predicted") -> DataFrame:
    """Wide confusion matrix: one row per actual label, one column per predicted label."""
    wide = counts.groupBy(actual_col).pivot(predicted_col, list(labels)).agg(F.sum("n"))
    out = wide.select(actual_col, *[F.coalesce(F.col(f"`{lab}`"), F.lit(0)).cast("long").alias(name)
                                    for lab, name in zip(labels, names)])
    return out


def binary_auc(scored: DataFrame, positive_col: str, score_col: str) -> DataFrame:
    """Exact area under the ROC curve, ties counting one half.

    AUC is the share of (positive, negative) pairs in which the positive
    scores higher. Rows are reduced to (score, positives, negatives) per
    distinct score; the number of negatives below each score comes from the
    distributed rank computation, so no pair is ever materialised and no
    single task sees all scores. Without positives or negatives there is no area (NULL).
    """
    per_score = (scored.where(F.col(score_col).isNotNull() & F.col(positive_col).isNotNull())
                 .groupBy(score_col)
                 .agg(F.count_if(F.col(positive_col)).alias("_pos"),
                      F.count_if(~F.col(positive_col)).alias("_neg")))
    ranked = weighted_ranks(per_score, [], score_col, "_neg")
    credits = ranked.agg(
        F.sum(F.col("_pos") * (F.col("rank_before") + 0.5 * F.col("_neg"))).alias("_credit"))
    totals = per_score.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name)
                             for c, name in (("_pos", "positives"), ("_neg", "negatives"))])
    return totals.crossJoin(credits).select(
        F.col("positives").cast("long"), F.col("negatives").cast("long"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.coalesce("_credit", F.lit(0.0)) / (F.col("positives") * F.col("negatives")))
        .alias("auc"))
