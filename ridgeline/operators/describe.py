"""Descriptive statistics of numeric measures, per group.

Every statistic is computed as a partial-plus-final aggregate or through the
exact rank machinery of :mod:`ridgeline.operators.ranking`, so a group that
holds a large share of the rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.parse import truncate_to_long
from ridgeline.operators.ranking import join_null_safe, weighted_quantiles
from ridgeline.session import work_dir


def measures_long(df: DataFrame, id_cols: Sequence[str], measures: Sequence[str],
                  measure_name: str = "measure", value_name: str = "value") -> DataFrame:
    """Unpivot measure columns into ``(id_cols..., measure, value)`` rows (values as double)."""
    cast = df.select(*id_cols, *[F.col(m).cast("double").alias(m) for m in measures])
    return cast.unpivot(list(id_cols), list(measures), measure_name, value_name)


def group_shares(df: DataFrame, group_cols: Sequence[str], count_name: str = "n",
                 total_name: str = "total", share_name: str = "share") -> DataFrame:
    """Row count per group, beside the count of all rows and the group's share.

    NULL group values form groups of their own. The total is summed from the
    grouped counts (no second scan) and attached as a one-row broadcast.
    """
    counts = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name).alias(total_name))
    return (counts.crossJoin(F.broadcast(total))
            .withColumn(share_name, F.try_divide(F.col(count_name), F.col(total_name)).cast("double")))


def frequency_table(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    value_name: str = "value", count_name: str = "n") -> DataFrame:
    """Count each whole-number value (truncated toward zero) per group; NULLs dropped."""
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols, truncate_to_long(F.col(value_col)).alias(value_name))
            .agg(F.count(F.lit(1)).alias(count_name)))


def describe_long(long_df: DataFrame, group_cols: Sequence[str],
                  value_col: str = "value") -> DataFrame:
    """Count, mean, median, mode, spread and quartiles of ``value_col`` per group.

    ``n`` counts non-null values; variance and stddev are sample statistics
    (NULL when n < 2); quantiles interpolate linearly at ``p * (n - 1)``;
    ``mode`` is the most frequent value truncated toward zero, lowest on ties.
    Groups whose values are all NULL keep a row with n = 0 and NULL statistics.

    The rows are scanned once: they are reduced (map-side) to distinct
    ``(group, value)`` pairs with their multiplicity, that table is
    checkpointed to the shared checkpoint folder, and every statistic is
    derived from it.
    """
    group_cols = list(group_cols)
    work_dir(long_df.sparkSession)
    counted = (long_df.groupBy(*group_cols, value_col)
               .agg(F.count(F.lit(1)).alias("_w"))
               .checkpoint(eager=True))
    values = counted.where(F.col(value_col).isNotNull())
    v, w = F.col(value_col).cast("double"), F.col("_w")
    present = F.col(value_col).isNotNull()
    # One row per group, all-NULL groups included (their n is 0, their mean NULL).
    first = counted.groupBy(*group_cols).agg(
        F.coalesce(F.sum(F.when(present, w)), F.lit(0)).alias("n"),
        (F.sum(F.when(present, w * v)) / F.sum(F.when(present, w))).alias("mean"))
    spread = join_null_safe(values, first, group_cols).groupBy(*group_cols).agg(
        F.sum(w * (v - F.col("mean")) * (v - F.col("mean"))).alias("_m2"))
    moments = join_null_safe(first, spread, group_cols, "left").select(
        *group_cols, "n", "mean",
        F.when(F.col("n") > 1, F.col("_m2") / (F.col("n") - 1)).alias("variance"))
    quantiles = weighted_quantiles(values, group_cols, value_col, "_w",
                                   {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    truncated = values.groupBy(*group_cols, truncate_to_long(v).alias("_trunc")).agg(
        F.sum(w).alias("_c"))
    modes = truncated.groupBy(*group_cols).agg(
        F.max(F.struct(F.col("_c"), (-F.col("_trunc")).alias("_neg"))).alias("_best")).select(
        *group_cols, (-F.col("_best._neg")).alias("mode"))
    out = join_null_safe(join_null_safe(moments, quantiles, group_cols, "left"),
                         modes, group_cols, "left")
    return out.select(
        *group_cols,
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.col("mean"),
        F.col("mean").try_cast("int").alias("mean_int"),
        F.col("median"),
        F.col("mode").cast("long").alias("mode"),
        F.col("variance"),
        F.sqrt("variance").alias("stddev"),
        F.col("q1"),
        F.col("q3"),
        (F.col("q3") - F.col("q1")).alias("iqr"))


def approx_quartiles_long(long_df: DataFrame, group_cols: Sequence[str],
                          value_col: str = "value", accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per group from a mergeable quantile sketch.

    With ``accuracy = a`` each returned value occurs in the group and its rank
    is within ``n / a`` of the exact rank. The sketch has bounded size, so this
    is the cheap choice for the full history.
    """
    v = F.col(value_col)
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (long_df.groupBy(*group_cols)
            .agg(F.count(v).alias("n"), q.alias("_q"))
            .select(*group_cols, "n",
                    F.col("_q")[0].cast("double").alias("p25"),
                    F.col("_q")[1].cast("double").alias("p50"),
                    F.col("_q")[2].cast("double").alias("p75")))
