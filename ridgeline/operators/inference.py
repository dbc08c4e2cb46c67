"""Probability estimates and hypothesis tests computed from tables.

Inputs are estimated from rows with one aggregation pass; the formulas then
run over the aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.student_t import student_t_p_value


def event_probabilities(df: DataFrame, event_a: Column, event_b: Column) -> DataFrame:
    """P(A), P(B), P(A and B), P(A or B) and P(A)·P(B) over all rows; NULL events are false."""
    a = F.coalesce(event_a, F.lit(False))
    b = F.coalesce(event_b, F.lit(False))
    n = F.count(F.lit(1))
    counts = df.agg(n.alias("_n"), F.count_if(a).alias("_a"), F.count_if(b).alias("_b"),
                    F.count_if(a & b).alias("_ab"))
    p_a = F.try_divide(F.col("_a"), F.col("_n")).cast("double")
    p_b = F.try_divide(F.col("_b"), F.col("_n")).cast("double")
    p_ab = F.try_divide(F.col("_ab"), F.col("_n")).cast("double")
    return counts.select(p_a.alias("p_a"), p_b.alias("p_b"), p_ab.alias("p_a_and_b"),
                         (p_a + p_b - p_ab).alias("p_a_or_b"), (p_a * p_b).alias("p_a_times_p_b"))


def bernoulli_rate(df: DataFrame, flag: Column, known: Column | None = None) -> DataFrame:
    """One row with ``p``: the share of rows where ``flag`` holds among ``known`` rows."""
    rows = df if known is None else df.where(known)
    return rows.agg(F.avg(F.coalesce(flag, F.lit(False)).cast("double")).alias("p"))


def bernoulli_pmf(rate: DataFrame) -> DataFrame:
    """P(X = x) = p^x (1 - p)^(1 - x) for x = 0 and 1."""
    xs = F.explode(F.array(F.lit(0), F.lit(1))).alias("x")
    return (rate.select("p", xs)
            .select(F.col("x").cast("int").alias("x"),
                    (F.pow(F.col("p"), F.col("x")) * F.pow(1 - F.col("p"), 1 - F.col("x")))
                    .alias("probability")))


def bernoulli_moments(rate: DataFrame) -> DataFrame:
    """Mean p, variance p(1 - p) and skew (1 - 2p)/sqrt(p(1 - p)); skew NULL at p = 0 or 1."""
    p = F.col("p")
    var = p * (1 - p)
    return rate.select(p.alias("p"), p.alias("mean"), var.alias("variance"),
                       F.when(var > 0, (1 - 2 * p) / F.sqrt(var)).alias("skew"))


def welch_from_summary(summary: DataFrame, alpha: float = 0.05,
                       alternative: str = "two-sided") -> DataFrame:
    """Welch's unequal-variance t-test from per-side summaries.

    ``summary`` has columns n_1, mean_1, var_1, n_2, mean_2, var_2. Adds t,
    df, p_value and reject. They are NULL when a side has fewer than two
    values or both variances are zero.
    """
    u1 = F.col("var_1") / F.col("n_1")
    u2 = F.col("var_2") / F.col("n_2")
    valid = ((F.col("n_1") >= 2) & (F.col("n_2") >= 2)
             & ~((F.col("var_1") == 0) & (F.col("var_2") == 0)))
    t = F.when(valid, (F.col("mean_1") - F.col("mean_2")) / F.sqrt(u1 + u2))
    dof = F.when(valid, F.pow(u1 + u2, 2) / (F.pow(u1, 2) / (F.col("n_1") - 1)
                                             + F.pow(u2, 2) / (F.col("n_2") - 1)))
    out = summary.withColumn("t", t).withColumn("df", dof)
    out = out.withColumn("p_value", F.when(valid, student_t_p_value(F.col("t"), F.col("df"),
                                                                    alternative)))
    return out.withColumn("reject", F.when(valid, F.col("p_value") < F.lit(alpha)))


def side_summaries(rows: DataFrame, measures: Sequence[str], side_col: str) -> DataFrame:
    """n, mean and sample variance of each measure's non-null values, per measure and side.

    All measures are summarised side by side in one aggregation; only its few
    result rows are turned into one row per measure. A side without any value of
    a measure has n = 0.
    """
    def summary(measure: str):
        v = F.col(measure).cast("double")
        return F.struct(F.count(v).alias("n"), F.avg(v).alias("mean"),
                        F.var_samp(v).alias("var")).alias(measure)

    sides = rows.groupBy(side_col).agg(*map(summary, measures))
    return sides.unpivot([side_col], list(measures), "measure", "s").select(
        "measure", side_col, "s.n", "s.mean", "s.var")


def welch_pairs(summaries: DataFrame, group_cols: Sequence[str], side_col: str,
                alpha: float = 0.05) -> DataFrame:
    """Welch tests for every unordered pair of sides within each group.

    ``summaries`` is the output of :func:`side_summaries`: one row per side,
    so the pairing runs over aggregated rows, never over raw data.
    """
    group_cols = list(group_cols)
    s1 = summaries.select(*group_cols, F.col(side_col).alias(f"{side_col}_1"),
                          F.col("n").alias("n_1"), F.col("mean").alias("mean_1"),
                          F.col("var").alias("var_1"))
    s2 = summaries.select(*[F.col(g).alias(f"_{g}") for g in group_cols],
                          F.col(side_col).alias(f"{side_col}_2"),
                          F.col("n").alias("n_2"), F.col("mean").alias("mean_2"),
                          F.col("var").alias("var_2"))
    cond = F.col(f"{side_col}_1") < F.col(f"{side_col}_2")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_{g}"))
    paired = s1.join(s2, cond).drop(*[f"_{g}" for g in group_cols])
    return welch_from_summary(paired, alpha)
