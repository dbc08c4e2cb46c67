"""Feature preparation: label codes, indicator vectors, scaling, imputation, units."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.operators.ranking import exact_quantiles


def label_codes(df: DataFrame, label_col: str, code_col: str = "code") -> DataFrame:
    """Distinct non-null labels coded 0 .. k-1 in ascending code-point order.

    The label dictionary has one row per class; ranking it is bounded by the
    number of classes, not by the number of rows.
    """
    labels = df.where(F.col(label_col).isNotNull()).select(label_col).distinct()
    order = Window.orderBy(F.col(label_col))
    return labels.withColumn(code_col, (F.row_number().over(order) - 1).cast("int"))


def label_frequency_index(df: DataFrame, label_col: str, index_col: str = "label",
                          count_col: str = "n") -> DataFrame:
    """Labels indexed by falling frequency (0 = most frequent), ties in code-point order.

    The same order as Spark ML's ``StringIndexer`` default, exposed as a table.
    """
    counts = (df.where(F.col(label_col).isNotNull()).groupBy(label_col)
              .agg(F.count(F.lit(1)).alias(count_col)))
    order = Window.orderBy(F.col(count_col).desc(), F.col(label_col))
    return counts.withColumn(index_col, (F.row_number().over(order) - 1).cast("double"))


def one_hot(df: DataFrame, category_col: str, vector_col: str) -> DataFrame:
    """Indicator array over the sorted distinct non-null categories; NULL gives all zeros.

    The category list is a one-row aggregate attached by broadcast; the
    indicator is built with a JVM-side ``transform``.
    """
    cats = (df.where(F.col(category_col).isNotNull())
            .agg(F.array_sort(F.collect_set(category_col)).alias("_cats")))
    return (df.crossJoin(F.broadcast(cats))
            .withColumn(vector_col, F.transform(
                "_cats", lambda c: F.when(F.col(category_col) == c, 1).otherwise(0)))
            .drop("_cats"))


def min_max_bounds(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row of ``<col>_min`` and ``<col>_max`` over non-null values."""
    return df.agg(*[F.min(c).alias(f"{c}_min") for c in cols],
                  *[F.max(c).alias(f"{c}_max") for c in cols])


def apply_min_max(df: DataFrame, bounds: DataFrame, cols: Sequence[str],
                  suffix: str = "_scaled") -> DataFrame:
    """(x - min) / (max - min) with bounds from ``bounds``; 0.5 when max = min; NULL stays NULL."""
    out = df.crossJoin(F.broadcast(bounds))
    for c in cols:
        lo, hi, x = F.col(f"{c}_min"), F.col(f"{c}_max"), F.col(c).cast("double")
        out = out.withColumn(
            f"{c}{suffix}",
            F.when(x.isNull(), F.lit(None).cast("double"))
            .when(hi == lo, F.lit(0.5))
            .otherwise((x - lo) / (hi - lo)))
    return out.drop(*[f"{c}_min" for c in cols], *[f"{c}_max" for c in cols])


def min_max_scale(df: DataFrame, cols: Sequence[str], suffix: str = "_scaled") -> DataFrame:
    """Scale columns to [0, 1] with bounds over all rows."""
    return apply_min_max(df, min_max_bounds(df, cols), cols, suffix)


def impute_with_median(df: DataFrame, col: str, out_col: str, flag_col: str) -> DataFrame:
    """Fill NULLs of ``col`` with its exact interpolated median over non-null values."""
    median = exact_quantiles(df, [], col, {"_median": 0.5}).select("_median")
    return (df.crossJoin(F.broadcast(median))
            .withColumn(flag_col, F.col(col).isNull())
            .withColumn(out_col, F.coalesce(F.col(col).cast("double"), F.col("_median")))
            .drop("_median"))


def unit_factor(unit_col: Column, factors: Mapping[str, float]) -> Column:
    """Multiplier from a unit column to the target unit; 1 for units not listed."""
    expr = F.lit(1.0)
    for unit, factor in factors.items():
        expr = F.when(unit_col == F.lit(unit), F.lit(float(factor))).otherwise(expr)
    return expr
