"""Exact ranks and quantiles without funnelling a group through one task.

A plain window ``partitionBy(group).orderBy(value)`` sends a whole group to a
single task, and Spark's exact ``percentile`` holds a group's values in one
buffer. Both break when one group holds a large share of the rows. Here:

1. rows are first reduced to distinct ``(group, value)`` pairs with a weight
   (map-side partial aggregation, so a hot value costs one row);
2. each group's value range is cut into ``buckets`` slices at approximate
   quantiles of its distinct values (a bounded sketch per group);
3. per-slice weight totals give each slice's offset (a table of at most
   ``groups x buckets`` rows);
4. a running sum inside each slice, plus the slice offset, gives every value
   its exact rank range. Each window partition is one slice of one group.

From the rank ranges, exact order statistics are picked with conditional
aggregates, which Spark again computes partially on the map side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str],
                    how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where NULL keys match NULL keys; keeps one copy of the keys."""
    if not cols:
        return left.crossJoin(right)
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(r[f"__r_{c}"])
        cond = part if cond is None else cond & part
    out = left.join(r, cond, how)
    if how in ("right", "right_outer"):
        for c in cols:
            out = out.withColumn(c, F.coalesce(F.col(f"__r_{c}"), F.col(c)))
    return out.drop(*[f"__r_{c}" for c in cols])


def running_totals(values: DataFrame, group_cols: Sequence[str], value_col: str,
                   weight_cols: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``<weight>_through`` for each weight: its total over values up to the row's own.

    ``values`` holds one row per distinct ``(group_cols, value_col)``; totals run
    within each group.
    """
    group_cols = list(group_cols)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = values.groupBy(*group_cols).agg(
        F.percentile_approx(value_col, probs, max(10000, 20 * buckets)).alias("_cuts"))
    bucketed = join_null_safe(values, cuts, group_cols).withColumn(
        "_slice", F.size(F.filter("_cuts", lambda b: b < F.col(value_col)))).drop("_cuts")

    slice_totals = bucketed.groupBy(*group_cols, "_slice").agg(
        *[F.sum(w).alias(f"_slice_{w}") for w in weight_cols])
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = slice_totals.select(
        *group_cols, "_slice",
        *[F.coalesce(F.sum(f"_slice_{w}").over(before), F.lit(0)).alias(f"_offset_{w}")
          for w in weight_cols])

    running = Window.partitionBy(*group_cols, "_slice").orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = bucketed.withColumns({f"_cum_{w}": F.sum(w).over(running) for w in weight_cols})
    ranked = join_null_safe(within, offsets, [*group_cols, "_slice"])
    return (ranked
            .withColumns({f"{w}_through": F.col(f"_offset_{w}") + F.col(f"_cum_{w}")
                          for w in weight_cols})
            .drop("_slice", *[f"{part}_{w}" for w in weight_cols for part in ("_offset", "_cum")]))


def weighted_ranks(values: DataFrame, group_cols: Sequence[str], value_col: str,
                   weight_col: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``rank_before`` and ``rank_through`` to distinct weighted values.

    ``values`` holds one row per distinct ``(group_cols, value_col)`` with a
    positive ``weight_col``. ``rank_before`` is the total weight of smaller
    values in the same group; ``rank_through`` adds the row's own weight. A
    value therefore occupies the 0-based sorted positions
    ``rank_before .. rank_through - 1``.
    """
    totals = running_totals(values, group_cols, value_col, [weight_col], buckets)
    return (totals.withColumnRenamed(f"{weight_col}_through", "rank_through")
            .withColumn("rank_before", F.col("rank_through") - F.col(weight_col)))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    quantiles: Mapping[str, float],
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Linearly interpolated quantiles per group, exact.

    For sorted non-null values ``x_0 .. x_(n-1)`` the quantile ``p`` is read
    at position ``p * (n - 1)``, interpolating between neighbours (the
    definition of Spark's ``percentile`` and DuckDB's ``quantile_cont``).
    Returns one row per group that has at least one non-null value, with
    ``n`` and one column per entry of ``quantiles``.
    """
    counted = (df.where(F.col(value_col).isNotNull())
               .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_w")))
    return weighted_quantiles(counted, group_cols, value_col, "_w", quantiles, buckets)


def weighted_quantiles(counted: DataFrame, group_cols: Sequence[str], value_col: str,
                       weight_col: str, quantiles: Mapping[str, float],
                       buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact quantiles from distinct non-null values with their multiplicities."""
    group_cols = list(group_cols)
    counted = counted.where(F.col(value_col).isNotNull()).withColumnRenamed(weight_col, "_w")
    ranked = weighted_ranks(counted, group_cols, value_col, "_w", buckets)
    sizes = counted.groupBy(*group_cols).agg(F.sum("_w").alias("_n"))
    ranked = join_null_safe(ranked, sizes, group_cols)

    def covers(pos: Column) -> Column:
        return (F.col("rank_before") <= pos) & (pos < F.col("rank_through"))

    aggs, finals = [], []
    for name, p in quantiles.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo = F.floor(pos)
        hi = F.least(lo + 1, F.col("_n") - 1)
        ranked = ranked.withColumn(f"_{name}_frac", pos - lo)
        aggs += [F.max(F.when(covers(lo), F.col(value_col))).alias(f"_{name}_lo"),
                 F.max(F.when(covers(hi), F.col(value_col))).alias(f"_{name}_hi"),
                 F.max(f"_{name}_frac").alias(f"_{name}_f")]
        lo_v, hi_v = F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double")
        finals.append((lo_v + F.col(f"_{name}_f") * (hi_v - lo_v)).alias(name))
    if not quantiles:
        return sizes.select(*group_cols, F.col("_n").alias("n"))
    picked = ranked.where(_any_cover(quantiles)).groupBy(*group_cols).agg(*aggs)
    return join_null_safe(sizes, picked, group_cols, "left").select(
        *group_cols, F.col("_n").alias("n"), *finals)


def _any_cover(quantiles: Mapping[str, float]) -> Column:
    cond = None
    for p in quantiles.values():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo = F.floor(pos)
        hi = F.least(lo + 1, F.col("_n") - 1)
        part = ((F.col("rank_before") <= lo) & (lo < F.col("rank_through"))) | (
            (F.col("rank_before") <= hi) & (hi < F.col("rank_through")))
        cond = part if cond is None else cond | part
    return cond


def mode_of(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Most frequent value per group; the lowest value wins ties.

    Counts per (group, value) are combined map-side; the winner is the
    maximum of ``(count, -value)``, another partial aggregate.
    """
    group_cols = list(group_cols)
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c")))
    best = counts.groupBy(*group_cols).agg(
        F.max(F.struct(F.col("_c"), (-F.col(value_col)).alias("_neg"))).alias("_best"))
    return best.select(*group_cols, (-F.col("_best._neg")).alias("mode"))


__all__ = ["running_totals", "weighted_ranks", "exact_quantiles", "weighted_quantiles", "mode_of",
           "join_null_safe"]
