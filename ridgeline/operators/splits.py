"""Repeatable train/test splits and samples.

Membership is a function of a seeded hash of the key (see
:mod:`ridgeline.functions.hashing`), so reruns, repartitioning and lost
executors never move a row to the other side. ``randomSplit`` does not have
that property: its result depends on how rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.hashing import HASH_HEX_DIGITS, seeded_hash, seeded_unit
from ridgeline.session import work_dir

_PREFIX_BITS = 16
_PREFIX_SHIFT = 4 * HASH_HEX_DIGITS - _PREFIX_BITS


def _key_string(keys: Sequence[str]) -> Column:
    return F.concat_ws(":", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def exact_split_threshold(keys: DataFrame, key_cols: Sequence[str], test_fraction: float,
                          seed: int) -> DataFrame:
    """One row ``(_k, _h_cut, _key_cut)``: the largest (hash, key) that falls in test.

    ``keys`` holds distinct keys. The ``k = ceil(test_fraction * n)`` keys
    with the smallest (hash, key) go to test. The cut is found without a
    global sort: keys are counted per 16-bit hash prefix (at most 65,536
    rows), cumulative prefix counts locate the prefix that holds the k-th
    key, and only that prefix's keys (about n / 65,536) are ranked.
    """
    hashed = keys.select(seeded_hash(seed, *key_cols).alias("_h"),
                         _key_string(key_cols).alias("_key"))
    # Stored once, as both the counts and the ranking read the keys.
    work_dir(keys.sparkSession)
    hashed = hashed.withColumn("_prefix", F.shiftright("_h", _PREFIX_SHIFT)).checkpoint()
    per_prefix = hashed.groupBy("_prefix").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.orderBy("_prefix").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(1))
    cum = (per_prefix
           .withColumn("_through", F.sum("_c").over(upto))
           .withColumn("_n", F.sum("_c").over(everything))
           # Decimal arithmetic keeps ceil(fraction * n) exact for any fraction and count.
           .withColumn("_k", F.ceil(F.lit(Decimal(repr(float(test_fraction))))
                                    * F.col("_n").cast("decimal(38,0)")).cast("long"))
           .withColumn("_before", F.col("_through") - F.col("_c")))
    cut_prefix = cum.where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_through")))
    in_cut = hashed.join(F.broadcast(cut_prefix.select("_prefix", "_before", "_k")), "_prefix")
    order = Window.partitionBy("_prefix").orderBy("_h", "_key")
    ranked = in_cut.withColumn("_pos", F.row_number().over(order) + F.col("_before"))
    chosen = ranked.where(F.col("_pos") == F.col("_k")).select(
        "_k", F.col("_h").alias("_h_cut"), F.col("_key").alias("_key_cut"))
    # When k is 0 no prefix holds the cut; the empty threshold then means "no test rows".
    return chosen


def exact_split(df: DataFrame, key_cols: Sequence[str], test_fraction: float = 0.2,
                seed: int = 42, split_col: str = "split") -> DataFrame:
    """Label rows 'train' or 'test' so that exactly ceil(f * d) of the d distinct keys are test.

    All rows of a key share its side. The threshold is a one-row table, so
    labelling the rows is a broadcast comparison: no join on the key and no
    shuffle of the rows themselves.
    """
    keys = df.select(*key_cols).dropDuplicates()
    threshold = exact_split_threshold(keys, key_cols, test_fraction, seed)
    h = seeded_hash(seed, *key_cols)
    key = _key_string(key_cols)
    labelled = df.join(F.broadcast(threshold.select("_h_cut", "_key_cut")), F.lit(True), "left")
    is_test = (h < F.col("_h_cut")) | ((h == F.col("_h_cut")) & (key <= F.col("_key_cut")))
    return (labelled
            .withColumn(split_col, F.when(F.coalesce(is_test, F.lit(False)), "test")
                        .otherwise("train"))
            .drop("_h_cut", "_key_cut"))


def weighted_split(df: DataFrame, key_cols: Sequence[str], weights: Sequence[float],
                   seed: int, names: Sequence[str] = ("train", "test"),
                   split_col: str = "split") -> DataFrame:
    """Assign each key independently to side i with probability weights[i] / sum(weights).

    The draw is a seeded hash of the key, so sizes are approximate while
    membership is exactly repeatable. Without key columns the draw falls back
    to Spark's seeded ``rand``, which, like ``randomSplit``, repeats only for
    the same partitioning of the input.
    """
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    u = seeded_unit(seed, *key_cols) if key_cols else F.rand(seed)
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    label = F.lit(names[-1])
    for name, bound in reversed(list(zip(names[:-1], bounds))):
        label = F.when(u < F.lit(bound), F.lit(name)).otherwise(label)
    return df.withColumn(split_col, label)


def sample_rows(df: DataFrame, key_cols: Sequence[str], n: int = 1, seed: int = 0) -> DataFrame:
    """min(n, row count) distinct rows chosen by a seeded hash of the key.

    Every key has the same chance; the same seed always picks the same rows.
    The top-n selection is Spark's bounded take-ordered, n being the sample size.
    """
    if n < 0 or math.isnan(n):
        raise ValueError("n must be non-negative")
    ordered = df.withColumn("_h", seeded_hash(seed, *key_cols)).withColumn(
        "_key", _key_string(key_cols))
    return ordered.orderBy("_h", "_key").limit(int(n)).drop("_h", "_key")


__all__ = ["exact_split", "exact_split_threshold", "weighted_split", "sample_rows"]
